"""Column expressions used across the jobs.

All helpers return `Column` objects built from Spark built-ins, so they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Revenue amounts are summed exactly as decimals and reported as doubles; sums
# with an amount that this type cannot hold are sums of doubles.
REVENUE_DECIMAL = DecimalType(38, 9)

# Characters removed when trimming IDs: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Token standing for a NULL field inside a surrogate-key string.
NULL_TOKEN = "N"

# URL split: optional scheme with '//' (or a bare '//'), optional user info,
# then the host (group 1), an optional port and the path (group 2).
URL_PATTERN = r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"

# A plainly written finite decimal: sign, digits with an optional point,
# optional exponent, no spaces.
AMOUNT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim all ASCII whitespace (not only spaces) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(epoch_seconds: str | Column) -> Column:
    """UTC hour 0-23 of an epoch-seconds value."""
    return F.floor(F.pmod(_col(epoch_seconds), F.lit(86400)) / F.lit(3600)).cast("long")


def surrogate_key(*cols: str | Column) -> Column:
    """Never-NULL 64-bit key of a tuple of values.

    Each field is written as ``N`` when NULL, else ``S<bytes>:<text>``, so the
    encoding is injective: ('a', NULL) and (NULL, 'a') differ, and no text can
    imitate a field boundary.  The key is the first 64 bits of the MD5 of that
    string, read as a signed long.  Timestamps enter as epoch microseconds and
    booleans as 'true'/'false', so the same tuple gets the same key in every
    table and run.
    """
    parts = []
    for c in cols:
        s = _col(c)
        parts.append(
            F.when(s.isNull(), F.lit(NULL_TOKEN)).otherwise(
                F.concat(F.lit("S"), F.octet_length(s.cast("string")).cast("string"), F.lit(":"), s.cast("string"))
            )
        )
    encoded = F.concat(*parts)
    return F.conv(F.substring(F.md5(encoded), 1, 16), 16, -10).cast("long")


def ts_key_part(ts: str | Column) -> Column:
    """Timestamp as epoch microseconds, the form timestamps take inside keys."""
    return F.unix_micros(_col(ts))


def url_host(url: str | Column) -> Column:
    """Host of a URL, case kept; NULL when empty or when the URL is NULL."""
    return F.nullif(F.regexp_extract(_col(url), URL_PATTERN, 1), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path of a URL without query or fragment; '/' for a bare host."""
    u = _col(url)
    path = F.regexp_extract(u, URL_PATTERN, 2)
    return F.when(url_host(u).isNotNull() & (path == ""), F.lit("/")).otherwise(path)


def product_revenue(product_list: str | Column) -> Column:
    """Exact revenue of a delimited product list, as a double.

    Items are split at ',' and fields at ';'.  The 4th field of every non-empty
    item counts when it is a plainly written finite number; the sum is exact
    (decimal) and NULL when nothing counts.  A list with an amount too large or
    too fine for the decimal type is summed as doubles.  Runs as higher-order functions on
    the row, with no explode and no shuffle.
    """
    pl = _col(product_list)
    items = F.filter(F.split(pl, ",", -1), lambda i: i != F.lit(""))
    fields = F.transform(items, lambda i: F.try_element_at(F.split(i, ";", -1), F.lit(4)))
    valid = F.filter(fields, lambda a: a.rlike(AMOUNT_PATTERN) & (F.abs(a.try_cast("double")) < F.lit(float("inf"))))
    exact = F.aggregate(
        valid,
        F.lit(0).cast(REVENUE_DECIMAL),
        lambda acc, a: F.try_add(acc, _held(a, a.try_cast("double"))).try_cast(REVENUE_DECIMAL),
    )
    rough = F.aggregate(valid, F.lit(0.0), lambda acc, a: acc + a.try_cast("double"))
    return F.when(F.size(valid) > 0, F.coalesce(exact.cast("double"), rough))


def _held(amount: Column, value: Column) -> Column:
    """The amount as a revenue decimal; NULL when that type would change its value."""
    d = amount.try_cast(REVENUE_DECIMAL)
    return F.when(d.cast("double") == value, d)


def decimal_sum(c: str | Column, over: WindowSpec | None = None) -> Column:
    """Order-independent exact sum of a double revenue column, as a double; per group, or over a window.

    Each value goes through decimal(38, 9), which restores the amount written
    in the feed, so partial sums agree however rows are partitioned.  Groups
    with a value that the decimal cannot hold are summed as doubles.
    """
    x = _col(c).cast("double")
    held = _held(x, x)
    n_held, n, total, rough = (
        a if over is None else a.over(over) for a in (F.count(held), F.count(x), F.try_sum(held), F.sum(x))
    )
    return F.coalesce(F.when(n_held == n, total.cast("double")), rough)


def round2(c: str | Column) -> Column:
    """Round half away from zero to 2 decimals, without negative zero."""
    x = _col(c).cast("double")
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0) + F.lit(0.0)
    # Doubles from 2^53 / 100 on have no further decimals to round.
    return F.when(F.abs(x) < F.lit(2.0**53 / 100), rounded).otherwise(x)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as a double; NULL for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
