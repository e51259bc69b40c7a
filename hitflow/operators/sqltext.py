"""SQL text helpers for the reference SQL kept beside each job.

The reference SQL states, in plain DuckDB SQL over the source tables, what a
job returns; tests run it next to the Spark job and compare the results.
Parameters are written `{name}` in the text and filled by `render`.
"""

from __future__ import annotations

import datetime as dt

# Same rules as hitflow.functions.columns, written for DuckDB.
URL_PATTERN = r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
AMOUNT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHITESPACE_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def literal(value) -> str:
    """A Python value as a DuckDB literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        v = value if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMPTZ '{v.isoformat(sep=' ')}+00'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def render(template: str, **params) -> str:
    """Fill `{name}` placeholders with SQL literals."""
    out = template
    for k, v in params.items():
        out = out.replace("{" + k + "}", literal(v))
    return out


def key_sql(*exprs: str) -> str:
    """DuckDB form of hitflow.functions.columns.surrogate_key."""
    parts = [
        f"(CASE WHEN ({e}) IS NULL THEN 'N' ELSE 'S' || strlen(({e})::VARCHAR) || ':' || ({e})::VARCHAR END)"
        for e in exprs
    ]
    u = f"('0x' || substr(md5({' || '.join(parts)}), 1, 16))::UBIGINT"
    return f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN {u}::HUGEINT - 18446744073709551616 ELSE {u}::HUGEINT END AS BIGINT)"


def ts_key_sql(expr: str) -> str:
    """Timestamp as epoch microseconds, as inside keys."""
    return f"epoch_us({expr})"


def host_sql(url: str) -> str:
    return f"nullif(regexp_extract({url}, '{URL_PATTERN}', 1), '')"


def path_sql(url: str) -> str:
    p = f"regexp_extract({url}, '{URL_PATTERN}', 2)"
    return f"(CASE WHEN {host_sql(url)} IS NOT NULL AND {p} = '' THEN '/' ELSE {p} END)"


def round2_sql(expr: str) -> str:
    x = f"(({expr})::DOUBLE)"
    return f"(sign({x}) * floor(abs({x}) * 100.0 + 0.5) / 100.0 + 0.0)"


def pct_sql(num: str, den: str) -> str:
    return f"(({num})::DOUBLE * 100.0 / nullif(({den})::DOUBLE, 0))"


def dsum_sql(expr: str) -> str:
    """Exact sum of a revenue double, as in hitflow.functions.columns.decimal_sum."""
    return f"(sum(({expr})::DECIMAL(38,9))::DOUBLE)"


def utc_date_sql(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch({expr}) / 86400) AS INTEGER))"


def with_ctes(ctes: list[tuple[str, str]], query: str) -> str:
    """`WITH name AS (sql), ... query`."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    q = query.lstrip()
    if q[:4].upper() == "WITH":
        return f"WITH {body},\n{q[4:]}"
    return f"WITH {body}\n{query}"
