"""Validation: staging-to-fact reconciliation, key uniqueness, referential
integrity and the declared column tests (unique and not-null).

One-row comparisons are built from one-row aggregates combined by union and
a final aggregate (no joins); column tests evaluate all not-null checks of a
table in one aggregate pass.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, pct, round2

# The declared column tests: table -> (unique columns, not-null columns).
DECLARED_TESTS = {
    "stg_events": (("hit_id",), ("hit_id", "stitched_visitor_id", "session_id", "event_timestamp")),
    "dim_pages": (("page_sk",), ("page_sk",)),
    "dim_devices": (("device_sk",), ("device_sk",)),
    "dim_channels": (("channel_sk",), ("channel_sk",)),
    "dim_geos": (("geo_sk",), ("geo_sk",)),
    "dim_campaigns": (("campaign_sk",), ("campaign_sk",)),
    "dim_visitor_profiles": ((), ("visitor_sk", "visitor_id", "valid_from", "valid_to")),
    "dim_party_profiles": ((), ("party_sk", "party_id", "valid_from", "valid_to")),
    "fct_events": (("event_id",), ("event_id", "visitor_id", "session_id", "event_timestamp")),
    "fct_sessions": (("session_id",), ("session_id", "visitor_id", "session_start_timestamp")),
    "fct_identity_graph": ((), ("party_id", "visitor_id")),
    "party_visitor_mapping": ((), ("party_sk", "visitor_sk")),
}


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row."""
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = []
    for p in parts:
        cols += p.columns
    return u.agg(*[F.max(c).alias(c) for c in cols])


def reconcile_staging_marts(stg: DataFrame, events: DataFrame, sessions: DataFrame, day: dt.date) -> DataFrame:
    """One day's staging hit, session and revenue totals beside the facts'."""
    s = stg.where(F.col("event_date") == F.lit(day)).agg(
        F.count(F.lit(1)).alias("stg_total_events"),
        F.count_distinct("session_id").alias("stg_unique_sessions"),
        decimal_sum("revenue").alias("stg_rev"),
    )
    e = events.where(F.col("event_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("fct_total_events"))
    f = sessions.where(F.col("session_date") == F.lit(day)).agg(
        F.count(F.lit(1)).alias("fct_total_sessions"),
        decimal_sum("session_revenue").alias("fct_rev"),
    )
    r = _one_row([s, e, f])
    return r.select(
        F.lit(day).alias("event_date"),
        "stg_total_events",
        "fct_total_events",
        (F.col("stg_total_events") - F.col("fct_total_events")).alias("event_diff"),
        round2(pct(F.col("stg_total_events") - F.col("fct_total_events"), "stg_total_events")).alias("event_diff_pct"),
        "stg_unique_sessions",
        "fct_total_sessions",
        (F.col("stg_unique_sessions") - F.col("fct_total_sessions")).alias("session_diff"),
        round2("stg_rev").alias("stg_revenue"),
        round2("fct_rev").alias("fct_revenue"),
        round2(F.col("stg_rev") - F.col("fct_rev")).alias("revenue_diff"),
    )


def uniqueness_checks(
    events: DataFrame, sessions: DataFrame, visitor_profiles: DataFrame, day: dt.date
) -> DataFrame:
    """Rows, distinct keys and duplicates of one day in three tables."""
    from hitflow.functions.columns import utc_date

    def check(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("unique_ids")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            "unique_ids",
            (F.col("row_count") - F.col("unique_ids")).alias("duplicate_count"),
        )

    return reduce(
        DataFrame.unionByName,
        [
            check("fct_events", events.where(F.col("event_date") == F.lit(day)), "event_id"),
            check("fct_sessions", sessions.where(F.col("session_date") == F.lit(day)), "session_id"),
            check(
                "dim_visitor_profiles",
                visitor_profiles.where(utc_date("valid_from") == F.lit(day)),
                "visitor_sk",
            ),
        ],
    )


def referential_integrity(
    events: DataFrame, pages: DataFrame, sessions: DataFrame, devices: DataFrame, day: dt.date
) -> DataFrame:
    """Facts of one day whose page or device key has no dimension row."""
    ev = events.where(F.col("event_date") == F.lit(day)).join(pages.select("page_sk"), "page_sk", "left_anti")
    se = sessions.where(F.col("session_date") == F.lit(day)).join(devices.select("device_sk"), "device_sk", "left_anti")
    return ev.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit("fct_events").alias("fact_table"), "orphan_count").unionByName(
        se.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit("fct_sessions").alias("fact_table"), "orphan_count")
    )


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of a column occurring more than once, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of every declared-unique column that occur more than once."""
    parts = [
        duplicate_values(tables[t], t, c)
        for t, (uniq, _) in DECLARED_TESTS.items()
        if t in tables
        for c in uniq
    ]
    return reduce(DataFrame.unionByName, parts)


NOT_NULL_STAGING = ("hit_id", "stitched_visitor_id", "session_id", "event_timestamp")


def check_not_null(stg: DataFrame, columns: tuple[str, ...] = NOT_NULL_STAGING) -> DataFrame:
    """Staged hits violating a declared not-null column, one row per hit and column.

    One scan: each hit carries the list of its NULL columns, exploded.
    """
    violated = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return stg.select(F.explode(violated).alias("column_name"), "hit_id", "session_id", "event_date")


def column_test_results(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test: failures and pass/fail status.

    Not-null tests of a table share one aggregate; a unique test counts the
    non-NULL values occurring more than once.
    """
    parts = []
    for t, (uniq, not_null) in DECLARED_TESTS.items():
        df = tables[t]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
        parts.append(
            counts.select(F.expr(f"stack({len(not_null)}, {stack}) as (column_name, failures)")).select(
                F.lit(t).alias("table_name"), "column_name", F.lit("not_null").alias("test"), "failures"
            )
        )
        for c in uniq:
            parts.append(
                duplicate_values(df, t, c)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failures")
            )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def failing_rows(tables: dict[str, DataFrame]) -> dict[tuple[str, str, str], DataFrame]:
    """The failing rows of every declared test, keyed by (table, column, test)."""
    out = {}
    for t, (uniq, not_null) in DECLARED_TESTS.items():
        df = tables[t]
        for c in not_null:
            out[(t, c, "not_null")] = df.where(F.col(c).isNull())
        for c in uniq:
            dups = duplicate_values(df, t, c).select(F.col("value").alias("_v"))
            out[(t, c, "unique")] = df.join(dups, F.col(c).cast("string") == F.col("_v"), "left_semi")
    return out


# Reference SQL over the run's tables; parameter day.
RECONCILE_STAGING_MARTS_SQL = """
WITH s AS (SELECT count(*)::BIGINT AS n, count(DISTINCT session_id)::BIGINT AS us, sum(revenue::DECIMAL(38,9)) AS r
           FROM stg WHERE event_date = {day}),
e AS (SELECT count(*)::BIGINT AS n FROM fct_events WHERE event_date = {day}),
f AS (SELECT count(*)::BIGINT AS n, sum(session_revenue::DECIMAL(38,9)) AS r FROM fct_sessions WHERE session_date = {day})
SELECT {day} AS event_date, s.n AS stg_total_events, e.n AS fct_total_events, s.n - e.n AS event_diff,
  {edp} AS event_diff_pct, s.us AS stg_unique_sessions, f.n AS fct_total_sessions, s.us - f.n AS session_diff,
  {sr} AS stg_revenue, {fr} AS fct_revenue, {rd} AS revenue_diff
FROM s, e, f
"""

UNIQUENESS_CHECKS_SQL = """
SELECT 'fct_events' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT event_id)::BIGINT AS unique_ids,
  (count(*) - count(DISTINCT event_id))::BIGINT AS duplicate_count FROM fct_events WHERE event_date = {day}
UNION ALL
SELECT 'fct_sessions', count(*)::BIGINT, count(DISTINCT session_id)::BIGINT,
  (count(*) - count(DISTINCT session_id))::BIGINT FROM fct_sessions WHERE session_date = {day}
UNION ALL
SELECT 'dim_visitor_profiles', count(*)::BIGINT, count(DISTINCT visitor_sk)::BIGINT,
  (count(*) - count(DISTINCT visitor_sk))::BIGINT FROM dim_visitor_profiles
WHERE (DATE '1970-01-01' + CAST(floor(epoch(valid_from) / 86400) AS INTEGER)) = {day}
"""

REFERENTIAL_INTEGRITY_SQL = """
SELECT 'fct_events' AS fact_table, count(*)::BIGINT AS orphan_count FROM fct_events e
WHERE e.event_date = {day} AND NOT EXISTS (SELECT 1 FROM dim_pages p WHERE p.page_sk = e.page_sk)
UNION ALL
SELECT 'fct_sessions', count(*)::BIGINT FROM fct_sessions s
WHERE s.session_date = {day} AND NOT EXISTS (SELECT 1 FROM dim_devices d WHERE d.device_sk = s.device_sk)
"""

CHECK_NOT_NULL_SQL = """
SELECT column_name, hit_id, session_id, event_date FROM (
  SELECT 'hit_id' AS column_name, hit_id, session_id, event_date FROM stg WHERE hit_id IS NULL
  UNION ALL SELECT 'stitched_visitor_id', hit_id, session_id, event_date FROM stg WHERE stitched_visitor_id IS NULL
  UNION ALL SELECT 'session_id', hit_id, session_id, event_date FROM stg WHERE session_id IS NULL
  UNION ALL SELECT 'event_timestamp', hit_id, session_id, event_date FROM stg WHERE event_timestamp IS NULL
)
"""


def _unique_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col}::VARCHAR AS value, count(*)::BIGINT AS occurrences "
        f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    _unique_sql("stg" if t == "stg_events" else t, c).replace("'stg' AS table_name", "'stg_events' AS table_name")
    for t, (uniq, _) in DECLARED_TESTS.items()
    for c in uniq
)


def _tests_sql() -> str:
    rows = []
    for t, (uniq, not_null) in DECLARED_TESTS.items():
        src = "stg" if t == "stg_events" else t
        for c in not_null:
            rows.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test, "
                        f"count_if({c} IS NULL)::BIGINT AS failures FROM {src}")
        for c in uniq:
            rows.append(f"SELECT '{t}', '{c}', 'unique', count(*)::BIGINT FROM (SELECT {c} FROM {src} "
                        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    body = "\nUNION ALL\n".join(rows)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n{body}\n)"


RUN_COLUMN_TESTS_SQL = _tests_sql()


def _fill() -> None:
    from hitflow.operators.sqltext import pct_sql, round2_sql

    global RECONCILE_STAGING_MARTS_SQL
    RECONCILE_STAGING_MARTS_SQL = (
        RECONCILE_STAGING_MARTS_SQL.replace("{edp}", round2_sql(pct_sql("s.n - e.n", "s.n")))
        .replace("{sr}", round2_sql("s.r"))
        .replace("{fr}", round2_sql("f.r"))
        .replace("{rd}", round2_sql("s.r - f.r"))
    )


_fill()
