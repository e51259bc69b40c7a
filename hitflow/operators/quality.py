"""Data-quality monitors: volume trends, NULL rates, duplicates, suspicious
sessions, revenue anomalies, late arrivals, per-date quality gates and source
freshness.

Per-date monitors aggregate hits to one row per date first; trailing-window
statistics then run over those few rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, pct, round2, utc_date
from hitflow.operators.staging import hit_id_col, legacy_visitor_col, session_id_col, valid_hits


def since(stg: DataFrame, as_of: dt.date | None, days: int | None) -> DataFrame:
    """Staged hits with event_date >= as_of - days (no upper bound)."""
    if as_of is None or days is None:
        return stg
    return stg.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))


def daily_volume(stg: DataFrame) -> DataFrame:
    """Per event_date: hits, legacy visitors, sessions and revenue."""
    return stg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
        F.count_distinct("session_id").alias("unique_sessions"),
        decimal_sum("revenue").alias("total_revenue"),
    )


def volume_alerts(daily: DataFrame) -> DataFrame:
    """z-score of each day's hits against the up to six preceding daily rows.

    Runs over one row per date, so the unpartitioned window is small.
    """
    w = Window.orderBy("event_date")
    base = w.rowsBetween(-6, -1)
    z = F.try_divide(
        F.col("total_events") - F.col("avg_events"),
        F.when(F.col("sd_events") != 0, F.col("sd_events")),
    )
    status = (
        F.when(F.abs(F.col("z")) > 3, F.lit("ALERT: Anomaly detected"))
        .when(F.abs(F.col("z")) > 2, F.lit("WARNING: Unusual volume"))
        .otherwise(F.lit("OK"))
    )
    return (
        daily.select(
            "*",
            F.avg("total_events").over(base).alias("avg_events"),
            F.stddev_samp("total_events").over(base).alias("sd_events"),
            F.row_number().over(w).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .withColumn("z", z)
        .select(
            "event_date",
            "total_events",
            "unique_visitors",
            "unique_sessions",
            "total_revenue",
            round2("z").alias("z_score_events"),
            status.alias("status"),
        )
        .orderBy("event_date")
    )


def event_volume_trends(stg: DataFrame, as_of: dt.date | None, days: int | None = 30) -> DataFrame:
    """Daily hit volume with a z-score against the previous six days and a status."""
    return volume_alerts(daily_volume(since(stg, as_of, days)))


NULL_RATE_COLUMNS = (
    ("visitor_id", "pct_null_visitor_id"),
    ("session_id", "pct_null_session_id"),
    ("page_name", "pct_null_page_name"),
    ("page_url", "pct_null_page_url"),
    ("geo_country", "pct_null_country"),
    ("geo_city", "pct_null_city"),
    ("browser_name", "pct_null_browser"),
    ("operating_system", "pct_null_os"),
    ("revenue", "pct_null_revenue"),
)


def null_rate_monitoring(stg: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Daily percentage of NULLs in key staged columns, one aggregate pass."""
    g = since(stg, as_of, days).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c, _ in NULL_RATE_COLUMNS],
        F.count_if(F.col("revenue") > 0).alias("revenue_events"),
    )
    return g.select(
        "event_date",
        "total_events",
        *[round2(pct(f"n_{c}", "total_events")).alias(out) for c, out in NULL_RATE_COLUMNS],
        "revenue_events",
    ).orderBy("event_date")


def duplicate_detection(raw: DataFrame, day: dt.date) -> DataFrame:
    """Hit IDs delivered more than once in one feed date, before deduplication."""
    counts = (
        valid_hits(raw)
        .where(F.col("dt") == F.lit(day))
        .select(hit_id_col().alias("hit_id"))
        .where(F.col("hit_id").isNotNull())
        .groupBy("hit_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return counts.agg(
        F.count(F.lit(1)).alias("duplicate_hit_count"),
        F.sum(F.col("n") - 1).alias("excess_rows"),
        F.avg("n").alias("avg_duplicates_per_hit"),
        F.max("n").alias("max_duplicates"),
    ).select(F.lit(day).alias("event_date"), "*")


def session_quality_checks(sessions: DataFrame, day: dt.date, limit: int = 100) -> DataFrame:
    """One day's suspicious sessions, most hits first."""
    flag = (
        F.when(F.col("duration_sec") > 14400, F.lit("SUSPICIOUS: Session > 4 hours"))
        .when(F.col("pageviews") > 500, F.lit("SUSPICIOUS: > 500 hits"))
        .when(F.col("session_revenue") > 100000, F.lit("SUSPICIOUS: Revenue > $100K"))
        .when((F.col("duration_sec") == 0) & (F.col("pageviews") > 1), F.lit("WARNING: Zero duration with multiple hits"))
    )
    return (
        sessions.where(F.col("session_date") == F.lit(day))
        .withColumn("session_quality_flag", flag)
        .where(F.col("session_quality_flag").isNotNull())
        .select(
            "session_id",
            "visitor_id",
            "session_start_timestamp",
            "session_end_timestamp",
            "duration_sec",
            "pageviews",
            "session_revenue",
            "bounce_flag",
            "session_quality_flag",
        )
        .orderBy(F.col("pageviews").desc(), F.col("session_revenue").desc(), F.col("session_id").asc())
        .limit(limit)
    )


def revenue_anomalies(stg: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Daily revenue statistics with an approximate 99th percentile and alerts.

    `percentile_approx` keeps a bounded sketch per date (relative rank error
    1/10000), so a day with billions of revenue hits never collects them.
    """
    g = since(stg, as_of, days).groupBy("event_date").agg(
        F.count_if(F.col("revenue") > 0).alias("revenue_events"),
        F.count(F.lit(1)).alias("total_events"),
        decimal_sum("revenue").alias("total_revenue"),
        F.avg(F.col("revenue").cast("decimal(38,9)")).cast("double").alias("avg_rev"),
        F.percentile_approx("revenue", 0.99, 10000).alias("p99"),
        F.max("revenue").alias("max_revenue"),
    )
    status = (
        F.when(F.col("max_revenue") > F.col("p99") * 10, F.lit("ALERT: Extreme outlier"))
        .when((F.col("total_revenue") == 0) & (F.col("revenue_events") > 0), F.lit("ALERT: Revenue events but zero total"))
        .otherwise(F.lit("OK"))
    )
    return g.select(
        "event_date",
        "revenue_events",
        "total_events",
        round2(pct("revenue_events", "total_events")).alias("pct_revenue_events"),
        "total_revenue",
        round2("avg_rev").alias("avg_revenue"),
        round2("p99").alias("p99_revenue"),
        "max_revenue",
        status.alias("status"),
    ).orderBy("event_date")


def late_arrival_report(stg: DataFrame) -> DataFrame:
    """Hits per (feed date, delay in days), with their share of the feed date."""
    g = (
        stg.where(F.col("event_timestamp").isNotNull())
        .withColumn("delay_days", F.datediff(F.col("event_date"), utc_date("event_timestamp")).cast("long"))
        .groupBy("event_date", "delay_days")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"))
    )
    day = Window.partitionBy("event_date")
    return g.select(
        "event_date",
        "delay_days",
        (F.col("delay_days") > 0).alias("is_late"),
        "hits",
        "visitors",
        (F.col("hits") / F.sum("hits").over(day)).alias("share_of_day"),
    ).orderBy("event_date", "delay_days")


def quality_gates(raw: DataFrame, max_dup_pct: float = 0.1, max_null_pct: float = 5.0) -> DataFrame:
    """Pass or fail each feed date on its duplicate rate and NULL rate."""
    hits = valid_hits(raw).select(
        F.col("dt").alias("event_date"),
        hit_id_col().alias("hit_id"),
        legacy_visitor_col().alias("visitor_id"),
        session_id_col().alias("session_id"),
        F.col("hit_time_gmt"),
    )
    any_null = (
        F.col("hit_id").isNull() | F.col("visitor_id").isNull() | F.col("session_id").isNull() | F.col("hit_time_gmt").isNull()
    )
    g = hits.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct("hit_id") + F.max(F.col("hit_id").isNull().cast("int"))).alias("distinct_ids"),
        F.count_if(any_null).alias("null_rows"),
    )
    return (
        g.select(
            "event_date",
            "total_rows",
            pct(F.col("total_rows") - F.col("distinct_ids"), "total_rows").alias("dup_pct"),
            pct("null_rows", "total_rows").alias("null_pct"),
        )
        .withColumn("dup_gate", F.col("dup_pct") <= F.lit(float(max_dup_pct)))
        .withColumn("null_gate", F.col("null_pct") <= F.lit(float(max_null_pct)))
        .withColumn("status", F.when(F.col("dup_gate") & F.col("null_gate"), F.lit("PASS")).otherwise(F.lit("FAIL")))
        .orderBy("event_date")
    )


def source_freshness(raw: DataFrame, run_ts: dt.datetime, warn_days: int = 2, error_days: int = 3) -> DataFrame:
    """Grade the feed's freshness from the age of its newest hit time."""
    age = (F.unix_micros(F.lit(run_ts).cast("timestamp")) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3.6e9)
    status = (
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_days * 24), F.lit("error"))
        .when(F.col("age_hours") > warn_days * 24, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return (
        raw.agg(F.max("date_time").alias("max_loaded_at"))
        .withColumn("age_hours", age.cast("double"))
        .withColumn("status", status)
    )


# Reference SQL over staged hits `stg` (or the raw `hit_data`); parameters as in the jobs.
EVENT_VOLUME_TRENDS_SQL = """
WITH d AS (
  SELECT event_date, count(*)::BIGINT AS total_events, count(DISTINCT visitor_id)::BIGINT AS unique_visitors,
    count(DISTINCT session_id)::BIGINT AS unique_sessions, sum(revenue::DECIMAL(38,9))::DOUBLE AS total_revenue
  FROM stg WHERE event_date >= {as_of} - {days} GROUP BY event_date
), s AS (
  SELECT *, avg(total_events) OVER w AS a, stddev_samp(total_events) OVER w AS sd,
    row_number() OVER (ORDER BY event_date) AS n
  FROM d WINDOW w AS (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), z AS (SELECT *, (total_events - a) / nullif(sd, 0) AS z FROM s WHERE n > 1)
SELECT event_date, total_events, unique_visitors, unique_sessions, total_revenue, {zr} AS z_score_events,
  CASE WHEN abs(z) > 3 THEN 'ALERT: Anomaly detected' WHEN abs(z) > 2 THEN 'WARNING: Unusual volume' ELSE 'OK' END
    AS status
FROM z ORDER BY event_date
"""

NULL_RATE_MONITORING_SQL = """
SELECT event_date, count(*)::BIGINT AS total_events, {cols}, (count(*) FILTER (WHERE revenue > 0))::BIGINT AS revenue_events
FROM stg WHERE event_date >= {as_of} - {days} GROUP BY event_date ORDER BY event_date
"""

DUPLICATE_DETECTION_SQL = """
SELECT {day} AS event_date, count(*)::BIGINT AS duplicate_hit_count, sum(n - 1)::BIGINT AS excess_rows,
  avg(n) AS avg_duplicates_per_hit, max(n)::BIGINT AS max_duplicates
FROM (
  SELECT hitid_high || '-' || hitid_low AS hit_id, count(*) AS n FROM hit_data
  WHERE dt = {day} AND (exclude_hit IS NULL OR exclude_hit = 0) AND hitid_high || '-' || hitid_low IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1
)
"""

SESSION_QUALITY_CHECKS_SQL = """
SELECT * FROM (
  SELECT session_id, visitor_id, session_start_timestamp, session_end_timestamp, duration_sec, pageviews,
    session_revenue, bounce_flag,
    CASE WHEN duration_sec > 14400 THEN 'SUSPICIOUS: Session > 4 hours' WHEN pageviews > 500 THEN 'SUSPICIOUS: > 500 hits'
      WHEN session_revenue > 100000 THEN 'SUSPICIOUS: Revenue > $100K'
      WHEN duration_sec = 0 AND pageviews > 1 THEN 'WARNING: Zero duration with multiple hits' END AS session_quality_flag
  FROM fct_sessions WHERE session_date = {day}
) WHERE session_quality_flag IS NOT NULL
ORDER BY pageviews DESC, session_revenue DESC, session_id ASC LIMIT {limit}
"""

REVENUE_ANOMALIES_SQL = """
SELECT event_date, revenue_events, total_events, {pctr} AS pct_revenue_events, total_revenue,
  {avgr} AS avg_revenue, {p99r} AS p99_revenue, max_revenue,
  CASE WHEN max_revenue > p99 * 10 THEN 'ALERT: Extreme outlier'
       WHEN total_revenue = 0 AND revenue_events > 0 THEN 'ALERT: Revenue events but zero total' ELSE 'OK' END AS status
FROM (
  SELECT event_date, (count(*) FILTER (WHERE revenue > 0))::BIGINT AS revenue_events, count(*)::BIGINT AS total_events,
    sum(revenue::DECIMAL(38,9))::DOUBLE AS total_revenue, avg(revenue::DECIMAL(38,9))::DOUBLE AS avg_rev,
    quantile_disc(revenue, 0.99) AS p99, max(revenue) AS max_revenue
  FROM stg WHERE event_date >= {as_of} - {days} GROUP BY event_date
) ORDER BY event_date
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT event_date, delay_days, delay_days > 0 AS is_late, hits, visitors,
  hits / sum(hits) OVER (PARTITION BY event_date) AS share_of_day
FROM (
  SELECT event_date, (event_date - (DATE '1970-01-01' + CAST(floor(epoch(event_timestamp) / 86400) AS INTEGER)))::BIGINT
    AS delay_days, count(*)::BIGINT AS hits, count(DISTINCT visitor_id)::BIGINT AS visitors
  FROM stg WHERE event_timestamp IS NOT NULL GROUP BY ALL
) ORDER BY event_date, delay_days
"""

QUALITY_GATES_SQL = """
SELECT event_date, total_rows, dup_pct, null_pct, dup_pct <= {max_dup_pct} AS dup_gate,
  null_pct <= {max_null_pct} AS null_gate,
  CASE WHEN dup_pct <= {max_dup_pct} AND null_pct <= {max_null_pct} THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT dt AS event_date, count(*)::BIGINT AS total_rows,
    100.0 * (count(*) - count(DISTINCT hit_id) - max(CASE WHEN hit_id IS NULL THEN 1 ELSE 0 END))::DOUBLE / count(*)
      AS dup_pct,
    100.0 * count_if(hit_id IS NULL OR visitor_id IS NULL OR session_id IS NULL OR hit_time_gmt IS NULL)::DOUBLE
      / count(*) AS null_pct
  FROM (SELECT dt, hitid_high || '-' || hitid_low AS hit_id,
          coalesce(post_visid_high, visid_high) || '-' || coalesce(post_visid_low, visid_low) AS visitor_id,
          coalesce(marketing_cloud_visitor_id, coalesce(post_visid_high, visid_high) || '-'
            || coalesce(post_visid_low, visid_low)) || '-' || visit_num::VARCHAR AS session_id, hit_time_gmt
        FROM hit_data WHERE exclude_hit IS NULL OR exclude_hit = 0)
  GROUP BY dt
) ORDER BY event_date
"""

SOURCE_FRESHNESS_SQL = """
SELECT max(date_time) AS max_loaded_at, (epoch_us({run_ts}) - epoch_us(max(date_time))) / 3.6e9 AS age_hours,
  CASE WHEN max(date_time) IS NULL OR (epoch_us({run_ts}) - epoch_us(max(date_time))) / 3.6e9 > {error_days} * 24
       THEN 'error'
       WHEN (epoch_us({run_ts}) - epoch_us(max(date_time))) / 3.6e9 > {warn_days} * 24 THEN 'warn' ELSE 'pass' END
    AS status
FROM hit_data
"""


def _fill() -> None:
    from hitflow.operators.sqltext import pct_sql, round2_sql

    global EVENT_VOLUME_TRENDS_SQL, NULL_RATE_MONITORING_SQL, REVENUE_ANOMALIES_SQL
    EVENT_VOLUME_TRENDS_SQL = EVENT_VOLUME_TRENDS_SQL.replace("{zr}", round2_sql("z"))
    NULL_RATE_MONITORING_SQL = NULL_RATE_MONITORING_SQL.replace(
        "{cols}",
        ", ".join(f"{round2_sql(pct_sql(f'count_if({c} IS NULL)', 'count(*)'))} AS {out}" for c, out in NULL_RATE_COLUMNS),
    )
    REVENUE_ANOMALIES_SQL = (
        REVENUE_ANOMALIES_SQL.replace("{pctr}", round2_sql(pct_sql("revenue_events", "total_events")))
        .replace("{avgr}", round2_sql("avg_rev"))
        .replace("{p99r}", round2_sql("p99"))
    )


_fill()
