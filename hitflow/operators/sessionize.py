"""Inactivity-timeout sessions, as an alternative to the feed's visit number.

A session starts at a visitor's first hit and at every hit whose gap to the
previous hit is strictly greater than the timeout.

A per-visitor ordered scan would put all hits of one visitor in one task, and
a crawler can hold a large share of all hits.  So each visitor's hits are cut
into time buckets: gaps, session starts and running counts are computed
inside each (visitor, bucket) window, and a small per-visitor summary of the
buckets (one row per active bucket) carries the session index and the open
session's start time across bucket borders.  The result equals the single
ordered scan exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize_by_timeout(stg: DataFrame, minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Per hit: its timeout session index and the start time of that session."""
    timeout = minutes * 60
    hits = stg.where(F.col("stitched_visitor_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "hit_id",
        "stitched_visitor_id",
        "event_timestamp",
        F.floor(F.unix_seconds("event_timestamp") / F.lit(bucket_seconds)).alias("_b"),
    )
    key = ("stitched_visitor_id", "_b")
    local = Window.partitionBy(*key).orderBy("event_timestamp", "hit_id")
    gap = F.unix_seconds("event_timestamp") - F.unix_seconds(F.lag("event_timestamp").over(local))
    hits = hits.withColumn("_gap", gap)
    inner_start = F.col("_gap") > timeout

    buckets = hits.groupBy(*key).agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count_if(inner_start).alias("_inner"),
        F.max(F.when(inner_start, F.col("event_timestamp"))).alias("_last_inner"),
    )
    per_visitor = Window.partitionBy("stitched_visitor_id").orderBy("_b")
    before = per_visitor.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(per_visitor)
    first_starts = prev_last.isNull() | ((F.unix_seconds("_first") - F.unix_seconds(prev_last)) > timeout)
    buckets = buckets.withColumn("_first_starts", first_starts)
    buckets = buckets.withColumn(
        "_last_start",
        F.coalesce(F.col("_last_inner"), F.when(F.col("_first_starts"), F.col("_first"))),
    ).select(
        *key,
        "_first_starts",
        F.coalesce(
            F.sum(F.col("_inner") + F.col("_first_starts").cast("long")).over(before), F.lit(0)
        ).alias("_offset"),
        F.last("_last_start", ignorenulls=True).over(before).alias("_carried_start"),
    )

    joined = hits.join(buckets, list(key), "inner")
    is_start = F.when(F.col("_gap").isNull(), F.col("_first_starts")).otherwise(F.col("_gap") > timeout)
    joined = joined.withColumn("_start", is_start)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "hit_id",
        "stitched_visitor_id",
        "event_timestamp",
        (F.col("_offset") + F.sum(F.col("_start").cast("long")).over(running)).cast("long").alias("timeout_session_index"),
        F.coalesce(
            F.max(F.when(F.col("_start"), F.col("event_timestamp"))).over(running), F.col("_carried_start")
        ).alias("timeout_session_start"),
    )


SESSIONIZE_BY_TIMEOUT_SQL = """
WITH h AS (
  SELECT hit_id, stitched_visitor_id, event_timestamp,
    CASE WHEN epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) <= {minutes} * 60 THEN 0 ELSE 1 END AS n
  FROM stg WHERE stitched_visitor_id IS NOT NULL AND event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY stitched_visitor_id ORDER BY event_timestamp, hit_id)
), i AS (
  SELECT *, sum(n) OVER (PARTITION BY stitched_visitor_id ORDER BY event_timestamp, hit_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS timeout_session_index FROM h
)
SELECT hit_id, stitched_visitor_id, event_timestamp, timeout_session_index,
  min(event_timestamp) OVER (PARTITION BY stitched_visitor_id, timeout_session_index) AS timeout_session_start
FROM i
"""
