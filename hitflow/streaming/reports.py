"""Streaming reports over the staged hit stream.

Hourly traffic and inactivity sessions are event-time aggregations in append
mode: a window or session is written once the watermark has passed its end,
and the state for it is dropped.  When a bounded run ends, windows still open
in state are completed by `finish_open`, a batch pass that adds exactly the
windows the stream has not emitted yet.  Volume alerts and dimension upserts
run per micro-batch (`foreachBatch`) against stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum
from hitflow.operators import dimensions as D
from hitflow.operators import quality as Q
from hitflow.operators.identity import APPROX_RSD
from hitflow.plans.refresh import MERGED, merge_into, read_table
from hitflow.plans.storage import TableStore
from hitflow.streaming.hits import WATERMARK, one_state_partition_per_core


def _revenue_sum() -> F.Column:
    return decimal_sum("revenue").alias("revenue")


def hourly_traffic_agg(staged: DataFrame) -> DataFrame:
    """Hits, approximate legacy visitors and revenue per UTC hour (batch or stream)."""
    w = F.window("event_timestamp", "1 hour")
    return staged.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("visitor_id", APPROX_RSD).alias("unique_visitors"),
        _revenue_sum(),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "unique_visitors",
        "revenue",
    )


def session_window_agg(staged: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Inactivity-gap sessions per stitched visitor (batch or stream)."""
    s = F.session_window("event_timestamp", gap)
    return (
        staged.where(F.col("stitched_visitor_id").isNotNull())
        .groupBy("stitched_visitor_id", s.alias("s"))
        .agg(F.count(F.lit(1)).alias("hits"), _revenue_sum())
        .select(
            "stitched_visitor_id",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "hits",
            "revenue",
        )
    )


def run_window_stream(
    stream: DataFrame, store: TableStore, table: str, build, watermark: str = WATERMARK
) -> dt.datetime | None:
    """Run an append-mode event-time aggregation to completion into a Parquet table.

    Returns the stream's final watermark (None before any event time was seen).
    """
    writer = (
        build(stream.withWatermark("event_timestamp", watermark))
        .writeStream.format("parquet")
        .option("checkpointLocation", store.path(f"_checkpoints/{table}"))
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with one_state_partition_per_core(stream.sparkSession):
        q = writer.start(store.path(table))
    q.awaitTermination()
    progress = q.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def open_hourly_candidates(staged: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Hits that can belong to an hourly window still open at `watermark`."""
    if watermark is None:
        return staged
    return staged.where(F.col("event_timestamp") >= F.lit(watermark - dt.timedelta(hours=1)))


def open_session_candidates(staged: DataFrame, watermark: dt.datetime | None, gap_minutes: int = 30) -> DataFrame:
    """All hits of visitors with a hit recent enough to be in a session still open at `watermark`."""
    if watermark is None:
        return staged
    recent = staged.where(F.col("event_timestamp") > F.lit(watermark - dt.timedelta(minutes=gap_minutes)))
    return staged.join(recent.select("stitched_visitor_id").distinct(), "stitched_visitor_id", "left_semi")


def finish_open(
    spark: SparkSession, store: TableStore, table: str, candidates: DataFrame, build, keys: list[str]
) -> DataFrame:
    """Emitted windows plus the ones still open when a bounded run ended.

    The open ones are computed in batch from the candidate hits and added
    only when the stream has not emitted that key yet.  The batch windows are
    materialised before the anti-join: pushing the anti-join below a session
    window aggregation would compare it with per-hit windows before they are
    merged.
    """
    emitted = spark.read.parquet(store.path(table)) if store.exists_path(store.path(table)) else None
    full = build(candidates)
    if emitted is None:
        return full
    rest = full.checkpoint().join(emitted.select(*keys), keys, "left_anti")
    return emitted.select(*full.columns).unionByName(rest)


def volume_alert_batch(store: TableStore, staged: DataFrame):
    """foreachBatch handler: recompute the batch's dates exactly, then the alerts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = batch.select("event_date").distinct()
        fresh = Q.daily_volume(staged.join(dates, "event_date", "left_semi"))
        old = store.read("daily_volume")
        daily = fresh if old is None else old.join(dates, "event_date", "left_anti").unionByName(fresh)
        store.write_version("daily_volume", daily.checkpoint())
        store.write_version("volume_alerts", Q.volume_alerts(store.read("daily_volume")).checkpoint())

    return handle


def run_volume_alerts(stream: DataFrame, staged: DataFrame, store: TableStore) -> DataFrame:
    """Daily volume alerts maintained per micro-batch of the staged stream."""
    q = (
        stream.writeStream.foreachBatch(volume_alert_batch(store, staged))
        .option("checkpointLocation", store.path("_checkpoints/volume_alerts"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("volume_alerts").orderBy("event_date")


DIMENSIONS = {
    "dim_pages": D.dim_pages,
    "dim_devices": D.dim_devices,
    "dim_channels": D.dim_channels,
    "dim_geos": D.dim_geos,
    "dim_campaigns": D.dim_campaigns,
}


# The staged columns that the dimensions are built from.
DIMENSION_INPUTS = [
    *("hit_id", "event_timestamp", "_loaded_at"),
    *("page_sk", "page_path", "page_name", "page_host"),
    *("device_sk", "browser_name", "operating_system", "is_mobile"),
    *("channel_sk", "attributed_source", "traffic_source"),
    *("geo_sk", "geo_country", "geo_region", "geo_city", "geo_postal_code"),
    *("campaign_sk", "campaign_id", "campaign_source", "campaign_medium"),
]


def dimension_upsert_batch(store: TableStore):
    """foreachBatch handler: build the five dimensions from the batch and upsert them by key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = batch.select(*DIMENSION_INPUTS).checkpoint()
        run_ts = hits.agg(F.max("_loaded_at")).first()[0]
        for name, build in DIMENSIONS.items():
            merge_into(store, name, build(hits, None, run_ts))

    return handle


def run_dimension_upsert(stream: DataFrame, store: TableStore) -> DataFrame:
    """Keep the five dimensions current from the staged stream; one row per dimension."""
    q = (
        stream.writeStream.foreachBatch(dimension_upsert_batch(store))
        .option("checkpointLocation", store.path("_checkpoints/dimensions"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    spark = stream.sparkSession
    rows = [(name, read_table(store, name).count()) for name in DIMENSIONS if name in MERGED]
    return spark.createDataFrame(rows, "dimension string, rows long")


def _stream_sql() -> tuple[str, str]:
    from hitflow.operators.quality import EVENT_VOLUME_TRENDS_SQL

    alerts = EVENT_VOLUME_TRENDS_SQL.replace("FROM stg WHERE event_date >= {as_of} - {days}", "FROM stg_stream")
    assert alerts != EVENT_VOLUME_TRENDS_SQL
    sessions = """
WITH h AS (
  SELECT stitched_visitor_id, event_timestamp, revenue,
    CASE WHEN epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) <= 1800 THEN 0 ELSE 1 END AS n
  FROM stg_stream WHERE stitched_visitor_id IS NOT NULL
  WINDOW w AS (PARTITION BY stitched_visitor_id ORDER BY event_timestamp)
), i AS (
  SELECT *, sum(n) OVER (PARTITION BY stitched_visitor_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS s
  FROM h
)
SELECT stitched_visitor_id, min(event_timestamp) AS session_start,
  max(event_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*)::BIGINT AS hits,
  sum(revenue::DECIMAL(38,9))::DOUBLE AS revenue
FROM i GROUP BY stitched_visitor_id, s
"""
    return alerts, sessions


# Reference SQL over the stream-staged hits `stg_stream`.
STREAM_VOLUME_ALERTS_SQL, STREAM_SESSION_WINDOWS_SQL = _stream_sql()
