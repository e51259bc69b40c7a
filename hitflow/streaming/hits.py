"""Staging the hit feed as a stream.

The feed lands as Parquet files, one delivery after another.  Staging applies
the same column rules as the batch job, drops excluded hits and hits without
ID or time, and deduplicates by hit ID inside an event-time watermark that is
wider than any delivery lag, so the first delivered copy wins and state is
bounded by the watermark.  A micro-batch may hold several deliveries: its hits
are put in delivery order before they are compared with the state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitflow.operators.staging import staged_columns, valid_hits, with_parts
from hitflow.plans.storage import TableStore
from hitflow.schema import HIT_FEED_SCHEMA

WATERMARK = "21 days"

#: Deliveries in one micro-batch. Every micro-batch has a fixed cost of about a second, however few hits it holds.
DELIVERIES_PER_BATCH = 16


def read_hit_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = DELIVERIES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream, oldest file first, with the declared schema."""
    return (
        spark.readStream.schema(HIT_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def stage_hit_stream(raw_stream: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Staged hits of a raw feed stream, deduplicated by hit ID within the watermark.

    The stream sorts each micro-batch, so start it inside `sorted_micro_batches`.
    """
    cols = staged_columns(None)
    names = [*cols]
    cols.pop("_loaded_at", None)
    keys = {c: cols.pop(c) for c in ("hit_id", "event_timestamp")}
    hits = valid_hits(raw_stream).withColumns(keys).where(F.col("hit_id").isNotNull() & F.col("event_timestamp").isNotNull())
    # Deduplication keeps the first copy that it meets: the copies of a hit come to one task, oldest delivery first.
    delivered = hits.withWatermark("event_timestamp", watermark).repartition("hit_id").sortWithinPartitions("dt")
    first = delivered.dropDuplicatesWithinWatermark(["hit_id"])
    # The costly column rules follow the shuffle: they run on every core, and the derived columns are never moved.
    first = with_parts(first).select(*keys, *[c.alias(n) for n, c in cols.items()])
    # The load time differs in every micro-batch: behind the shuffle, it leaves the code compiled for staging as it is.
    return first.withColumn("_loaded_at", F.current_timestamp()).select(*names)


@contextmanager
def sorted_micro_batches(spark: SparkSession) -> Iterator[None]:
    """Streams started inside may sort the rows of a micro-batch.

    Spark refuses every sort in a stream, because it cannot order the stream as a whole.
    """
    check = "spark.sql.streaming.unsupportedOperationCheck"
    wanted = spark.conf.get(check, "true")
    spark.conf.set(check, "false")
    try:
        yield
    finally:
        spark.conf.set(check, wanted)


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in at most as many partitions as the cluster has cores.

    Every micro-batch commits each state partition and writes files from each, however few rows it holds.
    A stream keeps the number it was started with.
    """
    wanted = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(wanted), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", wanted)


def run_staging_stream(spark: SparkSession, landing_dir: str, store: TableStore, table: str = "stg_stream") -> DataFrame:
    """Process everything in the landing folder and append it to staging by event_date.

    The checkpoint under the store makes a restart continue where it stopped,
    without losing or repeating rows.  Returns the staged table.
    """
    writer = (
        stage_hit_stream(read_hit_stream(spark, landing_dir))
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", store.path(f"_checkpoints/{table}"))
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with one_state_partition_per_core(spark), sorted_micro_batches(spark):
        q = writer.start(store.path(table))
    q.awaitTermination()
    return staged_table(spark, store, table)


def staged_table(spark: SparkSession, store: TableStore, table: str = "stg_stream") -> DataFrame:
    from hitflow.schema import STAGING_COLUMNS

    df = spark.read.parquet(store.path(table))
    return df.select(*STAGING_COLUMNS)


def staged_stream(spark: SparkSession, store: TableStore, schema: StructType, table: str = "stg_stream") -> DataFrame:
    """The staged table read back as a stream (for downstream streaming reports)."""
    return spark.readStream.schema(schema).option("basePath", store.path(table)).parquet(store.path(table))


def _first_delivered_sql() -> str:
    from hitflow.operators.staging_sql import STAGED_EXPRESSIONS, raw_projection_sql

    first = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY hitid_high || '-' || hitid_low ORDER BY dt ASC) AS _rank
  FROM hit_data
  WHERE (exclude_hit IS NULL OR exclude_hit = 0) AND hitid_high || '-' || hitid_low IS NOT NULL
    AND hit_time_gmt IS NOT NULL
) WHERE _rank = 1
"""
    names = [n for n in STAGED_EXPRESSIONS if n != "_loaded_at"]
    return raw_projection_sql(names, f"({first}) AS first_delivered")


# Reference SQL of the stream-staged hits (first delivery of each hit ID wins;
# copies within one delivery are identical), without the load time.
STREAM_STAGED_HITS_SQL = _first_delivered_sql()
