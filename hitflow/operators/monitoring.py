"""Warehouse monitoring: partition sizes, old partitions, query costs and
column statistics.

Partition and job reports read the warehouse's partition catalog and job log
as ordinary tables; column statistics combine the staging schema (metadata)
with one aggregate over recent staged hits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, StringType

from hitflow.functions.columns import pct, round2

GIB = float(1024**3)


def partition_sizes(
    catalog: DataFrame, table_schema: str = "web", table_name: str = "stg_events", limit: int = 30
) -> DataFrame:
    """The newest partitions of one table with rows, bytes, GiB, last change and tier."""
    return (
        catalog.where((F.col("table_schema") == table_schema) & (F.col("table_name") == table_name))
        .select(
            "table_name",
            "partition_id",
            "total_rows",
            "total_logical_bytes",
            (F.col("total_logical_bytes") / F.lit(GIB)).alias("size_gb"),
            "last_modified_time",
            "storage_tier",
        )
        .orderBy(F.col("partition_id").desc_nulls_last())
        .limit(limit)
    )


def partition_date(partition_id) -> F.Column:
    """The date of a yyyyMMdd partition ID; NULL for any other ID."""
    pid = F.col(partition_id) if isinstance(partition_id, str) else partition_id
    d = F.try_to_date(pid, "yyyyMMdd")
    ok = pid.rlike("^[0-9]{8}$") & (F.date_format(d, "yyyyMMdd") == pid)
    return F.when(ok, d)


def identify_old_partitions(
    catalog: DataFrame,
    as_of: dt.date,
    keep_days: int = 365,
    table_schema: str = "web",
    table_name: str = "stg_events",
) -> DataFrame:
    """Day partitions older than the retention period, oldest first; deletes nothing."""
    cutoff = as_of - dt.timedelta(days=keep_days)
    msg = f"Partition older than {keep_days} days will be deleted: {cutoff.isoformat()}"
    return (
        catalog.where((F.col("table_schema") == table_schema) & (F.col("table_name") == table_name))
        .where(partition_date("partition_id") < F.lit(cutoff))
        .select(
            F.lit(msg).alias("message"),
            "partition_id",
            "total_rows",
            (F.col("total_logical_bytes") / F.lit(GIB)).alias("size_gb"),
        )
        .orderBy("partition_id")
    )


def query_cost_analysis(jobs: DataFrame, run_ts: dt.datetime, table: str = "stg_events", limit: int = 20) -> DataFrame:
    """Costliest query jobs of the last 24 hours whose text mentions the table."""
    since = F.lit(run_ts - dt.timedelta(hours=24)).cast("timestamp")
    return (
        jobs.where(
            (F.col("creation_time") >= since) & (F.col("job_type") == "QUERY") & F.col("query").contains(table)
        )
        .select(
            "job_id",
            "creation_time",
            "query",
            "user_email",
            (F.col("total_bytes_processed") / F.lit(GIB)).alias("gb_processed"),
            (F.col("total_bytes_billed") / F.lit(GIB)).alias("gb_billed"),
            (F.col("total_slot_ms") / F.lit(60000.0)).alias("slot_minutes"),
            "query_priority",
            "state",
            "total_bytes_billed",
        )
        .orderBy(F.col("total_bytes_billed").desc_nulls_last(), F.col("job_id").asc())
        .limit(limit)
        .drop("total_bytes_billed")
    )


def type_name(t: DataType) -> str:
    """Type names as the staging layout states them (long, string, array<string>, ...)."""
    if isinstance(t, ArrayType):
        return f"array<{type_name(t.elementType)}>"
    return t.typeName()


def column_statistics(
    stg: DataFrame, as_of: dt.date, days: int = 1, cols: tuple[str, ...] = ("visitor_id", "session_id")
) -> DataFrame:
    """Each staging column with type, nullability and the NULL percentage of chosen columns."""
    spark = stg.sparkSession
    meta = spark.createDataFrame(
        [(f.name, type_name(f.dataType), "YES" if f.nullable else "NO") for f in stg.schema.fields],
        StructType(
            [StructField("column_name", StringType()), StructField("data_type", StringType()), StructField("is_nullable", StringType())]
        ),
    )
    recent = stg.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))
    chosen = [c for c in cols if c in stg.columns]
    counts = recent.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in chosen])
    stack = ", ".join(f"'{c}', `{c}`" for c in chosen)
    nulls = counts.select(
        "_n", F.expr(f"stack({len(chosen)}, {stack}) as (column_name, n_null)") if chosen else F.lit(None).alias("column_name")
    ).select("column_name", round2(pct("n_null", "_n")).alias("pct_null"))
    return (
        F.broadcast(meta)
        .join(nulls, "column_name", "left")
        .select(F.lit("stg_events").alias("table_name"), "column_name", "data_type", "is_nullable", "pct_null")
        .orderBy("column_name")
    )


# Reference SQL; parameters as in the jobs.
PARTITION_SIZES_SQL = """
SELECT table_name, partition_id, total_rows, total_logical_bytes, total_logical_bytes / 1073741824.0 AS size_gb,
  last_modified_time, storage_tier
FROM partition_catalog WHERE table_schema = {table_schema} AND table_name = {table_name}
ORDER BY partition_id DESC NULLS LAST LIMIT {limit}
"""

IDENTIFY_OLD_PARTITIONS_SQL = """
SELECT 'Partition older than ' || {keep_days} || ' days will be deleted: ' || strftime({as_of} - {keep_days}, '%Y-%m-%d')
    AS message,
  partition_id, total_rows, total_logical_bytes / 1073741824.0 AS size_gb
FROM partition_catalog
WHERE table_schema = {table_schema} AND table_name = {table_name} AND regexp_full_match(partition_id, '[0-9]{8}')
  AND try_strptime(partition_id, '%Y%m%d')::DATE < {as_of} - {keep_days}
ORDER BY partition_id
"""

QUERY_COST_ANALYSIS_SQL = """
SELECT job_id, creation_time, query, user_email, total_bytes_processed / 1073741824.0 AS gb_processed,
  total_bytes_billed / 1073741824.0 AS gb_billed, total_slot_ms / 60000.0 AS slot_minutes, query_priority, state
FROM query_jobs
WHERE creation_time >= {run_ts} - INTERVAL 24 HOUR AND job_type = 'QUERY' AND contains(query, {table})
ORDER BY total_bytes_billed DESC NULLS LAST, job_id ASC LIMIT {limit}
"""


def stored_partition_sizes(spark, table_path: str, partition_col: str = "event_date", limit: int = 30) -> DataFrame:
    """Rows, file bytes and last change of the newest partitions of a stored table.

    Reads only Parquet file metadata columns (`_metadata`) and the partition
    column: rows are counted per file, each file's size is taken once.
    """
    df = spark.read.parquet(table_path)
    files = df.select(
        F.col(partition_col).alias("p"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    per_file = files.groupBy("p", "file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"), F.max("modified").alias("modified")
    )
    return (
        per_file.groupBy("p")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("bytes").alias("total_bytes"),
            F.count(F.lit(1)).alias("files"),
            F.max("modified").alias("last_modified_time"),
        )
        .select(
            F.date_format("p", "yyyyMMdd").alias("partition_id"),
            "total_rows",
            "total_bytes",
            "files",
            (F.col("total_bytes") / F.lit(GIB)).alias("size_gb"),
            "last_modified_time",
        )
        .orderBy(F.col("partition_id").desc())
        .limit(limit)
    )
