"""Scans of the source tables.

Every reader declares its schema, so no file is opened for inference and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitflow.schema import (
    ERASURE_REQUESTS_SCHEMA,
    HIT_FEED_SCHEMA,
    PARTITION_CATALOG_SCHEMA,
    QUERY_JOBS_SCHEMA,
)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan of one table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_hit_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw hit feed with its declared schema."""
    return read_table(spark, path, HIT_FEED_SCHEMA)


def read_query_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse job log."""
    return read_table(spark, path, QUERY_JOBS_SCHEMA)


def read_partition_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse partition catalog."""
    return read_table(spark, path, PARTITION_CATALOG_SCHEMA)


def read_erasure_requests(spark: SparkSession, path: str) -> DataFrame:
    """Privacy erasure requests."""
    return read_table(spark, path, ERASURE_REQUESTS_SCHEMA)
