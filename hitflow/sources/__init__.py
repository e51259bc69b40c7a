"""Readers for the source tables, each with a declared schema."""

from hitflow.sources.feeds import (
    read_erasure_requests,
    read_hit_feed,
    read_partition_catalog,
    read_query_jobs,
    read_table,
)

__all__ = [
    "read_erasure_requests",
    "read_hit_feed",
    "read_partition_catalog",
    "read_query_jobs",
    "read_table",
]
