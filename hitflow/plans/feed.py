"""Staging the feed for storage without moving every hit between tasks.

Few hits are delivered more than once.  Their IDs are found first, from one
small column, and sent to every task: only the copies of these hits are then
brought together, and all other hits are staged where they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from hitflow.config import job_folder
from hitflow.operators.staging import repeated_hits, stage_hits

#: Most hit IDs, 8 bytes each, that are sent to every task; with more, all hits are grouped by ID instead.
MOST_SENT = 4_000_000


def small_table(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once and read back from a file, whose known size lets joins send it to every task."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_feed(raw: DataFrame, run_ts: dt.datetime, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The same rows as `stage_hits`."""
    repeated = small_table(repeated_hits(raw), "repeated-hits")
    return stage_hits(raw, run_ts, extra_columns, repeated if repeated.count() <= MOST_SENT else None)
