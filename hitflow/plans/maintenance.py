"""Nightly maintenance jobs: staging writes, schema evolution, declared column
tests with stored failures, and the whole nightly reporting run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.operators import validation as V
from hitflow.operators.staging import stage_hits
from hitflow.plans.feed import stage_feed
from hitflow.plans.refresh import read_table
from hitflow.plans.storage import TableStore


def write_staging(store: TableStore, raw: DataFrame, run_ts: dt.datetime, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Stage the feed and replace the staged dates; return the stored table."""
    staged = stage_feed(raw, run_ts, extra_columns)
    store.overwrite_partitions("stg_events", staged, "event_date", ("visitor_id", "session_id"), "hit_id")
    return read_table(store, "stg_events")


def add_passthrough_column(
    store: TableStore, raw: DataFrame, as_of: dt.date, run_ts: dt.datetime, column: str = "post_evar50"
) -> DataFrame:
    """Stage dates before as_of without `column`, then as_of with it passed through.

    Older files are not rewritten; reading with schema merging gives NULL for
    the new column on their rows.
    """
    before = stage_hits(raw.where(F.col("dt") < F.lit(as_of)), run_ts)
    if column in before.columns:
        before = before.drop(column)
    store.overwrite_partitions("stg_events", before, "event_date", ("visitor_id", "session_id"), "hit_id")
    today = stage_hits(raw.where(F.col("dt") == F.lit(as_of)), run_ts, (column,))
    store.overwrite_partitions("stg_events", today, "event_date", ("visitor_id", "session_id"), "hit_id")
    return read_table(store, "stg_events")


def run_column_tests(tables: dict[str, DataFrame], store: TableStore, raise_on_failure: bool = False) -> DataFrame:
    """Evaluate the declared tests; store each failing test's rows under `test_failures/`."""
    results = V.column_test_results(tables).checkpoint()
    failing = [(r.table_name, r.column_name, r.test) for r in results.where(F.col("status") == "fail").collect()]
    rows = V.failing_rows(tables)
    for t, c, kind in failing:
        rows[(t, c, kind)].write.mode("overwrite").parquet(store.path(f"test_failures/{t}__{c}__{kind}"))
    if failing and raise_on_failure:
        raise AssertionError(f"{len(failing)} column tests failed: {failing}")
    return results


def _append_columns_sql() -> str:
    from hitflow.operators.staging_sql import STAGED_EXPRESSIONS, staged_hits_sql

    before = staged_hits_sql("dt < {as_of}")
    cols = ", ".join("NULL::VARCHAR AS post_evar50" if c == "post_evar50" else c for c in STAGED_EXPRESSIONS)
    return f"SELECT {cols} FROM ({before})\nUNION ALL\n{staged_hits_sql('dt = {as_of}')}"


# Reference SQL: staging written without post_evar50 before as_of, with it on as_of.
APPEND_NEW_COLUMNS_SQL = _append_columns_sql()
