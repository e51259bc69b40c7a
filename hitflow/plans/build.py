"""The tables of one run, built lazily from a source folder.

`RunTables` wires the table jobs together for a run date (`as_of`) and run
time (`run_ts`): staging from the raw feed, then facts, dimensions, identity
and profiles from staging, in the dependency order of the nightly build.
Every attribute is a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.operators import dimensions as D
from hitflow.operators import facts as FA
from hitflow.operators import identity as I
from hitflow.operators import profiles as P
from hitflow.operators.staging import stage_hits
from hitflow.sources import (
    read_erasure_requests,
    read_hit_feed,
    read_partition_catalog,
    read_query_jobs,
)


def default_run_date(raw: DataFrame) -> dt.date:
    """The UTC date of the newest hit time in the feed: the day a nightly run closes.

    Today for a feed without any hit time.
    """
    newest = raw.agg(F.max(F.unix_seconds("date_time")).alias("s")).first()["s"]
    if newest is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return dt.date(1970, 1, 1) + dt.timedelta(days=newest // 86400)


def run_time_for(as_of: dt.date) -> dt.datetime:
    """The nightly run time for a run date: midnight UTC after it."""
    return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


class RunTables:
    """Lazily built tables of one run over the source tables in `source_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date | None = None,
        run_ts: dt.datetime | None = None,
        staged: DataFrame | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self._as_of = as_of
        self._run_ts = run_ts
        self._staged = staged

    def path(self, table: str) -> str:
        return os.path.join(self.source_dir, f"{table}.parquet")

    @cached_property
    def raw(self) -> DataFrame:
        return read_hit_feed(self.spark, self.path("hit_data"))

    @cached_property
    def as_of(self) -> dt.date:
        return self._as_of if self._as_of is not None else default_run_date(self.raw)

    @cached_property
    def first_date(self) -> dt.date:
        """The first feed date, or the run date of an empty feed."""
        return self.raw.agg(F.min("dt")).first()[0] or self.as_of

    @cached_property
    def run_ts(self) -> dt.datetime:
        return self._run_ts if self._run_ts is not None else run_time_for(self.as_of)

    @cached_property
    def query_jobs(self) -> DataFrame:
        return read_query_jobs(self.spark, self.path("query_jobs"))

    @cached_property
    def partition_catalog(self) -> DataFrame:
        return read_partition_catalog(self.spark, self.path("partition_catalog"))

    @cached_property
    def erasure_requests(self) -> DataFrame:
        return read_erasure_requests(self.spark, self.path("erasure_requests"))

    @cached_property
    def stg(self) -> DataFrame:
        """Staged hits of every feed date (the stored staging table when given)."""
        return self._staged if self._staged is not None else stage_hits(self.raw, self.run_ts)

    @cached_property
    def stg_to_date(self) -> DataFrame:
        """Staged hits with event_date <= as_of, the input of facts and dimensions."""
        return D.up_to(self.stg, self.as_of)

    @cached_property
    def fct_events(self) -> DataFrame:
        return FA.fct_events(self.stg, self.as_of)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return FA.fct_sessions(self.stg, self.as_of)

    @cached_property
    def dim_pages(self) -> DataFrame:
        return D.dim_pages(self.stg, self.as_of, self.run_ts)

    @cached_property
    def dim_devices(self) -> DataFrame:
        return D.dim_devices(self.stg, self.as_of, self.run_ts)

    @cached_property
    def dim_channels(self) -> DataFrame:
        return D.dim_channels(self.stg, self.as_of, self.run_ts)

    @cached_property
    def dim_geos(self) -> DataFrame:
        return D.dim_geos(self.stg, self.as_of, self.run_ts)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return D.dim_campaigns(self.stg, self.as_of, self.run_ts)

    @cached_property
    def fct_identity_graph(self) -> DataFrame:
        return I.fct_identity_graph(self.stg, self.as_of, self.run_ts, days=30)

    @cached_property
    def party_visitor_mapping(self) -> DataFrame:
        return I.party_visitor_mapping(self.stg, self.as_of, self.run_ts, days=30)

    @cached_property
    def dim_visitor_profiles(self) -> DataFrame:
        return P.visitor_profiles(self.stg, self.as_of, self.run_ts, days=14)

    @cached_property
    def dim_party_profiles(self) -> DataFrame:
        return P.party_profiles(self.stg, self.fct_identity_graph, self.as_of, self.run_ts, days=30)

    def table(self, name: str) -> DataFrame:
        if name == "stg_events":
            return self.stg
        return getattr(self, name)


# The twelve tables of a run, in build order.
TABLE_ORDER = (
    "stg_events",
    "fct_events",
    "fct_sessions",
    "dim_pages",
    "dim_devices",
    "dim_channels",
    "dim_geos",
    "dim_campaigns",
    "fct_identity_graph",
    "party_visitor_mapping",
    "dim_visitor_profiles",
    "dim_party_profiles",
)


class StoredRunTables(RunTables):
    """The tables of a run read from a table store instead of rebuilt from the feed."""

    def __init__(self, spark: SparkSession, source_dir: str, store, as_of: dt.date, run_ts: dt.datetime):
        from hitflow.plans.refresh import read_table

        super().__init__(spark, source_dir, as_of, run_ts, staged=read_table(store, "stg_events"))
        self._store = store
        self._read = read_table

    def _stored(self, name: str) -> DataFrame:
        return self._read(self._store, name)

    @cached_property
    def fct_events(self) -> DataFrame:
        return self._stored("fct_events")

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return self._stored("fct_sessions")

    @cached_property
    def dim_pages(self) -> DataFrame:
        return self._stored("dim_pages")

    @cached_property
    def dim_devices(self) -> DataFrame:
        return self._stored("dim_devices")

    @cached_property
    def dim_channels(self) -> DataFrame:
        return self._stored("dim_channels")

    @cached_property
    def dim_geos(self) -> DataFrame:
        return self._stored("dim_geos")

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return self._stored("dim_campaigns")

    @cached_property
    def fct_identity_graph(self) -> DataFrame:
        return self._stored("fct_identity_graph")

    @cached_property
    def party_visitor_mapping(self) -> DataFrame:
        return self._stored("party_visitor_mapping")

    @cached_property
    def dim_visitor_profiles(self) -> DataFrame:
        return self._stored("dim_visitor_profiles")

    @cached_property
    def dim_party_profiles(self) -> DataFrame:
        return self._stored("dim_party_profiles")
