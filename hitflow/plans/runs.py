"""Ready-to-run jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
(`hit_data`, `query_jobs`, `partition_catalog`, `erasure_requests` as
Parquet) and returns the job's result as a DataFrame.  Unless given, the run
date is the UTC day of the newest hit in the feed, the run time is midnight
after it, and one-day reports look at the day before the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.operators import explore as E
from hitflow.operators import identity as I
from hitflow.operators import kpis as K
from hitflow.operators import monitoring as M
from hitflow.operators import profiles as P
from hitflow.operators import quality as Q
from hitflow.operators import staging as S
from hitflow.operators import validation as V
from hitflow.operators.foreign_keys import FOREIGN_KEYS, foreign_key_report
from hitflow.operators.journeys import channel_attribution, page_flow, visitor_retention_cohorts
from hitflow.operators.persons import unified_customers, unify_person_ids
from hitflow.operators.products import write_product_fact
from hitflow.operators.sessionize import sessionize_by_timeout
from hitflow.plans.build import TABLE_ORDER, RunTables
from hitflow.plans.feed import stage_feed


def tables(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, run_ts: dt.datetime | None = None) -> RunTables:
    return RunTables(spark, source_dir, as_of, run_ts)


def stored_tables(spark: SparkSession, source_dir: str) -> RunTables:
    """The run's tables over staging that is written once, for jobs that read staging several times."""
    from hitflow.plans.maintenance import write_staging

    t = tables(spark, source_dir)
    staged = write_staging(_store(spark, "staging"), t.raw, t.run_ts)
    return RunTables(spark, source_dir, t.as_of, t.run_ts, staged)


def previous_day(t: RunTables) -> dt.date:
    return t.as_of - dt.timedelta(days=1)


# --- staging ---------------------------------------------------------------


def run_hit_identity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.hit_identity_keys(tables(spark, source_dir).raw)


def run_classify_hit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.classify_hit_events(tables(spark, source_dir).raw)


def run_parse_hit_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.parse_hit_urls(tables(spark, source_dir).raw)


def run_attribute_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.attribute_traffic_source(tables(spark, source_dir).raw)


def run_hit_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.hit_revenue(tables(spark, source_dir).raw)


def run_resolve_party(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.resolve_party(tables(spark, source_dir).raw)


def run_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.dimension_keys(tables(spark, source_dir).raw)


def run_dedupe_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.dedupe_hits(tables(spark, source_dir).raw)


# --- facts, dimensions, identity, profiles ----------------------------------


def run_build_event_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).fct_events


def run_build_session_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).fct_sessions


def run_build_page_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_pages


def run_build_device_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_devices


def run_build_channel_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_channels


def run_build_geo_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_geos


def run_build_campaign_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_campaigns


def run_build_identity_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).fct_identity_graph


def run_build_party_visitor_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).party_visitor_mapping


def run_identity_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return I.identity_confidence(t.stg, t.as_of, days=30)


def run_party_primary_visitor(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.party_primary_visitor(tables(spark, source_dir).fct_identity_graph)


def run_build_visitor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).dim_visitor_profiles


def run_build_party_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_tables(spark, source_dir).dim_party_profiles


def busiest_party(t: RunTables):
    """Scalar subquery: the person (CRM, loyalty or login party) with the most staged hits."""
    people = t.stg.where(F.col("party_id_source").isin("crm", "loyalty", "login"))
    return E.busiest(people, "party_id")


def run_party_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    s = t.stg
    return (
        s.where(F.col("party_id") == busiest_party(t))
        .select(F.col("stitched_visitor_id").alias("visitor_id"), "mcid", F.col("visitor_id").alias("legacy_visitor_id"))
        .distinct()
    )


# --- KPI reports --------------------------------------------------------------


def run_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return K.daily_active_users(t.fct_events, t.as_of, 30)


def run_approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return K.approx_daily_active_users(t.fct_events, t.as_of, 30)


def run_sessions_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.sessions_overview(t.fct_sessions, t.dim_channels, t.dim_devices, t.as_of, 30)


def run_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.conversion_funnel(t.fct_events, t.dim_pages, t.as_of, 7)


def run_revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.revenue_by_channel(t.fct_sessions, t.dim_channels, t.as_of, 30)


def run_returning_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.returning_visitors(t.fct_sessions, t.as_of, 30)


def run_cross_device_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.cross_device_journey(t.fct_sessions, t.dim_devices, t.dim_party_profiles, party_id="", sample=10)


def run_identity_confidence_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.identity_confidence_summary(tables(spark, source_dir).party_visitor_mapping)


def run_party_vs_visitor_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return K.party_vs_visitor_revenue(t.dim_party_profiles, t.party_visitor_mapping, t.dim_visitor_profiles)


# --- exploration ----------------------------------------------------------------


def run_hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return E.hourly_traffic(t.stg, t.as_of - dt.timedelta(days=7), t.as_of)


def run_geographic_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return E.geographic_distribution(t.stg, previous_day(t), 100, 50)


def run_browser_os_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return E.browser_os_breakdown(t.stg, previous_day(t), 20)


def run_traffic_source_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return E.traffic_source_analysis(t.stg, previous_day(t), 25)


def run_visitor_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey of the busiest cookie visitor over the last 30 days."""
    t = stored_tables(spark, source_dir)
    return E.visitor_journey(t.stg, E.busiest(t.stg, "visitor_id"), t.as_of, 30)


def run_session_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits of the session with the most staged hits."""
    t = stored_tables(spark, source_dir)
    return E.session_detail(t.stg, E.busiest(t.stg, "session_id"))


def run_sessionize_by_timeout(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessionize_by_timeout(stored_tables(spark, source_dir).stg, 30)


# --- quality and validation --------------------------------------------------------


def run_event_volume_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.event_volume_trends(t.stg, t.as_of, 30)


def run_null_rate_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.null_rate_monitoring(t.stg, t.as_of, 7)


def run_duplicate_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.duplicate_detection(t.raw, previous_day(t))


def run_session_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.session_quality_checks(t.fct_sessions, previous_day(t), 100)


def run_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.revenue_anomalies(t.stg, t.as_of, 7)


def run_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_arrival_report(tables(spark, source_dir).stg)


def run_quality_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.quality_gates(tables(spark, source_dir).raw, 0.1, 5.0)


def run_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return Q.source_freshness(t.raw, t.run_ts, 2, 3)


def run_reconcile_staging_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return V.reconcile_staging_marts(t.stg, t.fct_events, t.fct_sessions, previous_day(t))


def run_uniqueness_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return V.uniqueness_checks(t.fct_events, t.fct_sessions, t.dim_visitor_profiles, previous_day(t))


def run_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return V.referential_integrity(t.fct_events, t.dim_pages, t.fct_sessions, t.dim_devices, previous_day(t))


def run_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    return V.check_unique({name: t.table(name) for name in TABLE_ORDER})


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.check_not_null(tables(spark, source_dir).stg)


# --- warehouse monitoring -------------------------------------------------------------


def run_partition_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.partition_sizes(tables(spark, source_dir).partition_catalog, "web", "stg_events", 30)


def run_identify_old_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return M.identify_old_partitions(t.partition_catalog, t.as_of, 365, "web", "stg_events")


def run_query_cost_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return M.query_cost_analysis(t.query_jobs, t.run_ts, "stg_events", 20)


def run_column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return M.column_statistics(t.stg, t.as_of, 1, ("visitor_id", "session_id"))


# --- stored-table jobs -------------------------------------------------------------
# These write into a fresh table store under the session's checkpoint folder.


def _store(spark: SparkSession, name: str):
    from hitflow.plans.storage import TableStore

    return TableStore.create(spark, name)


def run_stage_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the whole feed into storage (partitioned by event_date) and read it back."""
    from hitflow.plans.maintenance import write_staging

    t = tables(spark, source_dir)
    return write_staging(_store(spark, "stage-hits"), t.raw, t.run_ts)


def run_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First build of all twelve tables for the run date, then a repeat of the same run."""
    from hitflow.plans.refresh import incremental_refresh

    t = tables(spark, source_dir)
    store = _store(spark, "refresh")
    incremental_refresh(t.raw, store, t.as_of, t.run_ts).collect()
    return incremental_refresh(t.raw, store, t.as_of, t.run_ts)


def run_daily_refresh_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh day by day over the last few days up to the run date; the stored event fact."""
    from hitflow.plans.history import REPLAY_DAYS, daily_refresh_replay

    t = tables(spark, source_dir)
    return daily_refresh_replay(t.raw, _store(spark, "replay"), t.as_of - dt.timedelta(days=REPLAY_DAYS), t.as_of)


def run_apply_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    from hitflow.plans.history import apply_retention
    from hitflow.plans.maintenance import write_staging

    t = tables(spark, source_dir)
    store = _store(spark, "retention")
    write_staging(store, t.raw, t.run_ts)
    return apply_retention(store, t.as_of, 365)


def run_append_new_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    from hitflow.plans.maintenance import add_passthrough_column

    t = tables(spark, source_dir)
    return add_passthrough_column(_store(spark, "schema"), t.raw, t.as_of, t.run_ts, "post_evar50")


def _built_store(spark: SparkSession, source_dir: str, name: str):
    from hitflow.plans.refresh import incremental_refresh

    t = tables(spark, source_dir)
    store = _store(spark, name)
    incremental_refresh(t.raw, store, t.as_of, t.run_ts).collect()
    return t, store


def _busiest_person_hits(t: RunTables) -> DataFrame:
    """Hits of the busiest person on every feed date."""
    every = RunTables(t.spark, t.source_dir, t.as_of, t.run_ts, stage_feed(t.raw, t.run_ts))
    return every.stg.where(F.col("party_id") == busiest_party(every))


def run_run_column_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared column tests over the twelve tables of a first build; failing rows stored."""
    from hitflow.plans.maintenance import run_column_tests

    t = stored_tables(spark, source_dir)
    store = _store(spark, "column-tests")
    return run_column_tests({name: t.table(name) for name in TABLE_ORDER}, store)


def run_erase_visitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase every cookie visitor linked to the busiest person, from freshly built tables."""
    from hitflow.plans.erasure import erase_visitor

    t, store = _built_store(spark, source_dir, "erase-visitor")
    ids = _busiest_person_hits(t).select(F.col("visitor_id").alias("id")).distinct()
    return erase_visitor(store, ids, t.as_of, t.run_ts)


def run_erase_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the busiest person from freshly built tables."""
    from hitflow.plans.erasure import erase_party

    t, store = _built_store(spark, source_dir, "erase-party")
    party = _busiest_person_hits(t).select(F.col("party_id").alias("id")).distinct()
    return erase_party(store, party, t.as_of, t.run_ts)


def run_process_erasure_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    from hitflow.plans.erasure import process_erasure_requests

    t, store = _built_store(spark, source_dir, "erasure-requests")
    return process_erasure_requests(store, t.erasure_requests, t.as_of, t.run_ts)


def _period(t: RunTables, days: int | None) -> tuple[dt.date, dt.date]:
    """The run date and the `days` before it, or all dates since the feed began."""
    return (t.first_date if days is None else t.as_of - dt.timedelta(days=days)), t.as_of


def run_current_visitor_profiles(spark: SparkSession, source_dir: str, days: int | None = None) -> DataFrame:
    from hitflow.plans.history import current_visitor_profiles

    t = stored_tables(spark, source_dir)
    return current_visitor_profiles(t.stg, _store(spark, "profiles"), *_period(t, days))


def run_profile_history_scd2(spark: SparkSession, source_dir: str, days: int | None = None) -> DataFrame:
    from hitflow.plans.history import visitor_profile_history

    t = stored_tables(spark, source_dir)
    return visitor_profile_history(t.stg, _store(spark, "visitor-history"), *_period(t, days))


def run_party_profile_history_scd2(spark: SparkSession, source_dir: str, days: int | None = None) -> DataFrame:
    from hitflow.plans.history import party_profile_history

    t = stored_tables(spark, source_dir)
    return party_profile_history(t.stg, _store(spark, "party-history"), *_period(t, days))


def run_daily_reporting_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly workload over a fresh store: refresh, reports, column tests, reconciliation."""
    from hitflow.plans.reporting import daily_reporting_run

    return daily_reporting_run(spark, source_dir, _store(spark, "nightly"))


def run_salted_visitor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor profiles with salted two-stage aggregation (equal to the plain build)."""
    t = tables(spark, source_dir)
    return P.salted_visitor_profiles(t.stg, t.as_of, t.run_ts, days=14, buckets=16)


def run_stored_partition_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the feed into storage, then report its newest 30 day partitions from file metadata."""
    from hitflow.plans.maintenance import write_staging

    t = tables(spark, source_dir)
    store = _store(spark, "partition-sizes")
    write_staging(store, t.raw, t.run_ts)
    return M.stored_partition_sizes(spark, store.path("stg_events"), "event_date", 30)


# --- customers, journeys and products ----------------------------------------


def run_unify_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which CRM, loyalty and login IDs are one person."""
    return unify_person_ids(stored_tables(spark, source_dir).stg, _store(spark, "persons"))


def run_build_unified_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One stored profile per person, with the anonymous hits of devices that only they use."""
    stg, store = stored_tables(spark, source_dir).stg, _store(spark, "customers")
    return spark.read.parquet(store.write_version("dim_customers", unified_customers(stg, unify_person_ids(stg, store))))


def run_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by first, last and equally credited channels of the 30 days before a purchase."""
    t = stored_tables(spark, source_dir)
    return channel_attribution(t.fct_sessions, t.dim_channels, days=30)


def run_page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_flow(tables(spark, source_dir).stg)


def run_visitor_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_retention_cohorts(tables(spark, source_dir).fct_sessions)


def run_build_product_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return write_product_fact(_store(spark, "products"), t.raw, t.as_of, t.run_ts)


def run_foreign_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = stored_tables(spark, source_dir)
    names = {*FOREIGN_KEYS, *(ref for keys in FOREIGN_KEYS.values() for ref, _ in keys.values())}
    return foreign_key_report({name: t.table(name) for name in names})
