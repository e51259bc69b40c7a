"""The nightly workload: refresh all tables, then run the KPI reports and
monitors over the stored tables, then the column tests and reconciliation.

Reports read the stored tables (partition-pruned by date), not the raw feed,
and each report is written to `reports/<name>` in the store.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from hitflow.operators import explore as E
from hitflow.operators import kpis as K
from hitflow.operators import monitoring as M
from hitflow.operators import quality as Q
from hitflow.operators import validation as V
from hitflow.plans.build import TABLE_ORDER, RunTables, StoredRunTables
from hitflow.plans.maintenance import run_column_tests
from hitflow.plans.refresh import incremental_refresh
from hitflow.plans.storage import TableStore


def nightly_reports(t: RunTables) -> dict[str, DataFrame]:
    """The KPI reports and monitors of one run date."""
    day = t.as_of - dt.timedelta(days=1)
    return {
        "daily_active_users": K.daily_active_users(t.fct_events, t.as_of, 30),
        "sessions_overview": K.sessions_overview(t.fct_sessions, t.dim_channels, t.dim_devices, t.as_of, 30),
        "conversion_funnel": K.conversion_funnel(t.fct_events, t.dim_pages, t.as_of, 7),
        "revenue_by_channel": K.revenue_by_channel(t.fct_sessions, t.dim_channels, t.as_of, 30),
        "returning_visitors": K.returning_visitors(t.fct_sessions, t.as_of, 30),
        "identity_confidence_summary": K.identity_confidence_summary(t.party_visitor_mapping),
        "party_vs_visitor_revenue": K.party_vs_visitor_revenue(
            t.dim_party_profiles, t.party_visitor_mapping, t.dim_visitor_profiles
        ),
        "hourly_traffic": E.hourly_traffic(t.stg, t.as_of - dt.timedelta(days=7), t.as_of),
        "geographic_distribution": E.geographic_distribution(t.stg, day),
        "browser_os_breakdown": E.browser_os_breakdown(t.stg, day),
        "traffic_source_analysis": E.traffic_source_analysis(t.stg, day),
        "event_volume_trends": Q.event_volume_trends(t.stg, t.as_of, 30),
        "null_rate_monitoring": Q.null_rate_monitoring(t.stg, t.as_of, 7),
        "duplicate_detection": Q.duplicate_detection(t.raw, day),
        "session_quality_checks": Q.session_quality_checks(t.fct_sessions, day),
        "revenue_anomalies": Q.revenue_anomalies(t.stg, t.as_of, 7),
        "late_arrival_report": Q.late_arrival_report(t.stg),
        "quality_gates": Q.quality_gates(t.raw),
        "source_freshness": Q.source_freshness(t.raw, t.run_ts),
        "partition_sizes": M.partition_sizes(t.partition_catalog),
        "identify_old_partitions": M.identify_old_partitions(t.partition_catalog, t.as_of),
        "query_cost_analysis": M.query_cost_analysis(t.query_jobs, t.run_ts),
    }


def daily_reporting_run(spark: SparkSession, source_dir: str, store: TableStore, as_of=None, run_ts=None) -> DataFrame:
    """Refresh, report, test and reconcile; one row per step with rows and seconds."""
    base = RunTables(spark, source_dir, as_of, run_ts)
    steps = []
    t0 = time.perf_counter()
    refreshed = incremental_refresh(base.raw, store, base.as_of, base.run_ts)
    n = sum(r.rows_written for r in refreshed.collect())
    steps.append(("incremental_refresh", n, time.perf_counter() - t0))
    t = StoredRunTables(spark, source_dir, store, base.as_of, base.run_ts)
    for name, df in nightly_reports(t).items():
        t0 = time.perf_counter()
        df.write.mode("overwrite").parquet(store.path(f"reports/{name}"))
        rows = spark.read.parquet(store.path(f"reports/{name}")).count()
        steps.append((name, rows, time.perf_counter() - t0))
    t0 = time.perf_counter()
    tests = run_column_tests({n: t.table(n) for n in TABLE_ORDER}, store)
    failed = tests.where("status = 'fail'").count()
    steps.append(("run_column_tests", failed, time.perf_counter() - t0))
    t0 = time.perf_counter()
    rec = V.reconcile_staging_marts(t.stg, t.fct_events, t.fct_sessions, base.as_of - dt.timedelta(days=1))
    rec.write.mode("overwrite").parquet(store.path("reports/reconcile_staging_marts"))
    steps.append(("reconcile_staging_marts", 1, time.perf_counter() - t0))
    return spark.createDataFrame(
        [(s, int(r), float(round(sec, 3))) for s, r, sec in steps], "step string, rows long, seconds double"
    )
