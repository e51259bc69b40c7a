"""Each job equals its reference SQL (run in DuckDB over the same Parquet tables)."""

import pytest
from support import assert_same, duck
from hitflow.operators import kpis as K
from hitflow.operators import quality as Q
from hitflow.operators import staging_sql as SS
from hitflow.operators import validation as V
from hitflow.operators.sessionize import SESSIONIZE_BY_TIMEOUT_SQL
from hitflow.plans import runs
from hitflow.plans.build import TABLE_ORDER, RunTables
from hitflow.plans.reference import over_run


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_staging_rules(spark, folder):
    t = RunTables(spark, folder)
    con = duck(folder)
    from hitflow.operators import staging as S

    assert_same(S.hit_identity_keys(t.raw), con, SS.HIT_IDENTITY_KEYS_SQL)
    assert_same(S.hit_revenue(t.raw), con, SS.HIT_REVENUE_SQL)
    assert_same(S.dimension_keys(t.raw), con, SS.DIMENSION_KEYS_SQL)
    assert_same(S.dedupe_hits(t.raw), con, SS.DEDUPE_HITS_SQL)


def test_run_tables(spark, folder):
    t = RunTables(spark, folder)
    con = duck(folder)
    for name in TABLE_ORDER:
        sql = over_run(f"SELECT * FROM {'stg' if name == 'stg_events' else name}")
        assert_same(t.table(name), con, sql)


REPORTS = [
    ("run_daily_active_users", K.DAILY_ACTIVE_USERS_SQL, {"days": 30}),
    ("run_sessions_overview", K.SESSIONS_OVERVIEW_SQL, {"days": 30}),
    ("run_conversion_funnel", K.CONVERSION_FUNNEL_SQL, {"days": 7}),
    ("run_revenue_by_channel", K.REVENUE_BY_CHANNEL_SQL, {"days": 30}),
    ("run_returning_visitors", K.RETURNING_VISITORS_SQL, {"days": 30}),
    ("run_cross_device_journey", K.CROSS_DEVICE_JOURNEY_SQL, {"party_id": "", "sample": 10}),
    ("run_identity_confidence_summary", K.IDENTITY_CONFIDENCE_SUMMARY_SQL, {}),
    ("run_party_vs_visitor_revenue", K.PARTY_VS_VISITOR_REVENUE_SQL, {}),
    ("run_event_volume_trends", Q.EVENT_VOLUME_TRENDS_SQL, {"days": 30}),
    ("run_null_rate_monitoring", Q.NULL_RATE_MONITORING_SQL, {"days": 7}),
    ("run_revenue_anomalies", Q.REVENUE_ANOMALIES_SQL, {"days": 7}),
    ("run_late_arrival_report", Q.LATE_ARRIVAL_REPORT_SQL, {}),
    ("run_check_not_null", V.CHECK_NOT_NULL_SQL, {}),
    ("run_check_unique", V.CHECK_UNIQUE_SQL, {}),
    ("run_sessionize_by_timeout", SESSIONIZE_BY_TIMEOUT_SQL, {"minutes": 30}),
]


@pytest.mark.parametrize("job,sql,params", REPORTS, ids=[r[0] for r in REPORTS])
def test_reports(spark, folder, job, sql, params):
    con = duck(folder)
    assert_same(getattr(runs, job)(spark, folder), con, over_run(sql, **params))
