"""Plan shape: no Python UDFs, filters reach the scan, one exchange per session fact."""

from hitflow.plans import runs
from hitflow.plans.build import RunTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_anywhere(spark, small):
    for job in ("run_build_session_fact", "run_daily_active_users", "run_conversion_funnel", "run_sessionize_by_timeout"):
        p = plan(getattr(runs, job)(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job


def test_excluded_hit_filter_reaches_the_scan(spark, small):
    p = plan(RunTables(spark, small).fct_events)
    assert "PushedFilters: [" in p and "exclude_hit" in p.split("PushedFilters: [")[1].split("]")[0]


def test_reports_on_stored_staging_prune_date_partitions(spark, small):
    from hitflow.operators.kpis import daily_active_users
    from hitflow.operators.facts import fct_events
    from hitflow.plans.maintenance import write_staging
    from hitflow.plans.storage import TableStore

    t = RunTables(spark, small)
    stored = write_staging(TableStore.create(spark, "test-plans"), t.raw, t.run_ts)
    p = plan(daily_active_users(fct_events(stored, t.as_of), t.as_of, 30))
    assert "PartitionFilters: [" in p and "event_date" in p.split("PartitionFilters: [")[1].split("]")[0]
    scan = p.split("ReadSchema: struct<")[1].split(">")[0]
    assert set(c.split(":")[0] for c in scan.split(",")) == {"stitched_visitor_id", "session_id", "revenue"}


def test_session_fact_is_one_aggregate_exchange(spark, small):
    t = RunTables(spark, small)
    p = plan(t.fct_sessions)
    # One exchange for the deduplication of hits, one for the session aggregate.
    assert p.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p


def test_dedupe_limits_groups_before_the_shuffle(spark, small):
    p = plan(RunTables(spark, small).stg)
    head, tail = p.split("Exchange hashpartitioning", 1)
    assert "WindowGroupLimit" in tail  # partial top-1 per hit ID below the exchange


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    def dates():
        t = RunTables(spark, small)
        s = sorted((r.session_id, r.session_date, r.duration_sec) for r in t.fct_sessions.collect())
        h = sorted(tuple(r) for r in runs.run_hourly_traffic(spark, small).collect())
        return s, h

    before = dates()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = dates()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
