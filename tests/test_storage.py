"""Stored-table jobs: refresh, merges, retention and erasure laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitflow.plans.build import RunTables
from hitflow.operators.staging import repeated_hits, stage_hits
from hitflow.plans.feed import stage_feed
from hitflow.plans.refresh import incremental_refresh, read_table, stored_tables, with_session_hash_in
from hitflow.plans.storage import TableStore, merge_upsert
from rows import feed, hit

T0 = 1_741_000_000  # 2025-03-03 11:06:40 UTC


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark, small):
    t = RunTables(spark, small)
    store = TableStore.create(spark, "test-refresh")
    first = {r.table_name: r for r in incremental_refresh(t.raw, store, t.as_of, t.run_ts).collect()}
    return t, store, first


def test_first_build_matches_the_builds(built):
    t, store, first = built
    assert first["fct_events"].rows_stored == t.fct_events.count()
    assert first["fct_sessions"].rows_stored == t.fct_sessions.count()
    assert first["dim_pages"].rows_stored == t.dim_pages.count()
    assert first["dim_visitor_profiles"].rows_stored == t.dim_visitor_profiles.count()
    assert rows(read_table(store, "fct_sessions")) == rows(t.fct_sessions)


def test_rerun_changes_nothing(built):
    t, store, first = built
    before = {n: rows(df) for n, df in stored_tables(store).items()}
    again = {r.table_name: r.rows_stored for r in incremental_refresh(t.raw, store, t.as_of, t.run_ts).collect()}
    assert again == {n: r.rows_stored for n, r in first.items()}
    after = {n: rows(df) for n, df in stored_tables(store).items()}
    assert before == after


def test_session_hits_and_revenue_are_conserved(built):
    t, store, _ = built
    s = read_table(store, "fct_sessions").agg(F.sum("pageviews"), F.sum("session_revenue")).first()
    e = read_table(store, "fct_events").where("session_id is not null").agg(F.count("*"), F.sum("revenue")).first()
    assert s[0] == e[0]
    assert abs((s[1] or 0) - (e[1] or 0)) < 1e-6


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k int, v string")
    plain = sorted((k if k is not None else -1, v) for k, v in merge_upsert(target, source, ["k"]).collect())
    assert plain == [(-1, "N"), (-1, "n"), (1, "a"), (2, "B"), (3, "c")]
    got = rows(merge_upsert(target, source, ["k"], null_safe=True).fillna(-1))
    assert got == [(-1, "N"), (1, "a"), (2, "B"), (3, "c")]


def test_store_refuses_to_delete_what_it_did_not_create(spark, small):
    owned = TableStore.create(spark, "test-owned")
    foreign = TableStore(spark, owned.root)
    with pytest.raises(PermissionError):
        foreign._remove(owned.path("stg_events"))


def test_lag_bounded_session_refresh_equals_full_search(spark, small):
    t = RunTables(spark, small)
    start = t.as_of - dt.timedelta(days=2)
    results = []
    for lag in (None, 30):
        store = TableStore.create(spark, "test-lag")
        incremental_refresh(t.raw, store, start, t.run_ts).collect()
        incremental_refresh(t.raw, store, t.as_of, t.run_ts, max_delivery_lag_days=lag).collect()
        results.append(rows(read_table(store, "fct_sessions")))
    assert results[0] == results[1]


def test_redelivered_only_hit_of_a_date_is_stored_once(spark):
    day = [dt.date(2025, 2, 19) + dt.timedelta(days=k) for k in range(3)]
    other = hit(hitid_high="2", visid_low="300", dt=day[0])
    before = feed(spark, other, hit(dt=day[1]))
    after = feed(spark, other, hit(dt=day[1]), hit(dt=day[2]))
    store = TableStore.create(spark, "redelivered")
    for k, raw in ((1, before), (2, after)):
        reopened = TableStore(spark, store.root)
        incremental_refresh(raw, reopened, day[k], dt.datetime(2025, 3, 1)).collect()
    for table, key in (("stg_events", "hit_id"), ("fct_events", "event_id"), ("fct_sessions", "session_id")):
        keys = [r[0] for r in read_table(store, table).select(key).collect()]
        assert len(keys) == len(set(keys)) == 2, table


def test_hit_delivered_again_with_another_visit_leaves_one_session(spark):
    store, day = TableStore.create(spark, "test-moved-hit"), dt.date(2025, 2, 19)
    first = hit(hitid_low="1", visit_num=1)
    incremental_refresh(feed(spark, first, hit(hitid_low="2", visit_num=5)), store, day, dt.datetime(2025, 2, 20))
    later = feed(spark, first, hit(hitid_low="2", visit_num=5), hit(hitid_low="1", visit_num=2, dt=day + dt.timedelta(days=1)))
    for _ in range(2):
        incremental_refresh(later, store, day + dt.timedelta(days=1), dt.datetime(2025, 2, 21))
        assert sorted(r.session_id for r in read_table(store, "fct_sessions").collect()) == ["100-200-2", "100-200-5"]


def test_hits_of_refreshed_sessions_are_found_without_a_shuffle(spark):
    hits = spark.range(1000).selectExpr("id as hit_id", "cast(id % 100 as string) as session_id")
    touched = spark.createDataFrame([("7",), ("42",), ("gone",)], "session_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = with_session_hash_in(hits, touched)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.hit_id % 100 for r in found.collect()) == [7] * 10 + [42] * 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_staging_shuffles_only_repeated_hits(spark):
    days = [dt.date(2025, 3, d) for d in (3, 4)]
    # Made-up hits: one delivered on both days, two without ID, one excluded, and single ones.
    repeated = [hit(hitid_low="again", hit_time_gmt=T0, dt=d, post_pagename=str(d)) for d in days]
    no_id = [hit(hitid_low=None, hit_time_gmt=T0 + k, dt=days[0]) for k in range(2)]
    single = [hit(hitid_low=f"s{k}", hit_time_gmt=T0, dt=days[0]) for k in range(5)]
    raw = feed(spark, *repeated, *no_id, *single, hit(hitid_low="s1", hit_time_gmt=T0, dt=days[1], exclude_hit=1))
    assert [repeated_hits(raw).count(), raw.count()] == [2, 10]
    staged = stage_feed(raw, dt.datetime(2025, 3, 5))
    assert rows(staged.fillna("")) == rows(stage_hits(raw, dt.datetime(2025, 3, 5)).fillna(""))
    single_hits = staged._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[0]
    assert "Window" not in single_hits
