"""SCD2 laws and timeout sessions, checked against brute force on made-up rows."""

import datetime as dt
import random

from rows import feed, hit

from hitflow.operators.profiles import (
    OPEN_END,
    profiles_by_first_date,
    profiles_by_last_date,
    scd2_merge,
    stamp,
    trailing_snapshot,
    visitor_profiles,
)
from hitflow.operators.sessionize import sessionize_by_timeout
from hitflow.operators.staging import stage_hits

T0 = dt.datetime(2025, 3, 1)


def test_scd2_closes_changed_and_keeps_unchanged(spark):
    snap1 = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "k string, n int, s string")
    r1, r2 = dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3)
    closed, current = scd2_merge(None, snap1, "k", ["n", "s"], r1)
    assert closed.count() == 0 and current.count() == 2
    snap2 = spark.createDataFrame([("a", 1, None), ("b", 3, "x"), ("c", 1, "y")], "k string, n int, s string")
    closed, current = scd2_merge(current, snap2, "k", ["n", "s"], r2)
    c = {r.k: r for r in closed.collect()}
    assert list(c) == ["b"] and c["b"].valid_to == r2 and c["b"].is_current is False
    cur = {r.k: r for r in current.collect()}
    assert cur["a"].valid_from == r1 and cur["b"].valid_from == r2 and cur["c"].valid_from == r2
    assert all(r.valid_to == OPEN_END.replace(tzinfo=None) and r.is_current for r in cur.values())
    # Rerunning the same snapshot adds nothing; an absent key keeps its version.
    closed, again = scd2_merge(current, snap2.where("k != 'c'"), "k", ["n", "s"], dt.datetime(2025, 3, 4))
    assert closed.count() == 0
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in current.collect())


def made_up_hits(spark):
    """Staged hits of visitors with gaps of many days and sessions that go on over several dates."""
    rnd, rows = random.Random(3), []
    for k in range(300):
        visitor, day = rnd.randrange(12), rnd.randrange(40)
        seen = dt.datetime(2025, 3, 1) + dt.timedelta(days=day, seconds=rnd.randrange(80_000))
        rows.append(
            hit(
                hitid_low=str(k),
                visid_low=str(visitor),
                dt=seen.date(),
                date_time=seen,
                hit_time_gmt=int(seen.replace(tzinfo=dt.timezone.utc).timestamp()),
                visit_num=day // 4,
                post_product_list=rnd.choice([None, "c;a;1;0.10", "c;a;2;19.99"]),
                geo_country=rnd.choice([None, "de", "fr", "us"]),
            )
        )
    return stage_hits(feed(spark, *rows), dt.datetime(2025, 5, 1)).cache()


def test_snapshots_picked_by_first_date_equal_profiles_over_the_window(spark):
    stg = made_up_hits(spark)
    profiles = profiles_by_first_date(stg).cache()
    for day in (0, 13, 20, 39, 50, 60):
        as_of, run_ts = dt.date(2025, 3, 1) + dt.timedelta(days=day), dt.datetime(2025, 5, 1)
        want = sorted(map(tuple, visitor_profiles(stg, as_of, run_ts, 14).collect()))
        assert sorted(map(tuple, trailing_snapshot(profiles, as_of, run_ts, 14).collect())) == want


def test_profiles_by_last_date_equal_profiles_over_all_hits_so_far(spark):
    stg, run_ts = made_up_hits(spark), dt.datetime(2025, 5, 1)
    profiles = stamp(profiles_by_last_date(stg), run_ts).cache()
    for day in (0, 13, 20, 39, 50):
        date = dt.date(2025, 3, 1) + dt.timedelta(days=day)
        want = visitor_profiles(stg.where(stg["event_date"] <= date), None, run_ts, None)
        got = profiles.where(f"event_date <= '{date}' and (next_date is null or next_date > '{date}')").select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def brute_sessions(hits, minutes):
    out = {}
    by_v = {}
    for h, v, ts in hits:
        by_v.setdefault(v, []).append((ts, h))
    for v, hs in by_v.items():
        hs.sort()
        idx, start, prev = 0, None, None
        for ts, h in hs:
            if prev is None or (ts - prev).total_seconds() > minutes * 60:
                idx, start = idx + 1, ts
            out[h] = (idx, start)
            prev = ts
    return out


def test_timeout_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    hits = []
    # Made-up hits: a hot visitor spanning many hour buckets, gaps of exactly
    # 30 minutes, ties on time, and a few small visitors.
    t = T0
    for i in range(400):
        t += dt.timedelta(seconds=rnd.choice([1, 60, 1799, 1800, 1801, 3600, 7200]))
        hits.append((f"h{i:04d}", "hot", t))
    for v in range(5):
        for i in range(rnd.randint(1, 6)):
            hits.append((f"v{v}-{i}", f"v{v}", T0 + dt.timedelta(minutes=rnd.choice([0, 0, 29, 30, 31, 90]))))
    df = spark.createDataFrame(hits, "hit_id string, stitched_visitor_id string, event_timestamp timestamp")
    got = {r.hit_id: (r.timeout_session_index, r.timeout_session_start) for r in sessionize_by_timeout(df, 30).collect()}
    assert got == brute_sessions(hits, 30)


def test_null_times_and_visitors_are_left_out(spark):
    df = spark.createDataFrame(
        [("a", "v", T0), ("b", None, T0), ("c", "v", None)], "hit_id string, stitched_visitor_id string, event_timestamp timestamp"
    )
    assert [r.hit_id for r in sessionize_by_timeout(df).collect()] == ["a"]
