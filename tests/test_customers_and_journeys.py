"""Persons, customers, journeys, products and foreign keys on made-up rows, and against plain versions."""

import collections
import datetime as dt

import pytest
from rows import feed, hit

from hitflow.operators import foreign_keys, journeys, persons, products, staging
from hitflow.plans import runs
from hitflow.plans.storage import TableStore

RUN = dt.datetime(2025, 5, 1)
DAY = dt.date(2025, 2, 19)


@pytest.fixture
def store(spark):
    return TableStore.create(spark, "test-customers")


def unified(spark, store, *hits):
    stg = staging.stage_hits(feed(spark, *(hit(hitid_low=str(i), **h) for i, h in enumerate(hits))), RUN).cache()
    found = persons.unify_person_ids(stg, store)
    return {(r.id_type, r.id_value): (r.person_id, r.ids_of_person, r.hits) for r in found.collect()}, persons.unified_customers(stg, found)


def test_chain_of_ids_is_one_person(spark, store):
    # A chain in which each hit shares one ID with the next, in an order that no step can follow at once.
    names = [f"{(i * 37) % 101:03d}" for i in range(100)]
    chain = [{"post_evar1" if i % 2 else "post_evar5": names[i], "post_evar5" if i % 2 else "post_evar1": names[i + 1]} for i in range(99)]
    found, _ = unified(spark, store, *chain, {"post_evar1": " Ann\t"}, {"post_evar1": "ann"}, {"post_evar20": "Ann"}, {"post_evar1": " "})
    ends = [v for k, v in found.items() if k[1] in names]
    assert len(ends) == 100 and len({v[0] for v in ends}) == 1 and all(v[1] == 100 for v in ends)
    assert ends[0][0] == "crm:" + min(value for kind, value in found if kind == "crm" and value in names)
    assert found["crm", "Ann"] == ("crm:Ann", 1, 1) and found["crm", "ann"] == ("crm:ann", 1, 1)
    assert found["loyalty", "Ann"] == ("loyalty:Ann", 1, 1)


def test_anonymous_hits_go_to_the_only_customer_of_a_device(spark, store):
    own, shared = {"marketing_cloud_visitor_id": "D1"}, {"marketing_cloud_visitor_id": "D2"}
    sale = {"post_product_list": "c;p;1;5.5"}
    _, customers = unified(
        spark, store,
        own | {"post_evar1": "A", "post_evar5": "a@x"}, own | sale, own | {"visit_num": 2},
        shared | {"post_evar5": "a@x"}, shared | {"post_evar1": "B"} | sale, shared | sale, {"marketing_cloud_visitor_id": ""},
    )
    got = {r.person_id: (r.known_hits, r.credited_hits, r.devices, r.sessions, r.revenue) for r in customers.collect()}
    assert got == {"crm:A": (2, 2, 2, 3, 5.5), "crm:B": (1, 0, 1, 1, 5.5)}


def test_persons_against_union_find(spark, small, store):
    stg = runs.tables(spark, small).stg
    root, hits = {}, collections.Counter()

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in stg.select("post_evar1", "post_evar20", "post_evar5").collect():
        ids = [(k, kind, v.strip(" \t\n\r\f\v")) for k, (kind, v) in enumerate(zip(("crm", "loyalty", "login"), r)) if v and v.strip(" \t\n\r\f\v")]
        for x in ids:
            root.setdefault(x, x)
            hits[x] += 1
            a, b = sorted((top(ids[0]), top(x)))
            root[b] = a
    sizes = collections.Counter(map(top, root))
    want = {(x[1], x[2], ":".join(top(x)[1:]), sizes[top(x)], hits[x]) for x in root}
    found = persons.unify_person_ids(stg, store)
    assert {tuple(r) for r in found.collect()} == want
    customers = persons.unified_customers(stg, found)
    known = sum(bool((r.a or "").strip() or (r.b or "").strip() or (r.c or "").strip()) for r in stg.selectExpr("post_evar1 a", "post_evar20 b", "post_evar5 c").collect())
    assert sum(r.known_hits for r in customers.collect()) == known


def test_channel_attribution(spark):
    day = lambda d: dt.datetime(2025, 3, 1) + dt.timedelta(days=d)
    rows = [  # made-up sessions: id, customer, channel, revenue, start
        ("s1", "p", 1, 0.0, day(0)), ("s2", "p", 2, 0.0, day(20)), ("s3", "p", 1, 30.0, day(30)), ("s4", "p", 3, 10.0, day(50.5)),
        ("a", "q", 3, 8.0, day(1)), ("b", "q", 2, 0.0, day(1)),  # the purchase comes last although "a" < "b"
        ("x", "p", 2, 5.0, None), ("y", None, 1, 7.0, day(3)), ("z", "r", 1, 0.0, day(3)),
    ]
    sessions = spark.createDataFrame(rows, "session_id string, party_id string, channel_sk long, session_revenue double, session_start_timestamp timestamp")
    channels = spark.createDataFrame([(k, f"c{k}", "t") for k in (1, 2, 3, 4)], "channel_sk long, channel_name string, channel_type string")
    got = {r.channel_name: tuple(r)[2:] for r in journeys.channel_attribution(sessions, channels).collect()}
    # s3 is touched by s1, s2, s3; s4 by s3 and itself, as s2 started 30.5 days before.
    assert got["c1"] == pytest.approx((3, 30 + 10 + 7, 30 + 7, 20 + 5 + 7))
    assert got["c2"] == pytest.approx((3, 8 + 5, 5, 10 + 4 + 5))
    assert got["c3"] == pytest.approx((2, 0, 10 + 8, 5 + 4))


def test_attribution_conserves_revenue(spark, small):
    t = runs.tables(spark, small)
    sessions = t.fct_sessions.cache()
    total = sum(r.session_revenue for r in sessions.where("session_revenue > 0").collect())
    rows = journeys.channel_attribution(sessions, t.dim_channels).collect()
    for column in ("first_touch_revenue", "last_touch_revenue", "linear_revenue"):
        assert sum(r[column] for r in rows) == pytest.approx(total)


def test_page_flow(spark, small):
    stg = runs.tables(spark, small).stg.cache()
    visits, want = collections.defaultdict(list), collections.defaultdict(list)
    low = lambda x: (x is not None, x)
    for r in stg.where("event_type = 'page_view' and session_id is not null and page_path is not null").collect():
        visits[r.session_id].append((low(r.event_timestamp), low(r.page_sequence_in_session), low(r.hit_id), r.page_path))
    for session, views in visits.items():
        pages = [None, *(v[3] for v in sorted(views)), None]
        for pair in zip(pages, pages[1:]):
            want[pair].append(session)
    out = collections.Counter()
    for (page, _), found in want.items():
        out[page] += len(found)
    got = {(r.from_page, r.to_page): (r.steps, r.sessions, r.share) for r in journeys.page_flow(stg).collect()}
    assert got == {k: (len(v), len(set(v)), len(v) / out[k[0]]) for k, v in want.items()}


def test_retention_cohorts(spark):
    rows = [("a", "2025-03-02", 1.5), ("a", "2025-03-03", 0.0), ("a", "2025-03-17", 2.0), ("b", "2025-02-24", 0.0), ("c", "2025-03-05", 4.0), (None, "2025-03-05", 9.0), ("d", None, 9.0)]
    sessions = spark.createDataFrame(rows, "visitor_id string, day string, session_revenue double").selectExpr("visitor_id", "cast(day as date) session_date", "session_revenue")
    got = {(str(r.cohort_week), r.weeks_since): tuple(r)[2:] for r in journeys.visitor_retention_cohorts(sessions).collect()}
    assert got == {
        ("2025-02-24", 0): (2, 2, 1.0, 2, 1.5), ("2025-02-24", 1): (2, 1, 0.5, 1, 0.0), ("2025-02-24", 3): (2, 1, 0.5, 1, 2.0),
        ("2025-03-03", 0): (1, 1, 1.0, 1, 4.0),
    }


def test_product_fact(spark, store):
    raw = feed(
        spark,
        hit(hitid_low="1", post_product_list="a; P ;2;1.5,,x,;;N/A;-3,a; P ;2;1.5"), hit(hitid_low="2", post_product_list=",,"),
        hit(hitid_low="3"), hit(hitid_low="4", post_product_list="z;z;1;1", dt=DAY + dt.timedelta(days=1)),
    )
    for _ in range(2):  # a second run leaves the table as it is
        stored = products.write_product_fact(store, raw, DAY, RUN)
        got = [tuple(r) for r in stored.select("hit_id", "item_number", "category", "product", "quantity", "amount").orderBy("item_number").collect()]
        assert got == [("1-1", 1, "a", " P ", 2.0, 1.5), ("1-1", 2, "x", None, None, None), ("1-1", 3, "", "", None, -3.0), ("1-1", 4, "a", " P ", 2.0, 1.5)]


def test_product_amounts_sum_to_revenue(spark, odd, store):
    t = runs.tables(spark, odd)
    amounts = collections.defaultdict(list)
    for r in products.write_product_fact(store, t.raw, t.as_of, t.run_ts).where("amount is not null").collect():
        amounts[r.hit_id].append(r.amount)
    revenue = {r.hit_id: r.revenue for r in t.stg_to_date.where("revenue is not null").collect()}
    assert {k: pytest.approx(sum(v)) for k, v in amounts.items()} == revenue


def test_foreign_keys(spark, small):
    t = runs.tables(spark, small)
    tables = {name: t.table(name).cache() for name in {*foreign_keys.FOREIGN_KEYS, "dim_visitor_profiles", "dim_pages", "dim_devices", "dim_channels", "dim_geos", "dim_campaigns"}}
    tables["dim_devices"] = tables["dim_devices"].limit(3)  # leaves orphans
    rows = foreign_keys.foreign_key_report(tables).collect()
    assert len(rows) == 14
    for r in rows:
        ref, column = foreign_keys.FOREIGN_KEYS[r.fact_table][r.column_name]
        held = {x[0] for x in tables[ref].select(column).collect()}
        keys = [x[0] for x in tables[r.fact_table].select(r.column_name).collect()]
        assert (r.referenced_table, r.total_rows, r.null_rows) == (ref, len(keys), keys.count(None))
        assert r.orphan_rows == sum(k is not None and k not in held for k in keys)
    assert any(r.orphan_rows for r in rows if r.referenced_table == "dim_devices")
    empty = foreign_keys.foreign_key_report({name: table.limit(0) for name, table in tables.items()})
    assert [r.total_rows for r in empty.collect()] == [0] * 14
