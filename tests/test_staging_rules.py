"""Hand-computed staging rules on made-up hits."""

import datetime as dt

from rows import feed, hit

from hitflow.operators import staging as S


def one(df, col):
    return [r[col] for r in df.collect()]


def test_excluded_hits_are_dropped(spark):
    raw = feed(spark, hit(hitid_low="1", exclude_hit=None), hit(hitid_low="2", exclude_hit=0), hit(hitid_low="3", exclude_hit=1))
    assert sorted(one(S.dedupe_hits(raw), "hit_id")) == ["1-1", "1-2"]


def test_visitor_ids_prefer_processed_halves_and_null_propagates(spark):
    raw = feed(
        spark,
        hit(post_visid_high="9", post_visid_low=None, visid_high="1", visid_low="2"),
        hit(hitid_low=None, marketing_cloud_visitor_id="", visit_num=None),
    )
    rows = S.hit_identity_keys(raw).collect()
    assert rows[0]["visitor_id"] == "9-2" and rows[0]["stitched_visitor_id"] == "9-2"
    assert rows[0]["session_id"] == "9-2-1"
    assert rows[1]["hit_id"] is None
    assert rows[1]["stitched_visitor_id"] == ""  # an empty device ID still wins
    assert rows[1]["session_id"] is None


def test_party_resolution_trims_all_whitespace_and_keeps_case(spark):
    raw = feed(
        spark,
        hit(post_evar1=" \tCR1\n", post_evar20="loy"),
        hit(post_evar1=" ", post_evar20="", post_evar5="\u000blogin7 "),
        hit(marketing_cloud_visitor_id=""),
        hit(marketing_cloud_visitor_id="M1"),
        hit(),
        hit(post_evar1="cr1"),
    )
    got = [(r.party_id, r.party_id_source) for r in S.resolve_party(raw).collect()]
    assert got == [
        ("CR1", "crm"),
        ("login7", "login"),
        ("100-200", "mcid"),
        ("M1", "mcid"),
        ("100-200", "legacy_visitor"),
        ("cr1", "crm"),
    ]


def test_url_parsing(spark):
    raw = feed(
        spark,
        hit(post_page_url="https://a.com:8/p q?x=1#f", post_referrer="//u:p@Ref.ORG/x"),
        hit(post_page_url="a.com"),
        hit(post_page_url=None),
        hit(post_page_url="/only/path?q"),
    )
    got = [(r.page_host, r.page_path, r.referrer_host) for r in S.parse_hit_urls(raw).collect()]
    assert got == [("a.com", "/p q", "Ref.ORG"), ("a.com", "/", None), (None, None, None), (None, "/only/path", None)]


def test_product_revenue(spark):
    raw = feed(
        spark,
        hit(post_product_list="c;a;2;10.50,c;b;1;4.25"),
        hit(post_product_list="c;a;1;x"),
        hit(post_product_list="c;a"),
        hit(post_product_list=",,c;a;1;-3,c;b;1;N/A,c;d;1;1e2"),
        hit(post_product_list=""),
        hit(post_product_list="c;a;1; 5,c;b;1;NaN,c;e;1;Infinity"),
        hit(post_product_list=None),
    )
    assert one(S.hit_revenue(raw), "revenue") == [14.75, None, None, 97.0, None, None, None]


def test_revenue_of_very_large_and_very_small_amounts(spark):
    from hitflow.functions.columns import decimal_sum, round2

    raw = feed(
        spark,
        hit(hitid_low="1", post_product_list="c;a;1;1e30"),
        hit(hitid_low="2", post_product_list="c;a;1;1e-12"),
        hit(hitid_low="3", post_product_list="c;a;1;9e28,c;b;1;9e28"),
        hit(hitid_low="4", post_product_list="c;a;1;1e400"),
        hit(hitid_low="5", post_product_list="c;a;1;5\n"),
        hit(hitid_low="6", post_product_list="c;a;1;0.1,c;b;1;0.2"),
    )
    revenue = S.hit_revenue(raw)
    assert one(revenue, "revenue") == [1e30, 1e-12, 1.8e29, None, None, 0.3]
    assert one(revenue.agg(decimal_sum("revenue").alias("s")), "s") == [1.18e30]
    amounts = spark.createDataFrame([(3e17,), (-2.345,), (1e300,), (None,)], "x double")
    assert one(amounts.select(round2("x").alias("x")), "x") == [3e17, -2.35, 1e300, None]


def test_run_date_of_an_empty_feed_is_today(spark):
    from hitflow.operators.quality import source_freshness
    from hitflow.plans.build import default_run_date, run_time_for

    empty = feed(spark, hit()).where("false")
    run_ts = run_time_for(default_run_date(empty))
    assert [tuple(r) for r in source_freshness(empty, run_ts).collect()] == [(None, None, "error")]


def test_event_types_and_lists(spark):
    raw = feed(
        spark,
        hit(page_event=0, post_event_list="200, 201"),
        hit(page_event=13, post_event_list=None, event_list="200,,201"),
        hit(page_event=None, post_event_list=""),
        hit(page_event=99),
        hit(page_event=12, hit_time_gmt=None),
    )
    rows = S.classify_hit_events(raw).collect()
    assert [r.event_type for r in rows] == ["page_view", "custom_link", "other", "other", "exit_link"]
    assert [r.event_list for r in rows] == [["200", " 201"], ["200", "", "201"], [""], None, None]
    assert rows[0].event_hour == 21 and rows[0].event_timestamp == dt.datetime(2025, 2, 19, 21, 20)
    assert rows[4].event_timestamp is None and rows[4].event_hour is None


def test_traffic_source_rule_order(spark):
    raw = feed(
        spark,
        hit(post_referrer=None, post_campaign="c1"),
        hit(post_referrer="r", post_search_engine="g", post_campaign="c1"),
        hit(post_referrer="r", post_campaign="c1", post_campaign_source="News"),
        hit(post_referrer="", post_search_engine=None),
    )
    got = [(r.traffic_source, r.attributed_source) for r in S.attribute_traffic_source(raw).collect()]
    assert got == [("direct", "direct"), ("organic_search", "organic_search"), ("paid", "News"), ("referral", "referral")]


def test_dimension_keys_are_injective_and_stable(spark):
    raw = feed(
        spark,
        hit(country="a", region=None, city="x"),
        hit(country=None, region="a", city="x"),
        hit(country="a|", region="", city="x"),
        hit(country="a", region="|", city="x"),
        hit(country="a", region=None, city="x"),
    )
    keys = one(S.dimension_keys(raw), "geo_sk")
    assert None not in keys
    assert len(set(keys[:4])) == 4 and keys[0] == keys[4]


def test_dedupe_prefers_latest_delivery_then_latest_time(spark):
    raw = feed(
        spark,
        hit(hitid_low="1", dt=dt.date(2025, 2, 19), post_pagename="first"),
        hit(hitid_low="1", dt=dt.date(2025, 2, 21), post_pagename="late copy"),
        hit(hitid_low="2", hit_time_gmt=None, post_pagename="no time"),
        hit(hitid_low="2", hit_time_gmt=5, post_pagename="with time"),
        hit(hitid_low=None, post_pagename="null a"),
        hit(hitid_low=None, post_pagename="null b"),
    )
    got = {r.hit_id: r.post_pagename for r in S.dedupe_hits(raw).collect()}
    assert got["1-1"] == "late copy" and got["1-2"] == "with time"
    assert None in got and len(got) == 3
