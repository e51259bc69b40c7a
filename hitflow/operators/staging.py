"""Staging: from the raw hit feed to one clean, keyed row per hit.

The column rules are written once as expressions over raw feed columns; the
per-topic jobs (identity keys, event classification, URL parsing, traffic
attribution, revenue, party resolution, dimension keys) each select a slice
of them, and `stage_hits` selects all of them after deduplication.  The whole
staging step is one filter, one projection and one shuffle (on hit_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import (
    product_revenue,
    surrogate_key,
    trim_ws,
    url_host,
    utc_hour,
)
from hitflow.schema import HIT_FEED_SCHEMA, PASSTHROUGH_VARS, STAGING_COLUMNS

# page_event codes and the event type each one means; any other code is 'other'.
EVENT_TYPES = {0: "page_view", 10: "link_click", 11: "download", 12: "exit_link", 13: "custom_link"}


def valid_hits(raw: DataFrame) -> DataFrame:
    """Drop hits the source excluded (exclude_hit other than NULL or 0).

    Written as an OR of two simple predicates so that it reaches the Parquet
    scan as a pushed filter.
    """
    return raw.where(F.col("exclude_hit").isNull() | (F.col("exclude_hit") == 0))


# ---------------------------------------------------------------------------
# Column rules over raw feed columns


def hit_id_col() -> Column:
    return F.concat(F.col("hitid_high"), F.lit("-"), F.col("hitid_low"))


def legacy_visitor_col() -> Column:
    return F.concat(
        F.coalesce(F.col("post_visid_high"), F.col("visid_high")),
        F.lit("-"),
        F.coalesce(F.col("post_visid_low"), F.col("visid_low")),
    )


def stitched_visitor_col() -> Column:
    return F.coalesce(F.col("marketing_cloud_visitor_id"), legacy_visitor_col())


def session_id_col() -> Column:
    return F.concat(stitched_visitor_col(), F.lit("-"), F.col("visit_num").cast("string"))


def event_type_col() -> Column:
    expr = None
    for code, name in EVENT_TYPES.items():
        cond = F.col("page_event") == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def event_list_col() -> Column:
    return F.split(F.coalesce(F.col("post_event_list"), F.col("event_list")), ",", -1)


def traffic_source_col() -> Column:
    return (
        F.when(F.col("post_referrer").isNull(), F.lit("direct"))
        .when(F.col("post_search_engine").isNotNull(), F.lit("organic_search"))
        .when(F.col("post_campaign").isNotNull(), F.lit("paid"))
        .otherwise(F.lit("referral"))
    )


def _person_ids() -> list[tuple[Column, str]]:
    return [
        (F.nullif(trim_ws("post_evar1"), F.lit("")), "crm"),
        (F.nullif(trim_ws("post_evar20"), F.lit("")), "loyalty"),
        (F.nullif(trim_ws("post_evar5"), F.lit("")), "login"),
    ]


def _person_id_cols(precomputed: bool) -> list[tuple[Column, str]]:
    if precomputed:
        return [(F.col(f"_{label}"), label) for _, label in _person_ids()]
    return _person_ids()


def party_id_col(legacy: Column | None = None, precomputed: bool = False) -> Column:
    ids = [c for c, _ in _person_id_cols(precomputed)]
    mcid = F.nullif(F.col("marketing_cloud_visitor_id"), F.lit(""))
    return F.coalesce(*ids, mcid, legacy if legacy is not None else legacy_visitor_col())


def party_source_col(precomputed: bool = False) -> Column:
    expr = None
    for c, label in _person_id_cols(precomputed):
        expr = F.when(c.isNotNull(), F.lit(label)) if expr is None else expr.when(c.isNotNull(), F.lit(label))
    return expr.when(F.col("marketing_cloud_visitor_id").isNotNull(), F.lit("mcid")).otherwise(
        F.lit("legacy_visitor")
    )


def is_mobile_col() -> Column:
    return F.col("mobile_id").isNotNull()


def device_sk_col() -> Column:
    return surrogate_key(F.col("browser"), F.col("os"), is_mobile_col())


def geo_sk_col() -> Column:
    return surrogate_key(F.col("country"), F.col("region"), F.col("city"))


def campaign_sk_col() -> Column:
    return surrogate_key(F.col("post_campaign"))


# Intermediate columns computed once per hit before the staging projection.
# Regular expressions are not cheap, so Catalyst keeps them in this first
# projection instead of repeating them in every key that uses them.
PARTS = ("_legacy", "_page_host", "_page_raw_path", "_ref_host", "_traffic", "_crm", "_loyalty", "_login")


def with_parts(raw: DataFrame) -> DataFrame:
    """Raw hits plus the URL parts, legacy visitor ID and traffic source."""
    from hitflow.functions.columns import URL_PATTERN

    return raw.select(
        "*",
        legacy_visitor_col().alias("_legacy"),
        url_host("post_page_url").alias("_page_host"),
        F.regexp_extract(F.col("post_page_url"), URL_PATTERN, 2).alias("_page_raw_path"),
        url_host("post_referrer").alias("_ref_host"),
        traffic_source_col().alias("_traffic"),
        *[c.alias(f"_{label}") for c, label in _person_ids()],
    )


def _page_path() -> Column:
    return F.when(F.col("_page_host").isNotNull() & (F.col("_page_raw_path") == ""), F.lit("/")).otherwise(
        F.col("_page_raw_path")
    )


def staged_columns(run_ts: dt.datetime | None = None) -> dict[str, Column]:
    """Every staging column as an expression over raw columns plus `with_parts`, in order."""
    legacy = F.col("_legacy")
    stitched = F.coalesce(F.col("marketing_cloud_visitor_id"), legacy)
    traffic = F.col("_traffic")
    attributed = F.coalesce(F.col("post_campaign_source"), traffic)
    cols: dict[str, Column] = {
        "hit_id": hit_id_col(),
        "visitor_id": legacy,
        "mcid": F.col("marketing_cloud_visitor_id"),
        "stitched_visitor_id": stitched,
        "session_id": F.concat(stitched, F.lit("-"), F.col("visit_num").cast("string")),
        "event_timestamp": F.timestamp_seconds(F.col("hit_time_gmt")),
        "event_date": F.col("dt"),
        "event_hour": utc_hour("hit_time_gmt"),
        "session_number": F.col("visit_num"),
        "page_sequence_in_session": F.col("visit_page_num"),
        "event_type": event_type_col(),
        "event_list": event_list_col(),
        "page_url": F.col("post_page_url"),
        "page_name": F.col("post_pagename"),
        "page_host": F.col("_page_host"),
        "page_path": _page_path(),
        "referrer_url": F.col("post_referrer"),
        "referrer_host": F.col("_ref_host"),
        "traffic_source": traffic,
        "search_engine": F.col("post_search_engine"),
        "search_keywords": F.col("post_keywords"),
        "campaign_id": F.col("post_campaign"),
        "campaign_source": F.col("post_campaign_source"),
        "campaign_medium": F.col("post_campaign_medium"),
        "attributed_source": attributed,
        "geo_country": F.col("country"),
        "geo_region": F.col("region"),
        "geo_city": F.col("city"),
        "geo_postal_code": F.col("geo_zip"),
        "browser_name": F.col("browser"),
        "operating_system": F.col("os"),
        "is_mobile": is_mobile_col(),
        "revenue": product_revenue("post_product_list"),
        "party_id": party_id_col(legacy, precomputed=True),
        "party_id_source": party_source_col(precomputed=True),
    }
    for v in PASSTHROUGH_VARS:
        cols[v] = F.col(v)
    cols.update(
        {
            "page_sk": surrogate_key(_page_path(), F.col("post_pagename")),
            "device_sk": device_sk_col(),
            "geo_sk": geo_sk_col(),
            "channel_sk": surrogate_key(attributed, traffic),
            "campaign_sk": campaign_sk_col(),
            "is_late_arrival": F.lit(False),
            "_loaded_at": F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp(),
        }
    )
    assert tuple(cols) == STAGING_COLUMNS
    return cols


def _select(raw: DataFrame, names: list[str]) -> DataFrame:
    cols = staged_columns(None)
    return with_parts(raw).select(*[cols[n].alias(n) for n in names])


# ---------------------------------------------------------------------------
# Per-topic jobs over every raw hit (no filtering, repeated rows stay)


def hit_identity_keys(raw: DataFrame) -> DataFrame:
    """Hit ID, legacy and stitched visitor IDs and session ID of every hit."""
    return _select(
        raw,
        [
            "hit_id",
            "visitor_id",
            "mcid",
            "stitched_visitor_id",
            "session_id",
            "session_number",
            "page_sequence_in_session",
            "event_date",
        ],
    )


def classify_hit_events(raw: DataFrame) -> DataFrame:
    """Timestamp, UTC hour, feed date, event type and event list of every hit."""
    return _select(raw, ["hit_id", "event_timestamp", "event_hour", "event_date", "event_type", "event_list"])


def parse_hit_urls(raw: DataFrame) -> DataFrame:
    """Host and path of the page URL and host of the referrer of every hit."""
    return _select(raw, ["hit_id", "page_url", "page_name", "page_host", "page_path", "referrer_url", "referrer_host"])


def attribute_traffic_source(raw: DataFrame) -> DataFrame:
    """Traffic source, attributed source and the search and campaign fields."""
    return _select(
        raw,
        [
            "hit_id",
            "traffic_source",
            "attributed_source",
            "search_engine",
            "search_keywords",
            "campaign_id",
            "campaign_source",
            "campaign_medium",
        ],
    )


def hit_revenue(raw: DataFrame) -> DataFrame:
    """Revenue of every hit from its product list."""
    return _select(raw, ["hit_id", "revenue"])


def resolve_party(raw: DataFrame) -> DataFrame:
    """Party (person) behind every hit and the identity source used."""
    return _select(raw, ["hit_id", "party_id", "party_id_source"])


def dimension_keys(raw: DataFrame) -> DataFrame:
    """The five 64-bit dimension keys of every hit."""
    return _select(raw, ["hit_id", "page_sk", "device_sk", "geo_sk", "channel_sk", "campaign_sk"])


# ---------------------------------------------------------------------------
# Deduplication and the staging table


def repeated_hits(raw: DataFrame) -> DataFrame:
    """Hashes (`hit`) of the hit IDs that more than one valid hit has; the NULL hit ID counts as one."""
    ids = valid_hits(raw).select(F.xxhash64(hit_id_col()).alias("hit"))
    return ids.groupBy("hit").count().where("count > 1").select("hit")


def dedupe_hits(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per hit ID among valid hits, preferring the latest delivery.

    The survivor has the greatest feed date, then the greatest hit time; the
    remaining keys only make the choice repeatable.  All NULL hit IDs form one
    group.  `row_number() == 1` plans as a partial WindowGroupLimit before the
    exchange, so a hot hit ID (such as the NULL group) is cut to one row per
    map partition before it is shuffled.

    Given the `repeated_hits` of the feed, which every task receives, only
    their copies are shuffled.
    """
    fields = ["hit_id", *[f.name for f in HIT_FEED_SCHEMA.fields]]
    hits = valid_hits(raw).withColumn("hit_id", hit_id_col())
    first = ("dt", "hit_time_gmt")
    order = Window.partitionBy("hit_id").orderBy(
        *[F.col(c).desc_nulls_last() for c in first],
        *[F.col(f.name).asc_nulls_first() for f in HIT_FEED_SCHEMA.fields if f.name not in first],
    )
    single = None
    if repeated is not None:
        same = F.xxhash64("hit_id") == F.col("hit")
        single = hits.join(F.broadcast(repeated), same, "left_anti").select(*fields)
        hits = hits.join(F.broadcast(repeated), same, "left_semi")
    latest = hits.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).select(*fields)
    return latest if single is None else single.unionByName(latest)


def stage_hits(
    raw: DataFrame, run_ts: dt.datetime, extra_columns: tuple[str, ...] = (), repeated: DataFrame | None = None
) -> DataFrame:
    """The staging table: valid hits, deduplicated, with every derived column.

    `extra_columns` names further raw columns to pass through unchanged after
    the standard ones.  `repeated` is as in `dedupe_hits`.
    """
    deduped = with_parts(dedupe_hits(raw, repeated))
    cols = staged_columns(run_ts)
    out = [c.alias(n) for n, c in cols.items()]
    out += [F.col(c) for c in extra_columns if c not in cols]
    return deduped.select(*out)
