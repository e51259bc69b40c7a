"""Reference SQL of the staging jobs (DuckDB, over the table `hit_data`)."""

from __future__ import annotations

from hitflow.schema import HIT_FEED_SCHEMA

from hitflow.operators.sqltext import (
    AMOUNT_PATTERN,
    WHITESPACE_SQL,
    host_sql,
    key_sql,
    path_sql,
    with_ctes,
)

_LEGACY = "(coalesce(post_visid_high, visid_high) || '-' || coalesce(post_visid_low, visid_low))"
_STITCHED = f"coalesce(marketing_cloud_visitor_id, {_LEGACY})"
_TRAFFIC = (
    "(CASE WHEN post_referrer IS NULL THEN 'direct' WHEN post_search_engine IS NOT NULL THEN 'organic_search' "
    "WHEN post_campaign IS NOT NULL THEN 'paid' ELSE 'referral' END)"
)
_ATTRIBUTED = f"coalesce(post_campaign_source, {_TRAFFIC})"
_CRM = f"nullif(trim(post_evar1, {WHITESPACE_SQL}), '')"
_LOY = f"nullif(trim(post_evar20, {WHITESPACE_SQL}), '')"
_LOGIN = f"nullif(trim(post_evar5, {WHITESPACE_SQL}), '')"
_AMOUNTS = (
    "list_filter(list_transform(list_filter(list_transform(list_filter(string_split(post_product_list, ','), "
    "lambda i: i <> ''), lambda i: string_split(i, ';')[4]), lambda a: regexp_full_match(a, '"
    + AMOUNT_PATTERN
    + "')), lambda a: TRY_CAST(a AS DECIMAL(38,9))), lambda a: a IS NOT NULL)"
)

# Staging expressions per column, over raw feed columns.
STAGED_EXPRESSIONS = {
    "hit_id": "(hitid_high || '-' || hitid_low)",
    "visitor_id": _LEGACY,
    "mcid": "marketing_cloud_visitor_id",
    "stitched_visitor_id": _STITCHED,
    "session_id": f"({_STITCHED} || '-' || visit_num::VARCHAR)",
    "event_timestamp": "to_timestamp(hit_time_gmt)",
    "event_date": "dt",
    "event_hour": "CAST(floor(((hit_time_gmt % 86400) + 86400) % 86400 / 3600) AS BIGINT)",
    "session_number": "visit_num",
    "page_sequence_in_session": "visit_page_num",
    "event_type": (
        "(CASE page_event WHEN 0 THEN 'page_view' WHEN 10 THEN 'link_click' WHEN 11 THEN 'download' "
        "WHEN 12 THEN 'exit_link' WHEN 13 THEN 'custom_link' ELSE 'other' END)"
    ),
    "event_list": "string_split(coalesce(post_event_list, event_list), ',')",
    "page_url": "post_page_url",
    "page_name": "post_pagename",
    "page_host": host_sql("post_page_url"),
    "page_path": path_sql("post_page_url"),
    "referrer_url": "post_referrer",
    "referrer_host": host_sql("post_referrer"),
    "traffic_source": _TRAFFIC,
    "search_engine": "post_search_engine",
    "search_keywords": "post_keywords",
    "campaign_id": "post_campaign",
    "campaign_source": "post_campaign_source",
    "campaign_medium": "post_campaign_medium",
    "attributed_source": _ATTRIBUTED,
    "geo_country": "country",
    "geo_region": "region",
    "geo_city": "city",
    "geo_postal_code": "geo_zip",
    "browser_name": "browser",
    "operating_system": "os",
    "is_mobile": "(mobile_id IS NOT NULL)",
    "revenue": f"(CASE WHEN len({_AMOUNTS}) > 0 THEN list_sum({_AMOUNTS})::DOUBLE END)",
    "party_id": f"coalesce({_CRM}, {_LOY}, {_LOGIN}, nullif(marketing_cloud_visitor_id, ''), {_LEGACY})",
    "party_id_source": (
        f"(CASE WHEN {_CRM} IS NOT NULL THEN 'crm' WHEN {_LOY} IS NOT NULL THEN 'loyalty' "
        f"WHEN {_LOGIN} IS NOT NULL THEN 'login' WHEN marketing_cloud_visitor_id IS NOT NULL THEN 'mcid' "
        "ELSE 'legacy_visitor' END)"
    ),
    **{
        v: v
        for v in (
            "post_evar1",
            "post_evar2",
            "post_evar3",
            "post_evar4",
            "post_evar5",
            "post_evar10",
            "post_evar20",
            "post_evar50",
            "post_prop1",
            "post_prop2",
            "post_prop3",
            "post_prop4",
            "post_prop5",
        )
    },
    "page_sk": key_sql(path_sql("post_page_url"), "post_pagename"),
    "device_sk": key_sql("browser", "os", "(mobile_id IS NOT NULL)"),
    "geo_sk": key_sql("country", "region", "city"),
    "channel_sk": key_sql(_ATTRIBUTED, _TRAFFIC),
    "campaign_sk": key_sql("post_campaign"),
    "is_late_arrival": "FALSE",
    "_loaded_at": "{run_ts}",
}


def raw_projection_sql(names: list[str], source: str = "hit_data") -> str:
    """SELECT of some staging expressions over every raw row."""
    cols = ",\n  ".join(f"{STAGED_EXPRESSIONS[n]} AS {n}" for n in names)
    return f"SELECT\n  {cols}\nFROM {source}"


# Valid hits, deduplicated by hit ID (latest feed date, then latest hit time,
# then every other column so that the survivor is repeatable).
DEDUPED_HITS_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT (hitid_high || '-' || hitid_low) AS hit_id, *,
    row_number() OVER (
      PARTITION BY (hitid_high || '-' || hitid_low)
      ORDER BY dt DESC NULLS LAST, hit_time_gmt DESC NULLS LAST, {tie_breakers}) AS _rank
  FROM hit_data
  WHERE exclude_hit IS NULL OR exclude_hit = 0
) WHERE _rank = 1
""".replace(
    "{tie_breakers}",
    ", ".join(f"{f.name} ASC NULLS FIRST" for f in HIT_FEED_SCHEMA.fields if f.name not in ("dt", "hit_time_gmt")),
)

# The staged hit table; parameter run_ts.
STAGED_HITS_SQL = raw_projection_sql(list(STAGED_EXPRESSIONS), f"({DEDUPED_HITS_SQL}) AS deduped")

HIT_IDENTITY_KEYS_SQL = raw_projection_sql(
    [
        "hit_id",
        "visitor_id",
        "mcid",
        "stitched_visitor_id",
        "session_id",
        "session_number",
        "page_sequence_in_session",
        "event_date",
    ]
)
CLASSIFY_HIT_EVENTS_SQL = raw_projection_sql(
    ["hit_id", "event_timestamp", "event_hour", "event_date", "event_type", "event_list"]
)
PARSE_HIT_URLS_SQL = raw_projection_sql(
    ["hit_id", "page_url", "page_name", "page_host", "page_path", "referrer_url", "referrer_host"]
)
ATTRIBUTE_TRAFFIC_SOURCE_SQL = raw_projection_sql(
    [
        "hit_id",
        "traffic_source",
        "attributed_source",
        "search_engine",
        "search_keywords",
        "campaign_id",
        "campaign_source",
        "campaign_medium",
    ]
)
HIT_REVENUE_SQL = raw_projection_sql(["hit_id", "revenue"])
RESOLVE_PARTY_SQL = raw_projection_sql(["hit_id", "party_id", "party_id_source"])
DIMENSION_KEYS_SQL = raw_projection_sql(["hit_id", "page_sk", "device_sk", "geo_sk", "channel_sk", "campaign_sk"])
DEDUPE_HITS_SQL = DEDUPED_HITS_SQL


def with_staged(query: str, *more: tuple[str, str]) -> str:
    """Prefix a query with the CTE `stg` (staged hits) and further CTEs."""
    return with_ctes([("stg", STAGED_HITS_SQL), *more], query)


def staged_hits_sql(feed_filter: str | None = None) -> str:
    """The staged-hit SQL over the feed rows matching `feed_filter` (SQL predicate)."""
    if feed_filter is None:
        return STAGED_HITS_SQL
    assert STAGED_HITS_SQL.count("FROM hit_data") == 1
    return STAGED_HITS_SQL.replace("FROM hit_data", f"FROM (SELECT * FROM hit_data WHERE {feed_filter}) AS hit_data")
