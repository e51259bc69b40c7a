"""Declared schemas of the source tables and the column layout of staging."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S, _L = StringType(), LongType()

# The raw hit feed, one row per delivered hit.
HIT_FEED_SCHEMA = StructType(
    [
        StructField("hitid_high", _S),
        StructField("hitid_low", _S),
        StructField("post_visid_high", _S),
        StructField("post_visid_low", _S),
        StructField("visid_high", _S),
        StructField("visid_low", _S),
        StructField("marketing_cloud_visitor_id", _S),
        StructField("hit_time_gmt", _L),
        StructField("date_time", TimestampType()),
        StructField("dt", DateType()),
        StructField("visit_num", _L),
        StructField("visit_page_num", _L),
        StructField("page_event", _L),
        StructField("exclude_hit", _L),
        StructField("post_event_list", _S),
        StructField("event_list", _S),
        StructField("post_page_url", _S),
        StructField("post_pagename", _S),
        StructField("post_referrer", _S),
        StructField("post_search_engine", _S),
        StructField("post_keywords", _S),
        StructField("post_campaign", _S),
        StructField("post_campaign_source", _S),
        StructField("post_campaign_medium", _S),
        StructField("country", _S),
        StructField("region", _S),
        StructField("city", _S),
        StructField("geo_zip", _S),
        StructField("browser", _S),
        StructField("os", _S),
        StructField("mobile_id", _S),
        StructField("post_product_list", _S),
        StructField("post_evar1", _S),
        StructField("post_evar2", _S),
        StructField("post_evar3", _S),
        StructField("post_evar4", _S),
        StructField("post_evar5", _S),
        StructField("post_evar10", _S),
        StructField("post_evar20", _S),
        StructField("post_evar50", _S),
        StructField("post_prop1", _S),
        StructField("post_prop2", _S),
        StructField("post_prop3", _S),
        StructField("post_prop4", _S),
        StructField("post_prop5", _S),
    ]
)

# Warehouse job log.
QUERY_JOBS_SCHEMA = StructType(
    [
        StructField("job_id", _S),
        StructField("creation_time", TimestampType()),
        StructField("job_type", _S),
        StructField("state", _S),
        StructField("query_priority", _S),
        StructField("user_email", _S),
        StructField("query", _S),
        StructField("total_bytes_processed", _L),
        StructField("total_bytes_billed", _L),
        StructField("total_slot_ms", _L),
    ]
)

# Warehouse partition catalog.
PARTITION_CATALOG_SCHEMA = StructType(
    [
        StructField("table_catalog", _S),
        StructField("table_schema", _S),
        StructField("table_name", _S),
        StructField("partition_id", _S),
        StructField("total_rows", _L),
        StructField("total_logical_bytes", _L),
        StructField("last_modified_time", TimestampType()),
        StructField("storage_tier", _S),
    ]
)

# Privacy erasure requests.
ERASURE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", _L),
        StructField("received_at", TimestampType()),
        StructField("subject_type", _S),
        StructField("subject_id", _S),
        StructField("channel", _S),
        StructField("status", _S),
    ]
)

# Custom variables passed through from the feed to staging.
PASSTHROUGH_VARS = (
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

# Column order of the staged hit table.
STAGING_COLUMNS = (
    "hit_id",
    "visitor_id",
    "mcid",
    "stitched_visitor_id",
    "session_id",
    "event_timestamp",
    "event_date",
    "event_hour",
    "session_number",
    "page_sequence_in_session",
    "event_type",
    "event_list",
    "page_url",
    "page_name",
    "page_host",
    "page_path",
    "referrer_url",
    "referrer_host",
    "traffic_source",
    "search_engine",
    "search_keywords",
    "campaign_id",
    "campaign_source",
    "campaign_medium",
    "attributed_source",
    "geo_country",
    "geo_region",
    "geo_city",
    "geo_postal_code",
    "browser_name",
    "operating_system",
    "is_mobile",
    "revenue",
    "party_id",
    "party_id_source",
    *PASSTHROUGH_VARS,
    "page_sk",
    "device_sk",
    "geo_sk",
    "channel_sk",
    "campaign_sk",
    "is_late_arrival",
    "_loaded_at",
)
