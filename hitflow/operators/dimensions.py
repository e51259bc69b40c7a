"""Type-1 dimensions: pages, devices, channels, geographies and campaigns.

Each dimension is one aggregate over staged hits, grouped by the natural key
plus its precomputed surrogate key, with the latest hit's attributes taken by
`max_by` over (event_timestamp, hit_id).  Partial aggregation runs before the
shuffle, so the exchange carries at most one row per key and map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_order() -> Column:
    """Ordering that picks the latest hit: (event_timestamp, hit_id), NULLs lowest."""
    return F.struct("event_timestamp", "hit_id")

# page_type rules on page_path, in order: (kind, pattern, type).
PAGE_TYPE_RULES = [
    ("equals", "/", "home"),
    ("contains", "/search", "search"),
    ("contains", "/product/", "product"),
    ("contains", "/category/", "category"),
    ("contains", "/cart", "cart"),
    ("contains", "/checkout", "checkout"),
    ("contains", "/account", "account"),
]


def up_to(stg: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Staged hits with event_date <= as_of (all when as_of is None)."""
    return stg if as_of is None else stg.where(F.col("event_date") <= F.lit(as_of))


def page_type_col(path: Column) -> Column:
    expr = None
    for kind, pattern, label in PAGE_TYPE_RULES:
        cond = (path == F.lit(pattern)) if kind == "equals" else path.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("content"))


def dim_pages(stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per (page_path, page_name) with type, sections and latest host."""
    parts = F.split(F.col("page_path"), "/", -1)
    return (
        up_to(stg, as_of)
        .where(F.col("page_path").isNotNull())
        .groupBy("page_sk", "page_path", "page_name")
        .agg(F.max_by("page_host", latest_order()).alias("page_host"))
        .select(
            "page_sk",
            "page_path",
            "page_name",
            "page_host",
            page_type_col(F.col("page_path")).alias("page_type"),
            F.get(parts, 1).alias("page_section"),
            F.get(parts, 2).alias("page_subsection"),
            F.lit(run_ts).cast("timestamp").alias("etl_processed_at"),
        )
    )


def dim_devices(stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per (browser, OS, mobile flag) with a device type."""
    browser = F.col("browser_name")
    device_type = (
        F.when(F.col("is_mobile"), F.lit("mobile"))
        .when(browser.contains("Tablet") | browser.contains("iPad"), F.lit("tablet"))
        .otherwise(F.lit("desktop"))
    )
    return (
        up_to(stg, as_of)
        .select("device_sk", "browser_name", "operating_system", "is_mobile")
        .distinct()
        .select(
            "device_sk",
            F.col("browser_name").alias("browser"),
            F.col("operating_system").alias("os"),
            device_type.alias("device_type"),
            "is_mobile",
            F.lit(run_ts).cast("timestamp").alias("etl_processed_at"),
        )
    )


def dim_channels(stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per (attributed source, traffic source) with a channel group."""
    ts = F.col("traffic_source")
    group = F.when(ts.isin("organic_search", "referral"), F.lit("organic")).otherwise(ts)
    return (
        up_to(stg, as_of)
        .select("channel_sk", "attributed_source", "traffic_source")
        .distinct()
        .select(
            "channel_sk",
            F.col("attributed_source").alias("channel_name"),
            F.col("traffic_source").alias("channel_type"),
            group.alias("channel_group"),
            F.lit(run_ts).cast("timestamp").alias("etl_processed_at"),
        )
    )


def dim_geos(stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per (country, region, city) with the latest postal code."""
    return (
        up_to(stg, as_of)
        .groupBy("geo_sk", "geo_country", "geo_region", "geo_city")
        .agg(F.max_by("geo_postal_code", latest_order()).alias("postal_code"))
        .select(
            "geo_sk",
            F.col("geo_country").alias("country"),
            F.col("geo_region").alias("region"),
            F.col("geo_city").alias("city"),
            "postal_code",
            F.lit(run_ts).cast("timestamp").alias("etl_processed_at"),
        )
    )


def dim_campaigns(stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per campaign ID with its latest source and medium and a type."""
    latest = F.max_by(F.struct("campaign_source", "campaign_medium"), latest_order())
    return (
        up_to(stg, as_of)
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_sk", "campaign_id")
        .agg(latest.alias("l"))
        .select(
            "campaign_sk",
            "campaign_id",
            F.col("l.campaign_source").alias("campaign_source"),
            F.col("l.campaign_medium").alias("campaign_medium"),
            F.when(F.col("campaign_id").like("%utm_%"), F.lit("parsed")).otherwise(F.lit("custom")).alias("campaign_type"),
            F.lit(run_ts).cast("timestamp").alias("etl_processed_at"),
        )
    )


# Reference SQL over the staged hits `stg`; parameters as_of, run_ts.
_LATEST_ORDER = "event_timestamp DESC NULLS LAST, hit_id DESC NULLS LAST"

DIM_PAGES_SQL = f"""
SELECT page_sk, page_path, page_name, page_host,
  CASE WHEN page_path = '/' THEN 'home' WHEN contains(page_path, '/search') THEN 'search'
       WHEN contains(page_path, '/product/') THEN 'product' WHEN contains(page_path, '/category/') THEN 'category'
       WHEN contains(page_path, '/cart') THEN 'cart' WHEN contains(page_path, '/checkout') THEN 'checkout'
       WHEN contains(page_path, '/account') THEN 'account' ELSE 'content' END AS page_type,
  string_split(page_path, '/')[2] AS page_section,
  string_split(page_path, '/')[3] AS page_subsection,
  {{run_ts}} AS etl_processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY page_path, page_name ORDER BY {_LATEST_ORDER}) AS rn
      FROM stg WHERE event_date <= {{as_of}} AND page_path IS NOT NULL)
WHERE rn = 1
"""

DIM_DEVICES_SQL = """
SELECT DISTINCT device_sk, browser_name AS browser, operating_system AS os,
  CASE WHEN is_mobile THEN 'mobile' WHEN contains(browser_name, 'Tablet') OR contains(browser_name, 'iPad') THEN 'tablet'
       ELSE 'desktop' END AS device_type,
  is_mobile, {run_ts} AS etl_processed_at
FROM stg WHERE event_date <= {as_of}
"""

DIM_CHANNELS_SQL = """
SELECT DISTINCT channel_sk, attributed_source AS channel_name, traffic_source AS channel_type,
  CASE WHEN traffic_source IN ('organic_search', 'referral') THEN 'organic' ELSE traffic_source END AS channel_group,
  {run_ts} AS etl_processed_at
FROM stg WHERE event_date <= {as_of}
"""

DIM_GEOS_SQL = f"""
SELECT geo_sk, geo_country AS country, geo_region AS region, geo_city AS city, geo_postal_code AS postal_code,
  {{run_ts}} AS etl_processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY geo_country, geo_region, geo_city ORDER BY {_LATEST_ORDER}) AS rn
      FROM stg WHERE event_date <= {{as_of}})
WHERE rn = 1
"""

DIM_CAMPAIGNS_SQL = f"""
SELECT campaign_sk, campaign_id, campaign_source, campaign_medium,
  CASE WHEN campaign_id LIKE '%utm_%' THEN 'parsed' ELSE 'custom' END AS campaign_type,
  {{run_ts}} AS etl_processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY {_LATEST_ORDER}) AS rn
      FROM stg WHERE event_date <= {{as_of}} AND campaign_id IS NOT NULL)
WHERE rn = 1
"""
