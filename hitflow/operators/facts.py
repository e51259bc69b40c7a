"""Event and session facts.

The session fact is one aggregate per session_id: first-hit and last-hit
attributes come from `min_by` / `max_by` over (event_timestamp,
page_sequence_in_session, hit_id), computed in the same pass as the counts, so
the whole table costs one exchange and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, utc_date
from hitflow.operators.dimensions import up_to

EVENT_FACT_COLUMNS = (
    "event_id",
    "visitor_id",
    "party_id",
    "party_id_source",
    "session_id",
    "event_timestamp",
    "event_date",
    "event_type",
    "event_list",
    "page_name",
    "page_url",
    "revenue",
    "traffic_source",
    "campaign_id",
    "is_late_arrival",
    "page_sk",
    "device_sk",
    "channel_sk",
    "geo_sk",
    "campaign_sk",
)


def fct_events(stg: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per staged hit keyed to the five dimensions."""
    return up_to(stg, as_of).select(
        F.col("hit_id").alias("event_id"),
        F.col("stitched_visitor_id").alias("visitor_id"),
        *EVENT_FACT_COLUMNS[2:],
    )


# Attributes the first hit of a session supplies: (output name, staged column).
FIRST_HIT = (
    ("visitor_id", "stitched_visitor_id"),
    ("party_id", "party_id"),
    ("party_id_source", "party_id_source"),
    ("landing_page", "page_name"),
    ("landing_page_path", "page_path"),
    ("traffic_source", "traffic_source"),
    ("campaign_id", "campaign_id"),
    ("geo_country", "geo_country"),
    ("geo_region", "geo_region"),
    ("geo_city", "geo_city"),
    ("browser_name", "browser_name"),
    ("operating_system", "operating_system"),
    ("is_mobile", "is_mobile"),
    ("landing_page_sk", "page_sk"),
    ("device_sk", "device_sk"),
    ("channel_sk", "channel_sk"),
    ("geo_sk", "geo_sk"),
    ("campaign_sk", "campaign_sk"),
)
LAST_HIT = (("exit_page", "page_name"), ("exit_page_path", "page_path"), ("exit_page_sk", "page_sk"))

SESSION_FACT_COLUMNS = (
    "session_id",
    "visitor_id",
    "party_id",
    "party_id_source",
    "session_start_timestamp",
    "session_end_timestamp",
    "session_date",
    "duration_sec",
    "pageviews",
    "page_view_count",
    "event_count",
    "session_revenue",
    "is_late_arrival",
    "bounce_flag",
    "landing_page",
    "landing_page_path",
    "traffic_source",
    "campaign_id",
    "geo_country",
    "geo_region",
    "geo_city",
    "browser_name",
    "operating_system",
    "is_mobile",
    "landing_page_sk",
    "device_sk",
    "channel_sk",
    "geo_sk",
    "campaign_sk",
    "exit_page",
    "exit_page_path",
    "exit_page_sk",
)


def sessions_from_hits(hits: DataFrame) -> DataFrame:
    """Session rows from the staged hits of those sessions (all of their hits)."""
    order = F.struct("event_timestamp", "page_sequence_in_session", "hit_id")
    first = F.min_by(F.struct(*[F.col(src).alias(out) for out, src in FIRST_HIT]), order)
    last = F.max_by(F.struct(*[F.col(src).alias(out) for out, src in LAST_HIT]), order)
    agg = hits.groupBy("session_id").agg(
        first.alias("f"),
        last.alias("l"),
        F.min("event_timestamp").alias("session_start_timestamp"),
        F.max("event_timestamp").alias("session_end_timestamp"),
        F.count(F.lit(1)).alias("pageviews"),
        F.count_if(F.col("event_type") == "page_view").alias("page_view_count"),
        decimal_sum("revenue").alias("rev"),
        F.bool_or("is_late_arrival").alias("is_late_arrival"),
    )
    cols = {
        "session_id": F.col("session_id"),
        "session_start_timestamp": F.col("session_start_timestamp"),
        "session_end_timestamp": F.col("session_end_timestamp"),
        "session_date": utc_date("session_start_timestamp"),
        "duration_sec": (
            F.unix_seconds("session_end_timestamp") - F.unix_seconds("session_start_timestamp")
        ).cast("long"),
        "pageviews": F.col("pageviews"),
        "page_view_count": F.col("page_view_count"),
        "event_count": F.col("pageviews") - F.col("page_view_count"),
        "session_revenue": F.coalesce(F.col("rev"), F.lit(0.0)),
        "is_late_arrival": F.col("is_late_arrival"),
        "bounce_flag": F.col("pageviews") == 1,
    }
    for out, _ in FIRST_HIT:
        cols[out] = F.col(f"f.{out}")
    for out, _ in LAST_HIT:
        cols[out] = F.col(f"l.{out}")
    return agg.select(*[cols[c].alias(c) for c in SESSION_FACT_COLUMNS])


def fct_sessions(stg: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per session over all its staged hits up to as_of."""
    return sessions_from_hits(up_to(stg, as_of).where(F.col("session_id").isNotNull()))


# Reference SQL over staged hits `stg`; parameter as_of.
FCT_EVENTS_SQL = """
SELECT hit_id AS event_id, stitched_visitor_id AS visitor_id, party_id, party_id_source, session_id,
  event_timestamp, event_date, event_type, event_list, page_name, page_url, revenue, traffic_source,
  campaign_id, is_late_arrival, page_sk, device_sk, channel_sk, geo_sk, campaign_sk
FROM stg WHERE event_date <= {as_of}
"""

# What each column is, from a session's totals and its entry and last hit.
_SESSION_SQL = {
    "visitor_id": "entry.stitched_visitor_id",
    "session_start_timestamp": "began",
    "session_end_timestamp": "ended",
    "session_date": "DATE '1970-01-01' + CAST(floor(epoch(began) / 86400) AS INTEGER)",
    "duration_sec": "CAST(epoch(ended) - epoch(began) AS BIGINT)",
    "pageviews": "hits",
    "page_view_count": "views",
    "event_count": "hits - views",
    "session_revenue": "spent",
    "is_late_arrival": "late",
    "bounce_flag": "hits = 1",
    "session_id": "session_id",
} | {out: f"entry.{column}" for out, column in FIRST_HIT if out != "visitor_id"} | {out: f"leave.{column}" for out, column in LAST_HIT}

FCT_SESSIONS_SQL = f"""
WITH visits AS (
  SELECT session_id, count(*)::BIGINT AS hits, count(*) FILTER (event_type = 'page_view')::BIGINT AS views,
    min(event_timestamp) AS began, max(event_timestamp) AS ended, bool_or(is_late_arrival) AS late,
    coalesce(sum(revenue::DECIMAL(38,9)), 0)::DOUBLE AS spent,
    first(h ORDER BY event_timestamp NULLS FIRST, page_sequence_in_session NULLS FIRST, hit_id NULLS FIRST) AS entry,
    last(h ORDER BY event_timestamp NULLS FIRST, page_sequence_in_session NULLS FIRST, hit_id NULLS FIRST) AS leave
  FROM stg AS h WHERE session_id IS NOT NULL AND event_date <= {{as_of}} GROUP BY session_id
)
SELECT {', '.join(f'{_SESSION_SQL[c]} AS {c}' for c in SESSION_FACT_COLUMNS)} FROM visits
"""
