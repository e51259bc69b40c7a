"""Cross-device identity: the identity graph, the party-visitor bridge,
identity confidence, each party's primary device and a party's visitor list.

The graph is one edge per (party, stitched visitor, device ID, cookie ID,
identity source); there is no transitive closure.  All jobs aggregate before
any window, so windows only ever see one row per edge or pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import surrogate_key, ts_key_part

# Identity sources from strongest to weakest, with the confidence level a
# party gets when its strongest source is that one.
SOURCE_RANK = {"crm": 1, "loyalty": 2, "login": 3, "mcid": 4}
OTHER_RANK = 5
CONFIDENCE_LEVELS = {1: "crm_enriched", 2: "loyalty_enriched", 3: "login_enriched"}
ANONYMOUS = "anonymous"
CONFIDENCE_ORDER = ("crm_enriched", "loyalty_enriched", "login_enriched", "anonymous")


def source_rank(source: Column) -> Column:
    expr = None
    for name, rank in SOURCE_RANK.items():
        cond = source == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_RANK))


def confidence_level(best_rank: Column) -> Column:
    expr = None
    for rank, label in CONFIDENCE_LEVELS.items():
        cond = best_rank == F.lit(rank)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ANONYMOUS))


def recent_party_hits(stg: DataFrame, as_of: dt.date, days: int | None) -> DataFrame:
    """Staged hits with a party and event_date >= as_of - days (no upper bound)."""
    hits = stg.where(F.col("party_id").isNotNull())
    if days is not None:
        hits = hits.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))
    return hits


# Relative standard deviation of approximate distinct counts: HyperLogLog++
# with 2^13 registers, about 1.15% standard error, so a 5% error is more than
# four standard errors away.
APPROX_RSD = 0.015


def distinct_count(c: str, exact: bool) -> Column:
    """Distinct count: exact, or HyperLogLog++ (fixed memory per group)."""
    return F.count_distinct(F.col(c)) if exact else F.approx_count_distinct(c, APPROX_RSD)


GRAPH_KEYS = ("party_id", "visitor_id", "mcid", "legacy_visitor_id", "identity_source")
GRAPH_COLUMNS = (
    *GRAPH_KEYS,
    "first_seen_ts",
    "last_seen_ts",
    "first_seen_date",
    "last_seen_date",
    "session_count",
    "event_count",
    "active_days",
    "last_known_country",
    "last_known_browser",
    "last_known_os",
    "last_known_is_mobile",
    "visitor_relationship_type",
    "_loaded_at",
)
BRIDGE_COLUMNS = (
    "party_id",
    "visitor_id",
    "party_sk",
    "visitor_sk",
    "first_seen_date",
    "first_seen_ts",
    "last_seen_ts",
    "session_count",
    "event_count",
    "identity_confidence_level",
    "total_visitors_for_party",
    "visitor_sequence",
    "_loaded_at",
)


def fct_identity_graph(
    stg: DataFrame, as_of: dt.date, run_ts: dt.datetime, days: int | None = 30, exact: bool = True
) -> DataFrame:
    """One edge per (party, visitor, device ID, cookie ID, source) with activity metrics."""
    hits = recent_party_hits(stg, as_of, days).select(
        "party_id",
        F.col("stitched_visitor_id").alias("visitor_id"),
        "mcid",
        F.col("visitor_id").alias("legacy_visitor_id"),
        F.col("party_id_source").alias("identity_source"),
        "event_timestamp",
        "event_date",
        "session_id",
        "geo_country",
        "browser_name",
        "operating_system",
        "is_mobile",
    )
    g = hits.groupBy(*GRAPH_KEYS).agg(
        F.min("event_timestamp").alias("first_seen_ts"),
        F.max("event_timestamp").alias("last_seen_ts"),
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        distinct_count("session_id", exact).alias("session_count"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("event_date").alias("active_days"),
        F.max("geo_country").alias("last_known_country"),
        F.max("browser_name").alias("last_known_browser"),
        F.max("operating_system").alias("last_known_os"),
        F.max("is_mobile").alias("last_known_is_mobile"),
    )
    rel = (
        F.when(F.col("first_seen_ts") == F.col("last_seen_ts"), F.lit("single_session"))
        .when(F.col("active_days") == 1, F.lit("single_day_multi_session"))
        .otherwise(F.lit("multi_day_returning"))
    )
    return g.select(
        *GRAPH_KEYS,
        "first_seen_ts",
        "last_seen_ts",
        "first_seen_date",
        "last_seen_date",
        F.col("session_count").cast("long").alias("session_count"),
        "event_count",
        F.col("active_days").cast("long").alias("active_days"),
        "last_known_country",
        "last_known_browser",
        "last_known_os",
        "last_known_is_mobile",
        rel.alias("visitor_relationship_type"),
        F.lit(run_ts).cast("timestamp").alias("_loaded_at"),
    )


def identity_confidence(stg: DataFrame, as_of: dt.date, days: int | None = 30) -> DataFrame:
    """Per party, the strongest identity source seen on any recent hit."""
    return (
        recent_party_hits(stg, as_of, days)
        .groupBy("party_id")
        .agg(F.min(source_rank(F.col("party_id_source"))).alias("best"))
        .select("party_id", confidence_level(F.col("best")).alias("identity_confidence_level"))
    )


def party_visitor_mapping(
    stg: DataFrame, as_of: dt.date, run_ts: dt.datetime, days: int | None = 30, exact: bool = True
) -> DataFrame:
    """One row per (party, stitched visitor) with keys, sequence and confidence.

    Hits are aggregated to pairs first (partial aggregation before the
    shuffle); the per-party count, confidence and sequence are windows over
    the pairs only.
    """
    pairs = (
        recent_party_hits(stg, as_of, days)
        .groupBy("party_id", F.col("stitched_visitor_id").alias("visitor_id"))
        .agg(
            F.min("event_date").alias("first_seen_date"),
            F.min("event_timestamp").alias("first_seen_ts"),
            F.max("event_timestamp").alias("last_seen_ts"),
            distinct_count("session_id", exact).alias("session_count"),
            F.count(F.lit(1)).alias("event_count"),
            F.min(source_rank(F.col("party_id_source"))).alias("best"),
        )
    )
    party = Window.partitionBy("party_id")
    seq = party.orderBy(F.col("first_seen_ts").asc_nulls_last(), F.col("visitor_id").asc_nulls_last())
    return pairs.select(
        "party_id",
        "visitor_id",
        surrogate_key(F.col("party_id"), ts_key_part("first_seen_ts")).alias("party_sk"),
        surrogate_key(F.col("visitor_id"), ts_key_part("first_seen_ts")).alias("visitor_sk"),
        "first_seen_date",
        "first_seen_ts",
        "last_seen_ts",
        F.col("session_count").cast("long").alias("session_count"),
        "event_count",
        confidence_level(F.min("best").over(party)).alias("identity_confidence_level"),
        F.count(F.lit(1)).over(party).alias("total_visitors_for_party"),
        F.row_number().over(seq).cast("long").alias("visitor_sequence"),
        F.lit(run_ts).cast("timestamp").alias("_loaded_at"),
    )


def party_primary_visitor(graph: DataFrame) -> DataFrame:
    """Per party, the primary device (strongest source, then earliest) and device counts."""
    order = F.struct(
        source_rank(F.col("identity_source")).alias("r"),
        F.col("first_seen_ts").isNull().alias("ts_null"),
        F.col("first_seen_ts").alias("ts"),
        F.col("visitor_id").isNull().alias("v_null"),
        F.col("visitor_id").alias("v"),
    )
    best = F.min_by(F.struct("visitor_id", "identity_source"), order)
    return graph.groupBy("party_id").agg(
        best.alias("b"),
        F.count_distinct("visitor_id").alias("visitor_id_count"),
        F.count_distinct("mcid").alias("mcid_count"),
    ).select(
        "party_id",
        F.col("b.visitor_id").alias("primary_visitor_id"),
        F.col("b.identity_source").alias("primary_id_source"),
        "visitor_id_count",
        "mcid_count",
    )


def party_visitors(stg: DataFrame, party_id: str) -> DataFrame:
    """Every (stitched visitor, device ID, cookie ID) ever linked to one party."""
    return (
        stg.where(F.col("party_id") == F.lit(party_id))
        .select(
            F.col("stitched_visitor_id").alias("visitor_id"),
            "mcid",
            F.col("visitor_id").alias("legacy_visitor_id"),
        )
        .distinct()
    )


# Reference SQL over staged hits `stg`; parameters as_of, run_ts, days.
_RANK_SQL = (
    "(CASE {c} WHEN 'crm' THEN 1 WHEN 'loyalty' THEN 2 WHEN 'login' THEN 3 WHEN 'mcid' THEN 4 ELSE 5 END)"
)
_LEVEL_SQL = (
    "(CASE {r} WHEN 1 THEN 'crm_enriched' WHEN 2 THEN 'loyalty_enriched' WHEN 3 THEN 'login_enriched' "
    "ELSE 'anonymous' END)"
)

IDENTITY_GRAPH_SQL = """
SELECT party_id, stitched_visitor_id AS visitor_id, mcid, visitor_id AS legacy_visitor_id,
  party_id_source AS identity_source,
  min(event_timestamp) AS first_seen_ts, max(event_timestamp) AS last_seen_ts,
  min(event_date) AS first_seen_date, max(event_date) AS last_seen_date,
  count(DISTINCT session_id)::BIGINT AS session_count, count(*)::BIGINT AS event_count,
  count(DISTINCT event_date)::BIGINT AS active_days,
  max(geo_country) AS last_known_country, max(browser_name) AS last_known_browser,
  max(operating_system) AS last_known_os, max(is_mobile) AS last_known_is_mobile,
  CASE WHEN min(event_timestamp) = max(event_timestamp) THEN 'single_session'
       WHEN count(DISTINCT event_date) = 1 THEN 'single_day_multi_session' ELSE 'multi_day_returning' END
    AS visitor_relationship_type,
  {run_ts} AS _loaded_at
FROM stg WHERE party_id IS NOT NULL AND event_date >= {as_of} - {days}
GROUP BY ALL
"""

IDENTITY_CONFIDENCE_SQL = f"""
SELECT party_id, {_LEVEL_SQL.format(r="min(" + _RANK_SQL.format(c="party_id_source") + ")")}
  AS identity_confidence_level
FROM stg WHERE party_id IS NOT NULL AND event_date >= {{as_of}} - {{days}}
GROUP BY party_id
"""


def _key2(a: str, ts: str) -> str:
    from hitflow.operators.sqltext import key_sql, ts_key_sql

    return key_sql(a, ts_key_sql(ts))


PARTY_VISITOR_MAPPING_SQL = f"""
SELECT party_id, visitor_id, {_key2("party_id", "first_seen_ts")} AS party_sk,
  {_key2("visitor_id", "first_seen_ts")} AS visitor_sk,
  first_seen_date, first_seen_ts, last_seen_ts, session_count, event_count,
  {_LEVEL_SQL.format(r="min(best) OVER (PARTITION BY party_id)")} AS identity_confidence_level,
  count(*) OVER (PARTITION BY party_id) AS total_visitors_for_party,
  row_number() OVER (PARTITION BY party_id ORDER BY first_seen_ts ASC NULLS LAST, visitor_id ASC NULLS LAST)
    AS visitor_sequence,
  {{run_ts}} AS _loaded_at
FROM (
  SELECT party_id, stitched_visitor_id AS visitor_id, min(event_date) AS first_seen_date,
    min(event_timestamp) AS first_seen_ts, max(event_timestamp) AS last_seen_ts,
    count(DISTINCT session_id)::BIGINT AS session_count, count(*)::BIGINT AS event_count,
    min({_RANK_SQL.format(c="party_id_source")}) AS best
  FROM stg WHERE party_id IS NOT NULL AND event_date >= {{as_of}} - {{days}}
  GROUP BY ALL
)
"""

# Over the identity graph `graph`.
PARTY_PRIMARY_VISITOR_SQL = f"""
SELECT party_id, primary_visitor_id, primary_id_source, visitor_id_count, mcid_count FROM (
  SELECT party_id,
    first_value(visitor_id) OVER w AS primary_visitor_id,
    first_value(identity_source) OVER w AS primary_id_source,
    row_number() OVER w AS rn,
    count(DISTINCT visitor_id) OVER (PARTITION BY party_id) AS visitor_id_count,
    count(DISTINCT mcid) OVER (PARTITION BY party_id) AS mcid_count
  FROM graph
  WINDOW w AS (PARTITION BY party_id ORDER BY {_RANK_SQL.format(c="identity_source")},
    first_seen_ts ASC NULLS LAST, visitor_id ASC NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE rn = 1
"""

PARTY_VISITORS_SQL = """
SELECT DISTINCT stitched_visitor_id AS visitor_id, mcid, visitor_id AS legacy_visitor_id
FROM stg WHERE party_id = {party_id}
"""
