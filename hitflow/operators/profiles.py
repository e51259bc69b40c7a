"""Visitor and party profiles, their snapshot stamps and SCD2 histories.

A profile build is one aggregate over a trailing window of staged hits.
Exact distinct counts plan as an Expand over the distinct columns with a
partial aggregate on (key, distinct value) before the first shuffle, so a
visitor with millions of hits in a handful of sessions collapses map-side
and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, surrogate_key, ts_key_part
from hitflow.operators.identity import distinct_count, party_primary_visitor

# Upper bound of an open version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)

VISITOR_PROFILE_COLUMNS = (
    "visitor_sk",
    "visitor_id",
    "first_seen_ts",
    "last_seen_ts",
    "lifetime_sessions",
    "lifetime_events",
    "lifetime_visits",
    "preferred_country",
    "preferred_browser",
    "preferred_channel",
    "lifetime_revenue",
    "valid_from",
    "valid_to",
    "is_current",
    "has_late_arrivals",
)
PARTY_PROFILE_COLUMNS = (
    "party_sk",
    "party_id",
    "first_seen_ts",
    "last_seen_ts",
    "lifetime_sessions",
    "lifetime_events",
    "lifetime_active_days",
    "cross_device_visitors",
    "primary_visitor_id",
    "visitor_id_count",
    "mcid_count",
    "preferred_country",
    "preferred_browser",
    "preferred_channel",
    "lifetime_revenue",
    "valid_from",
    "valid_to",
    "is_current",
    "has_late_arrivals",
)


def trailing(stg: DataFrame, as_of: dt.date | None, days: int | None) -> DataFrame:
    """Staged hits with event_date >= as_of - days; no upper bound."""
    if as_of is None or days is None:
        return stg
    return stg.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))


def _common_metrics(exact: bool) -> list[Column]:
    return [
        F.min("event_timestamp").alias("first_seen_ts"),
        F.max("event_timestamp").alias("last_seen_ts"),
        distinct_count("session_id", exact).cast("long").alias("lifetime_sessions"),
        F.count(F.lit(1)).alias("lifetime_events"),
        F.count_distinct("event_date").alias("days_active"),
        F.max("geo_country").alias("preferred_country"),
        F.max("browser_name").alias("preferred_browser"),
        F.max("traffic_source").alias("preferred_channel"),
        F.coalesce(decimal_sum("revenue"), F.lit(0.0)).alias("lifetime_revenue"),
        F.bool_or("is_late_arrival").alias("has_late_arrivals"),
    ]


def stamp(profiles: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stamp a snapshot as the open version starting at run_ts."""
    return profiles.withColumns(
        {
            "valid_from": F.lit(run_ts).cast("timestamp"),
            "valid_to": F.lit(OPEN_END).cast("timestamp"),
            "is_current": F.lit(True),
        }
    )


def visitor_profiles(
    stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime, days: int | None = 14, exact: bool = True
) -> DataFrame:
    """Snapshot of per-visitor profiles over a trailing window of staged hits."""
    agg = (
        trailing(stg, as_of, days)
        .groupBy(F.col("stitched_visitor_id").alias("visitor_id"))
        .agg(*_common_metrics(exact))
        .withColumn("visitor_sk", surrogate_key(F.col("visitor_id"), ts_key_part("first_seen_ts")))
        .withColumnRenamed("days_active", "lifetime_visits")
    )
    return stamp(agg, run_ts).select(*VISITOR_PROFILE_COLUMNS)


def _running_profiles(stg: DataFrame, onwards: bool) -> DataFrame:
    """Per visitor and date with hits, the profile over all hits from that date on, or (`onwards`) up to it.

    `neighbour_date` is the visitor's nearest date with hits that these hits leave out.
    """
    visitor = F.col("stitched_visitor_id").alias("visitor_id")
    # A session counts on the date where the running profile meets it first, so every longer span holds it once.
    met = F.min("event_date") if onwards else F.max("event_date")
    sessions = stg.groupBy(visitor, "session_id").agg(met.alias("event_date"))
    counted = sessions.groupBy("visitor_id", "event_date").agg(F.count("session_id").alias("sessions"))
    days = stg.groupBy(visitor, "event_date").agg(
        F.min("event_timestamp").alias("first_seen_ts"),
        F.max("event_timestamp").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max("geo_country").alias("country"),
        F.max("browser_name").alias("browser"),
        F.max("traffic_source").alias("channel"),
        decimal_sum("revenue").alias("rev"),
        F.bool_or("is_late_arrival").alias("late"),
    )
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("visitor_id", "event_date")]
    counted = counted.select(F.col("visitor_id").alias("_visitor_id"), F.col("event_date").alias("_event_date"), "sessions")
    date = F.col("event_date")
    by_date = Window.partitionBy("visitor_id").orderBy(date.asc() if onwards else date.desc())
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(counted, same_day, "left").select(
        "visitor_id",
        "event_date",
        F.lead("event_date").over(by_date).alias("neighbour_date"),
        F.min("first_seen_ts").over(so_far).alias("first_seen_ts"),
        F.max("last_seen_ts").over(so_far).alias("last_seen_ts"),
        F.coalesce(F.sum("sessions").over(so_far), F.lit(0)).alias("lifetime_sessions"),
        F.sum("events").over(so_far).alias("lifetime_events"),
        F.count("event_date").over(so_far).alias("lifetime_visits"),
        F.max("country").over(so_far).alias("preferred_country"),
        F.max("browser").over(so_far).alias("preferred_browser"),
        F.max("channel").over(so_far).alias("preferred_channel"),
        F.coalesce(decimal_sum("rev", so_far), F.lit(0.0)).alias("lifetime_revenue"),
        F.bool_or("late").over(so_far).alias("has_late_arrivals"),
    ).withColumn("visitor_sk", surrogate_key(F.col("visitor_id"), ts_key_part("first_seen_ts")))


def profiles_by_first_date(stg: DataFrame) -> DataFrame:
    """Per visitor and date with hits, the profile over all hits from that date on.

    A snapshot over a trailing window has no upper bound, so it only depends on
    the visitor's first date in the window: `trailing_snapshot` picks the rows
    of any run date.  `previous_date` is the visitor's date with hits before.
    """
    return _running_profiles(stg, onwards=False).withColumnRenamed("neighbour_date", "previous_date")


def profiles_by_last_date(stg: DataFrame) -> DataFrame:
    """Per visitor and date with hits, the profile over all hits up to that date.

    It holds until `next_date`, the visitor's date with hits after it.
    """
    return _running_profiles(stg, onwards=True).withColumnRenamed("neighbour_date", "next_date")


def trailing_snapshot(profiles: DataFrame, as_of: dt.date, run_ts: dt.datetime, days: int = 14) -> DataFrame:
    """The rows of `visitor_profiles` for one run date, picked from `profiles_by_first_date`."""
    start = F.lit(as_of - dt.timedelta(days=days))
    first = (F.col("event_date") >= start) & (F.col("previous_date").isNull() | (F.col("previous_date") < start))
    return stamp(profiles.where(first), run_ts).select(*VISITOR_PROFILE_COLUMNS)


def party_profiles(
    stg: DataFrame,
    graph: DataFrame,
    as_of: dt.date | None,
    run_ts: dt.datetime,
    days: int | None = 30,
    exact: bool = True,
) -> DataFrame:
    """Snapshot of per-party profiles with cross-device counts and primary device.

    `graph` is the identity graph for the same window; its per-party rollup is
    joined on party_id (both sides are one row per party, so the join is an
    equi-join of two aggregates and AQE picks its strategy at runtime).
    """
    agg = (
        trailing(stg, as_of, days)
        .where(F.col("party_id").isNotNull())
        .groupBy("party_id")
        .agg(*_common_metrics(exact), distinct_count("stitched_visitor_id", exact).cast("long").alias("cross_device_visitors"))
        .withColumnRenamed("days_active", "lifetime_active_days")
        .withColumn("party_sk", surrogate_key(F.col("party_id"), ts_key_part("first_seen_ts")))
    )
    joined = agg.join(party_primary_visitor(graph).drop("primary_id_source"), "party_id", "left")
    return stamp(joined, run_ts).select(*PARTY_PROFILE_COLUMNS)


def latest_rows(history: DataFrame, key: str, order_col: str = "valid_from") -> DataFrame:
    """The row with the greatest `order_col` per key (one snapshot per key)."""
    return history.groupBy(key).agg(F.max_by(F.struct(*history.columns), F.col(order_col)).alias("r")).select("r.*")


# Reference SQL over staged hits `stg`; parameters as_of, days, run_ts.
def _profile_metrics_sql() -> str:
    return """min(event_timestamp) AS first_seen_ts, max(event_timestamp) AS last_seen_ts,
    count(DISTINCT session_id)::BIGINT AS lifetime_sessions, count(*)::BIGINT AS lifetime_events,
    count(DISTINCT event_date)::BIGINT AS days_active,
    max(geo_country) AS preferred_country, max(browser_name) AS preferred_browser,
    max(traffic_source) AS preferred_channel,
    coalesce(sum(revenue::DECIMAL(38,9)), 0)::DOUBLE AS lifetime_revenue,
    bool_or(is_late_arrival) AS has_late_arrivals"""


def _vkey() -> str:
    from hitflow.operators.sqltext import key_sql, ts_key_sql

    return key_sql("visitor_id", ts_key_sql("first_seen_ts"))


def _pkey() -> str:
    from hitflow.operators.sqltext import key_sql, ts_key_sql

    return key_sql("a.party_id", ts_key_sql("first_seen_ts"))


VISITOR_PROFILES_SQL = f"""
SELECT {_vkey()} AS visitor_sk, visitor_id, first_seen_ts, last_seen_ts, lifetime_sessions, lifetime_events,
  days_active AS lifetime_visits, preferred_country, preferred_browser, preferred_channel, lifetime_revenue,
  {{run_ts}} AS valid_from, TIMESTAMPTZ '9999-12-31 23:59:59+00' AS valid_to, TRUE AS is_current, has_late_arrivals
FROM (
  SELECT stitched_visitor_id AS visitor_id, {_profile_metrics_sql()}
  FROM stg WHERE event_date >= {{as_of}} - {{days}} GROUP BY stitched_visitor_id
)
"""

# Also needs `graph` (identity graph over the same window).
PARTY_PROFILES_SQL = f"""
SELECT {_pkey()} AS party_sk, a.party_id, first_seen_ts, last_seen_ts, lifetime_sessions, lifetime_events,
  days_active AS lifetime_active_days, cross_device_visitors, p.primary_visitor_id, p.visitor_id_count,
  p.mcid_count, preferred_country, preferred_browser, preferred_channel, lifetime_revenue,
  {{run_ts}} AS valid_from, TIMESTAMPTZ '9999-12-31 23:59:59+00' AS valid_to, TRUE AS is_current, has_late_arrivals
FROM (
  SELECT party_id, {_profile_metrics_sql()}, count(DISTINCT stitched_visitor_id)::BIGINT AS cross_device_visitors
  FROM stg WHERE party_id IS NOT NULL AND event_date >= {{as_of}} - {{days}} GROUP BY party_id
) a LEFT JOIN primary_visitor p ON a.party_id = p.party_id
"""


def scd2_merge(
    current: DataFrame | None, snapshot: DataFrame, key: str, tracked: list[str], run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Apply one snapshot to the open versions of a type-2 history.

    Returns (closed_now, open_versions).  A key whose tracked values differ
    (NULL equal to NULL) from its open version gets that version closed at
    run_ts and a new one opened; new keys open a version; unchanged keys and
    keys absent from the snapshot keep theirs.  Open versions are only joined
    with the snapshot, so a small stored snapshot is sent to them and they are
    not moved between tasks.
    """
    r = F.lit(run_ts).cast("timestamp")
    snap = snapshot.select(key, *tracked)
    opening = {"valid_from": r, "valid_to": F.lit(OPEN_END).cast("timestamp"), "is_current": F.lit(True)}
    if current is None:
        opened = snap.withColumns(opening)
        return opened.limit(0), opened
    s = snap.select(key, *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_in_s"))
    j = current.join(s, key, "left")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in tracked])
    in_s = F.col("_in_s").isNotNull()
    keep = j.where(~in_s | same).select(key, *tracked, "valid_from", "valid_to", "is_current")
    closed = j.where(in_s & ~same).select(
        key, *tracked, "valid_from", r.alias("valid_to"), F.lit(False).alias("is_current")
    )
    opened = snap.join(j.where(in_s & same).select(key), key, "left_anti").withColumns(opening)
    return closed, keep.unionByName(opened)


def salted_visitor_profiles(
    stg: DataFrame, as_of: dt.date | None, run_ts: dt.datetime, days: int | None = 14, buckets: int = 16
) -> DataFrame:
    """Visitor profiles computed in two stages, for visitors with millions of hits.

    Stage one groups by (visitor, salt) where the salt is a hash of the
    session ID, so one crawler's hits spread over `buckets` tasks and every
    session falls in exactly one bucket: session counts add up exactly.  The
    distinct dates of each bucket (at most one per day) are combined in stage
    two.  The result equals `visitor_profiles`.
    """
    hits = trailing(stg, as_of, days).withColumn("_salt", F.pmod(F.xxhash64("session_id"), F.lit(buckets)))
    part = hits.groupBy(F.col("stitched_visitor_id").alias("visitor_id"), "_salt").agg(
        F.min("event_timestamp").alias("first_seen_ts"),
        F.max("event_timestamp").alias("last_seen_ts"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("event_date").alias("dates"),
        F.max("geo_country").alias("country"),
        F.max("browser_name").alias("browser"),
        F.max("traffic_source").alias("channel"),
        decimal_sum("revenue").alias("rev"),
        F.bool_or("is_late_arrival").alias("late"),
    )
    agg = part.groupBy("visitor_id").agg(
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"),
        F.sum("sessions").alias("lifetime_sessions"),
        F.sum("events").alias("lifetime_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("long").alias("lifetime_visits"),
        F.max("country").alias("preferred_country"),
        F.max("browser").alias("preferred_browser"),
        F.max("channel").alias("preferred_channel"),
        F.coalesce(decimal_sum("rev"), F.lit(0.0)).alias("lifetime_revenue"),
        F.bool_or("late").alias("has_late_arrivals"),
    )
    agg = agg.withColumn("visitor_sk", surrogate_key(F.col("visitor_id"), ts_key_part("first_seen_ts")))
    return stamp(agg, run_ts).select(*VISITOR_PROFILE_COLUMNS)
