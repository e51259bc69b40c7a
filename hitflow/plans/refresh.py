"""Incremental refresh of the twelve tables for one run date.

Order: staging, event fact, session fact, the five dimensions, identity
graph, bridge, visitor profiles, party profiles.  Staging re-reads the last
14 feed dates (every date on a first build) so that late hits are picked up;
the facts replace the refreshed dates; sessions touched by recent hits are
recomputed from all their stored hits and upserted; dimensions, graph,
bridge and profiles are merged by their keys.  Erased IDs on the suppression
list never re-enter staging.  Rerunning the same run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hitflow.functions.columns import utc_date
from hitflow.operators import dimensions as D
from hitflow.operators import facts as FA
from hitflow.operators import identity as I
from hitflow.operators import profiles as P
from hitflow.operators.lookback import lookback_window
from hitflow.plans.feed import MOST_SENT, small_table, stage_feed
from hitflow.plans.storage import TableStore, merge_upsert
from hitflow.schema import STAGING_COLUMNS

STAGING_DAYS = 14
FACT_DAYS = 14
DIMENSION_DAYS = 7
GRAPH_DAYS = 30
BRIDGE_DAYS = 30
VISITOR_PROFILE_DAYS = 14
PARTY_PROFILE_DAYS = 30

SUPPRESSION = "erasure_suppression"

# Merged tables: table -> (merge keys, NULL-safe keys, partition column or None).
MERGED = {
    "dim_pages": (("page_sk",), False, None),
    "dim_devices": (("device_sk",), False, None),
    "dim_channels": (("channel_sk",), False, None),
    "dim_geos": (("geo_sk",), False, None),
    "dim_campaigns": (("campaign_sk",), False, None),
    "fct_identity_graph": (I.GRAPH_KEYS, True, "first_seen_date"),
    "party_visitor_mapping": (("party_id", "visitor_id"), False, "first_seen_date"),
    "dim_visitor_profiles": (("visitor_sk", "valid_from"), False, "valid_from_date"),
    "dim_party_profiles": (("party_sk", "valid_from"), False, "valid_from_date"),
}


# Column order of the day-partitioned tables (a partitioned read lists the
# partition column last).
LAYOUT = {
    "stg_events": STAGING_COLUMNS,
    "fct_events": FA.EVENT_FACT_COLUMNS,
    "fct_sessions": FA.SESSION_FACT_COLUMNS,
    "fct_identity_graph": I.GRAPH_COLUMNS,
    "party_visitor_mapping": I.BRIDGE_COLUMNS,
    "dim_visitor_profiles": P.VISITOR_PROFILE_COLUMNS,
    "dim_party_profiles": P.PARTY_PROFILE_COLUMNS,
}


def read_table(store: TableStore, table: str) -> DataFrame | None:
    """A stored table in its own column order, without storage-only columns."""
    df = store.read(table)
    if df is None:
        return None
    if "valid_from_date" in df.columns:
        df = df.drop("valid_from_date")
    if table in LAYOUT:
        first = [c for c in LAYOUT[table] if c in df.columns]
        df = df.select(*first, *[c for c in df.columns if c not in first])
    return df


def suppressed(store: TableStore) -> DataFrame | None:
    return store.read(SUPPRESSION)


def without_suppressed(stg: DataFrame, supp: DataFrame | None) -> DataFrame:
    """Drop staged hits whose legacy or stitched visitor ID was erased."""
    if supp is None:
        return stg
    ids = supp.select(F.col("id").alias("_sid")).distinct()
    out = stg.join(ids, stg["visitor_id"] == ids["_sid"], "left_anti")
    return out.join(ids, out["stitched_visitor_id"] == ids["_sid"], "left_anti")


def counted(df: DataFrame, dates: str | None = None) -> tuple[DataFrame, Observation]:
    """`df` with its row count, and the values of the date column `dates`, collected while the next action runs."""
    obs = Observation()
    found = [] if dates is None else [F.collect_set(F.col(dates).cast("string")).alias("dates")]
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *found), obs


# Snapshot tables: the merge key includes valid_from, so a snapshot can only
# match rows of its own valid_from date.  They are stored in place by that
# date and a run replaces only its own date partition, never the history.
SNAPSHOT_TABLES = ("dim_visitor_profiles", "dim_party_profiles")


def merge_into(store: TableStore, table: str, source: DataFrame, run_ts: dt.datetime | None = None) -> int:
    """Merge `source` into a stored table by the table's keys; return rows written.

    Snapshot tables rewrite only the valid_from date of the snapshot (the date
    of `run_ts` when given, else the dates found in `source`).  Other merged
    tables go to a new version folder, so the current version can be read
    while the new one is written.
    """
    keys, null_safe, part = MERGED[table]
    if table in SNAPSHOT_TABLES:
        src, obs = counted(source.withColumn("valid_from_date", utc_date("valid_from")))
        if run_ts is not None:
            dates = [(run_ts if run_ts.tzinfo is None else run_ts.astimezone(dt.timezone.utc)).date()]
        else:
            dates = [r[0] for r in src.select("valid_from_date").distinct().collect()]
        merged = src
        if {str(d) for d in dates} & set(store.partition_values(table, "valid_from_date")):
            old = store.read(table).where(F.col("valid_from_date").isin(dates))
            # The merged rows replace partitions they read from: materialise first.
            merged = merge_upsert(old, src, keys, null_safe).checkpoint()
        store.overwrite_partitions(table, merged, "valid_from_date", (keys[0],))
        return int(obs.get["rows"])
    target = read_table(store, table)
    source, obs = counted(source)
    merged = merge_upsert(target, source, keys, null_safe)
    store.write_version(table, merged, part)
    return int(obs.get["rows"])


def with_session_hash_in(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """All hits of the given sessions, and those of any other session with the same hash.

    Only the hashes are sent to every task, so other hits are dropped where they are read.
    """
    sent = sessions.select(F.xxhash64("session_id").alias("_hash"))
    return hits.join(F.broadcast(sent), F.xxhash64("session_id") == F.col("_hash"), "left_semi")


def refresh_sessions(
    store: TableStore,
    stg_all: DataFrame,
    touched: DataFrame | None,
    as_of: dt.date,
    max_delivery_lag_days: int | None = None,
) -> int:
    """Recompute touched sessions from all their stored hits and upsert them by session_id.

    By default every stored date is searched for the touched sessions' hits.
    When the feed guarantees that hits arrive at most `max_delivery_lag_days`
    after they happen, only dates from the refresh window's start minus that
    lag can hold them, and the scan is pruned to those partitions.
    """
    lo = None
    if touched is not None and max_delivery_lag_days is not None:
        lo = as_of - dt.timedelta(days=STAGING_DAYS + max_delivery_lag_days)
    hits = lookback_window(stg_all, "event_date", as_of, None if lo is None else (as_of - lo).days)
    hits = hits.where(F.col("session_id").isNotNull())
    if touched is not None and touched.count() <= MOST_SENT:
        hits = with_session_hash_in(hits, touched)
    fresh = FA.sessions_from_hits(hits)
    if touched is not None:
        fresh = fresh.join(touched, "session_id", "left_semi")
    stored = read_table(store, "fct_sessions")
    if stored is None or touched is None:
        rows, obs = counted(fresh)
        store.overwrite_partitions("fct_sessions", rows, "session_date", ("visitor_id", "session_id"), "session_id")
        return int(obs.get["rows"])
    stored = stored.select(*FA.SESSION_FACT_COLUMNS)
    old = stored.join(touched, "session_id", "left_semi")
    affected = old.select("session_date").unionByName(fresh.select("session_date")).distinct()
    keep = stored.join(affected, "session_date", "left_semi").join(touched, "session_id", "left_anti")
    # The new rows read the partitions they replace, so cut the lineage first.
    fresh = fresh.checkpoint()
    rows = keep.unionByName(fresh).checkpoint()
    dates = {str(r[0]) for r in affected.collect()}
    present = {str(r[0]) for r in rows.select("session_date").distinct().collect()}
    store.overwrite_partitions("fct_sessions", rows, "session_date", ("visitor_id", "session_id"), "session_id")
    store.clear_partitions("fct_sessions", "session_date", sorted(dates - present))
    return fresh.count()


def clear_emptied(store: TableStore, table: str, written: Iterable[str], lo: dt.date, hi: dt.date) -> None:
    """Clear refreshed dates that got no rows, as when a date's only hit was delivered again later."""
    dates = {str(lo + dt.timedelta(days=k)) for k in range((hi - lo).days + 1)}
    store.clear_partitions(table, "event_date", sorted(dates.difference(written)))


def window_sessions(store: TableStore, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sessions with stored hits on the given dates."""
    stored = read_table(store, "stg_events").where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    return stored.where(F.col("session_id").isNotNull()).select("session_id").distinct()


def incremental_refresh(
    raw: DataFrame,
    store: TableStore,
    as_of: dt.date,
    run_ts: dt.datetime,
    max_delivery_lag_days: int | None = None,
) -> DataFrame:
    """Build (on empty storage) or refresh all twelve tables for one run date.

    Returns one row per table: rows written by this run and rows stored after it.
    `max_delivery_lag_days`, when the feed guarantees one, bounds how far back
    the session refresh looks for the other hits of touched sessions.
    """
    spark = raw.sparkSession
    first = not store.has("stg_events")
    lo = None if first else as_of - dt.timedelta(days=STAGING_DAYS)
    feed = lookback_window(raw, "dt", as_of, None if first else STAGING_DAYS)
    written: dict[str, int] = {}

    # Hits delivered again may leave their session: remember which sessions the replaced dates hold.
    before = None if first else window_sessions(store, lo, as_of).checkpoint()
    staged, obs = counted(without_suppressed(stage_feed(feed, run_ts), suppressed(store)), "event_date")
    store.overwrite_partitions("stg_events", staged, "event_date", ("visitor_id", "session_id"), "hit_id")
    written["stg_events"] = int(obs.get["rows"])
    if lo is not None:
        clear_emptied(store, "stg_events", obs.get["dates"], lo, as_of)
    stg_all = read_table(store, "stg_events")

    fact_lo = None if first else as_of - dt.timedelta(days=FACT_DAYS)
    ev_src = D.up_to(stg_all, as_of)
    if fact_lo is not None:
        ev_src = ev_src.where(F.col("event_date") >= F.lit(fact_lo))
    events, obs = counted(FA.fct_events(ev_src), "event_date")
    store.overwrite_partitions("fct_events", events, "event_date", ("visitor_id", "session_id"), "event_id", clustered=True)
    written["fct_events"] = int(obs.get["rows"])
    if fact_lo is not None:
        clear_emptied(store, "fct_events", obs.get["dates"], fact_lo, as_of)

    touched = None if first else small_table(window_sessions(store, lo, as_of).union(before).distinct(), "touched-sessions")
    written["fct_sessions"] = refresh_sessions(store, stg_all, touched, as_of, max_delivery_lag_days)

    recent = stg_all.where(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=DIMENSION_DAYS)))
    for name, key, build in (
        ("dim_pages", "page_sk", D.dim_pages),
        ("dim_devices", "device_sk", D.dim_devices),
        ("dim_channels", "channel_sk", D.dim_channels),
        ("dim_geos", "geo_sk", D.dim_geos),
        ("dim_campaigns", "campaign_sk", D.dim_campaigns),
    ):
        # Keys seen in the recent window, with their latest attributes over
        # all stored hits (a late-delivered old hit must not win).
        src = stg_all
        if not first:
            # Stored first: keys of unknown size would have every stored hit moved between tasks to meet them.
            src = stg_all.join(small_table(D.up_to(recent, as_of).select(key).distinct(), "recent-keys"), key, "left_semi")
        written[name] = merge_into(store, name, build(src, as_of, run_ts))

    graph = I.fct_identity_graph(stg_all, as_of, run_ts, GRAPH_DAYS)
    written["fct_identity_graph"] = merge_into(store, "fct_identity_graph", graph)
    written["party_visitor_mapping"] = merge_into(
        store, "party_visitor_mapping", I.party_visitor_mapping(stg_all, as_of, run_ts, BRIDGE_DAYS)
    )
    written["dim_visitor_profiles"] = merge_into(
        store, "dim_visitor_profiles", P.visitor_profiles(stg_all, as_of, run_ts, VISITOR_PROFILE_DAYS), run_ts
    )
    party_graph = graph if PARTY_PROFILE_DAYS == GRAPH_DAYS else I.fct_identity_graph(stg_all, as_of, run_ts, PARTY_PROFILE_DAYS)
    written["dim_party_profiles"] = merge_into(
        store, "dim_party_profiles", P.party_profiles(stg_all, party_graph, as_of, run_ts, PARTY_PROFILE_DAYS), run_ts
    )

    order = ["stg_events", "fct_events", "fct_sessions", *MERGED]
    rows = [(t, int(written[t]), int(read_table(store, t).count())) for t in order]
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_stored long")


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    """The twelve stored tables as DataFrames (storage-only columns removed)."""
    names = ["stg_events", "fct_events", "fct_sessions", *MERGED]
    return {t: read_table(store, t) for t in names}
