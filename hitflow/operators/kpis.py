"""KPI reports over the facts, dimensions, bridge and profiles.

Fact-to-dimension joins are plain equi-joins: dimensions are small, so the
adaptive planner turns them into broadcast joins once their real size is
known (`spark.sql.autoBroadcastJoinThreshold` is the size check), and a large
dimension falls back to a shuffle join instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, pct, round2
from hitflow.operators.identity import APPROX_RSD, CONFIDENCE_ORDER
from hitflow.operators.profiles import latest_rows


def between_days(df: DataFrame, date_col: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows with date_col in [as_of - days, as_of], both ends included."""
    return df.where(F.col(date_col).between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)))


def daily_active_users(events: DataFrame, as_of: dt.date, days: int = 30, exact: bool = True) -> DataFrame:
    """Per date: distinct visitors, hits, distinct sessions and revenue, newest first."""
    distinct = F.count_distinct if exact else (lambda c: F.approx_count_distinct(c, APPROX_RSD))
    return (
        between_days(events, "event_date", as_of, days)
        .groupBy("event_date")
        .agg(
            distinct(F.col("visitor_id")).cast("long").alias("daily_active_users"),
            F.count(F.lit(1)).alias("total_events"),
            distinct(F.col("session_id")).cast("long").alias("total_sessions"),
            decimal_sum("revenue").alias("daily_revenue"),
        )
        .orderBy(F.col("event_date").desc())
    )


def approx_daily_active_users(events: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily active users with HyperLogLog++ distinct counts (about 1.15% standard error).

    One hash aggregate with fixed-size sketches per date: no Expand and a
    single exchange, for dashboards over very large event tables.
    """
    return daily_active_users(events, as_of, days, exact=False)


def sessions_overview(
    sessions: DataFrame, channels: DataFrame, devices: DataFrame, as_of: dt.date, days: int = 30
) -> DataFrame:
    """Per (date, channel type, device type): sessions, duration, depth, bounce rate, revenue."""
    s = between_days(sessions, "session_date", as_of, days)
    joined = s.join(channels.select("channel_sk", "channel_type"), "channel_sk", "left").join(
        devices.select("device_sk", "device_type"), "device_sk", "left"
    )
    return (
        joined.groupBy("session_date", "channel_type", "device_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("duration_sec").alias("avg_session_duration_sec"),
            F.avg("pageviews").alias("avg_pageviews_per_session"),
            (F.count_if("bounce_flag") / F.count(F.lit(1))).alias("bounce_rate"),
            decimal_sum("session_revenue").alias("total_revenue"),
        )
        .orderBy(F.col("session_date").desc(), F.col("sessions").desc())
    )


FUNNEL_STEPS = (("home", "home"), ("product", "product"), ("cart", "cart"), ("checkout", "checkout"))


def conversion_funnel(events: DataFrame, pages: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """One-row funnel: sessions reaching home, product, cart, checkout and purchase."""
    e = between_days(events, "event_date", as_of, days).join(
        pages.select("page_sk", "page_type"), "page_sk", "left"
    )
    flags = e.groupBy("visitor_id", "session_id").agg(
        *[F.bool_or(F.coalesce(F.col("page_type") == t, F.lit(False))).alias(n) for n, t in FUNNEL_STEPS],
        F.bool_or(F.coalesce(F.col("revenue") > 0, F.lit(False))).alias("purchase"),
    )
    names = ["step_1_home", "step_2_product", "step_3_cart", "step_4_checkout", "step_5_purchase"]
    flag_cols = [n for n, _ in FUNNEL_STEPS] + ["purchase"]
    totals = flags.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        *[F.count_if(f).alias(n) for f, n in zip(flag_cols, names)],
    )
    dens = ["total_sessions"] + names[:-1]
    return totals.select(
        "total_sessions",
        *names,
        *[round2(pct(n, d)).alias(f"pct_step_{i + 1}") for i, (n, d) in enumerate(zip(names, dens))],
    )


def revenue_by_channel(sessions: DataFrame, channels: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily revenue of revenue-bearing sessions by their first-hit channel."""
    s = between_days(sessions, "session_date", as_of, days).where(F.col("session_revenue") > 0)
    j = s.join(channels.select("channel_sk", "channel_name", "channel_type", "channel_group"), "channel_sk", "left")
    total = decimal_sum("session_revenue")
    return (
        j.groupBy("session_date", "channel_name", "channel_type", "channel_group")
        .agg(
            F.count_distinct("visitor_id").alias("unique_visitors"),
            F.count(F.lit(1)).alias("sessions"),
            total.alias("total_revenue"),
        )
        .withColumn("avg_revenue_per_session", F.col("total_revenue") / F.col("sessions"))
        .withColumn("revenue_per_visitor", F.try_divide(F.col("total_revenue"), F.col("unique_visitors").cast("double")))
        .orderBy(F.col("session_date").desc(), F.col("unique_visitors").desc())
    )


def returning_visitors(sessions: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily new versus returning visitor sessions.

    A visitor's first session date is a grouped minimum over all its sessions
    (partially aggregated, so a bot with millions of sessions stays cheap),
    joined back to the window's sessions; adaptive skew-join handling splits a
    hot visitor on the join.
    """
    known = sessions.where(F.col("visitor_id").isNotNull())
    first = known.groupBy("visitor_id").agg(F.min("session_date").alias("first_session_date"))
    s = between_days(known, "session_date", as_of, days).join(first, "visitor_id", "inner")
    vtype = F.when(F.col("session_date") == F.col("first_session_date"), F.lit("new")).otherwise(F.lit("returning"))
    return (
        s.withColumn("visitor_type", vtype)
        .groupBy("session_date", "visitor_type")
        .agg(
            F.count_distinct("visitor_id").alias("visitors"),
            F.count(F.lit(1)).alias("sessions"),
            F.avg("pageviews").alias("avg_pageviews"),
            F.avg("duration_sec").alias("avg_duration_sec"),
            decimal_sum("session_revenue").alias("total_revenue"),
        )
        .orderBy(F.col("session_date").desc(), F.col("visitor_type"))
    )


def cross_device_journey(
    sessions: DataFrame,
    devices: DataFrame,
    party_profiles: DataFrame,
    party_id: str = "",
    sample: int = 10,
) -> DataFrame:
    """Ordered sessions of selected multi-device parties with return patterns.

    The selection is the named party plus the `sample` smallest party IDs with
    more than one device; it is bounded by `sample + 1` rows, so the semi-join
    broadcasts it safely.
    """
    current = latest_rows(party_profiles.select("party_id", "cross_device_visitors", "valid_from"), "party_id")
    multi = current.where(F.col("cross_device_visitors") > 1).select("party_id").orderBy("party_id").limit(sample)
    chosen = multi.unionByName(sessions.sparkSession.range(1).select(F.lit(party_id).alias("party_id"))).distinct()
    s = (
        sessions.drop("browser_name", "operating_system", "is_mobile")
        .join(F.broadcast(chosen), "party_id", "left_semi")
        .join(
            devices.select(
                "device_sk",
                F.col("browser").alias("browser_name"),
                F.col("os").alias("operating_system"),
                F.col("is_mobile").alias("device_is_mobile"),
            ),
            "device_sk",
            "left",
        )
    )
    w = Window.partitionBy("party_id").orderBy("session_start_timestamp", "session_id")
    prev = F.lag("session_start_timestamp").over(w)
    hours = F.floor((F.unix_seconds("session_start_timestamp") - F.unix_seconds(prev)) / F.lit(3600)).cast("long")
    out = s.select(
        "party_id",
        F.row_number().over(w).cast("long").alias("session_sequence"),
        "session_id",
        "visitor_id",
        "session_start_timestamp",
        "browser_name",
        "operating_system",
        F.col("device_is_mobile").alias("is_mobile"),
        "landing_page",
        "exit_page",
        "session_revenue",
        hours.alias("hours_since_last_session"),
    )
    h = F.col("hours_since_last_session")
    pattern = (
        F.when(h.isNull(), F.lit("first_session"))
        .when(h < 24, F.lit("same_day_return"))
        .when(h < 168, F.lit("week_return"))
        .otherwise(F.lit("extended_return"))
    )
    return out.withColumn("return_pattern", pattern).orderBy("party_id", "session_sequence")


def identity_confidence_summary(bridge: DataFrame) -> DataFrame:
    """Per identity confidence level: parties, devices, devices per party, sessions, events."""
    rank = F.array_position(F.array(*[F.lit(x) for x in CONFIDENCE_ORDER]), F.col("identity_confidence_level"))
    return (
        bridge.groupBy("identity_confidence_level")
        .agg(
            F.count_distinct("party_sk").alias("party_count"),
            F.count_distinct("visitor_sk").alias("visitor_count"),
            F.avg("total_visitors_for_party").alias("avg_devices_per_party"),
            F.sum("session_count").alias("total_sessions"),
            F.sum("event_count").alias("total_events"),
        )
        .orderBy(rank, "identity_confidence_level")
    )


def party_vs_visitor_revenue(parties: DataFrame, bridge: DataFrame, visitors: DataFrame) -> DataFrame:
    """Each party's profile revenue beside the summed revenue of its linked visitor profiles."""
    p = latest_rows(parties.select("party_id", "lifetime_revenue", "valid_from"), "party_id")
    v = latest_rows(visitors.select("visitor_id", "lifetime_revenue", "valid_from"), "visitor_id")
    linked = (
        bridge.select("party_id", "visitor_id")
        .join(v.select("visitor_id", F.col("lifetime_revenue").alias("vr")), "visitor_id", "inner")
        .groupBy("party_id")
        .agg(F.count(F.lit(1)).alias("linked_visitors"), decimal_sum("vr").alias("visitor_revenue"))
    )
    return p.join(linked, "party_id", "left").select(
        "party_id",
        F.col("lifetime_revenue").alias("party_revenue"),
        F.coalesce(F.col("linked_visitors"), F.lit(0)).cast("long").alias("linked_visitors"),
        "visitor_revenue",
        (F.col("lifetime_revenue") - F.col("visitor_revenue")).alias("revenue_gap"),
    )


# Reference SQL over the run's tables; parameters as_of, days, party_id, sample.
DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(DISTINCT visitor_id)::BIGINT AS daily_active_users, count(*)::BIGINT AS total_events,
  count(DISTINCT session_id)::BIGINT AS total_sessions, sum(revenue::DECIMAL(38,9))::DOUBLE AS daily_revenue
FROM fct_events WHERE event_date BETWEEN {as_of} - {days} AND {as_of}
GROUP BY event_date ORDER BY event_date DESC
"""

SESSIONS_OVERVIEW_SQL = """
SELECT s.session_date, c.channel_type, d.device_type, count(*)::BIGINT AS sessions,
  avg(s.duration_sec) AS avg_session_duration_sec, avg(s.pageviews) AS avg_pageviews_per_session,
  count_if(s.bounce_flag)::DOUBLE / count(*) AS bounce_rate,
  sum(s.session_revenue::DECIMAL(38,9))::DOUBLE AS total_revenue
FROM fct_sessions s LEFT JOIN dim_channels c ON s.channel_sk = c.channel_sk
LEFT JOIN dim_devices d ON s.device_sk = d.device_sk
WHERE s.session_date BETWEEN {as_of} - {days} AND {as_of}
GROUP BY ALL ORDER BY s.session_date DESC, sessions DESC
"""

CONVERSION_FUNNEL_SQL = """
WITH f AS (
  SELECT e.visitor_id, e.session_id,
    bool_or(coalesce(p.page_type = 'home', FALSE)) AS home, bool_or(coalesce(p.page_type = 'product', FALSE)) AS product,
    bool_or(coalesce(p.page_type = 'cart', FALSE)) AS cart, bool_or(coalesce(p.page_type = 'checkout', FALSE)) AS checkout,
    bool_or(coalesce(e.revenue > 0, FALSE)) AS purchase
  FROM fct_events e LEFT JOIN dim_pages p ON e.page_sk = p.page_sk
  WHERE e.event_date BETWEEN {as_of} - {days} AND {as_of}
  GROUP BY e.visitor_id, e.session_id
), t AS (
  SELECT count(*)::BIGINT AS total_sessions, count_if(home)::BIGINT AS step_1_home,
    count_if(product)::BIGINT AS step_2_product, count_if(cart)::BIGINT AS step_3_cart,
    count_if(checkout)::BIGINT AS step_4_checkout, count_if(purchase)::BIGINT AS step_5_purchase
  FROM f
)
SELECT *, {r1} AS pct_step_1, {r2} AS pct_step_2, {r3} AS pct_step_3, {r4} AS pct_step_4, {r5} AS pct_step_5 FROM t
"""

REVENUE_BY_CHANNEL_SQL = """
SELECT *, total_revenue / sessions AS avg_revenue_per_session,
  total_revenue / nullif(unique_visitors, 0)::DOUBLE AS revenue_per_visitor
FROM (
  SELECT s.session_date, c.channel_name, c.channel_type, c.channel_group,
    count(DISTINCT s.visitor_id)::BIGINT AS unique_visitors, count(*)::BIGINT AS sessions,
    sum(s.session_revenue::DECIMAL(38,9))::DOUBLE AS total_revenue
  FROM fct_sessions s LEFT JOIN dim_channels c ON s.channel_sk = c.channel_sk
  WHERE s.session_date BETWEEN {as_of} - {days} AND {as_of} AND s.session_revenue > 0
  GROUP BY ALL
) ORDER BY session_date DESC, unique_visitors DESC
"""

RETURNING_VISITORS_SQL = """
SELECT session_date, visitor_type, count(DISTINCT visitor_id)::BIGINT AS visitors, count(*)::BIGINT AS sessions,
  avg(pageviews) AS avg_pageviews, avg(duration_sec) AS avg_duration_sec,
  sum(session_revenue::DECIMAL(38,9))::DOUBLE AS total_revenue
FROM (
  SELECT *, CASE WHEN session_date = min(session_date) OVER (PARTITION BY visitor_id) THEN 'new' ELSE 'returning' END
    AS visitor_type
  FROM fct_sessions WHERE visitor_id IS NOT NULL
) WHERE session_date BETWEEN {as_of} - {days} AND {as_of}
GROUP BY ALL ORDER BY session_date DESC, visitor_type
"""

CROSS_DEVICE_JOURNEY_SQL = """
WITH chosen AS (
  SELECT party_id FROM (SELECT party_id FROM dim_party_profiles WHERE cross_device_visitors > 1
                        ORDER BY party_id LIMIT {sample})
  UNION SELECT {party_id}
), s AS (
  SELECT s.*, d.browser AS d_browser, d.os AS d_os, d.is_mobile AS d_mobile,
    row_number() OVER (PARTITION BY s.party_id ORDER BY s.session_start_timestamp ASC NULLS FIRST, s.session_id) AS seq,
    lag(s.session_start_timestamp) OVER (PARTITION BY s.party_id ORDER BY s.session_start_timestamp ASC NULLS FIRST,
      s.session_id) AS prev
  FROM fct_sessions s LEFT JOIN dim_devices d ON s.device_sk = d.device_sk
  WHERE s.party_id IN (SELECT party_id FROM chosen)
)
SELECT party_id, seq::BIGINT AS session_sequence, session_id, visitor_id, session_start_timestamp,
  d_browser AS browser_name, d_os AS operating_system, d_mobile AS is_mobile, landing_page, exit_page, session_revenue,
  CAST(floor((epoch(session_start_timestamp) - epoch(prev)) / 3600) AS BIGINT) AS hours_since_last_session,
  CASE WHEN prev IS NULL OR session_start_timestamp IS NULL THEN 'first_session'
       WHEN floor((epoch(session_start_timestamp) - epoch(prev)) / 3600) < 24 THEN 'same_day_return'
       WHEN floor((epoch(session_start_timestamp) - epoch(prev)) / 3600) < 168 THEN 'week_return'
       ELSE 'extended_return' END AS return_pattern
FROM s ORDER BY party_id, session_sequence
"""

IDENTITY_CONFIDENCE_SUMMARY_SQL = """
SELECT identity_confidence_level, count(DISTINCT party_sk)::BIGINT AS party_count,
  count(DISTINCT visitor_sk)::BIGINT AS visitor_count, avg(total_visitors_for_party) AS avg_devices_per_party,
  sum(session_count)::BIGINT AS total_sessions, sum(event_count)::BIGINT AS total_events
FROM party_visitor_mapping GROUP BY 1
ORDER BY CASE identity_confidence_level WHEN 'crm_enriched' THEN 1 WHEN 'loyalty_enriched' THEN 2
  WHEN 'login_enriched' THEN 3 WHEN 'anonymous' THEN 4 ELSE 5 END, identity_confidence_level
"""

PARTY_VS_VISITOR_REVENUE_SQL = """
SELECT p.party_id, p.lifetime_revenue AS party_revenue, coalesce(l.linked_visitors, 0)::BIGINT AS linked_visitors,
  l.visitor_revenue, p.lifetime_revenue - l.visitor_revenue AS revenue_gap
FROM dim_party_profiles p LEFT JOIN (
  SELECT b.party_id, count(*) AS linked_visitors, sum(v.lifetime_revenue::DECIMAL(38,9))::DOUBLE AS visitor_revenue
  FROM party_visitor_mapping b JOIN dim_visitor_profiles v ON b.visitor_id = v.visitor_id
  GROUP BY b.party_id
) l ON p.party_id = l.party_id
"""


def _funnel_sql() -> str:
    from hitflow.operators.sqltext import pct_sql, round2_sql

    pairs = [
        ("step_1_home", "total_sessions"),
        ("step_2_product", "step_1_home"),
        ("step_3_cart", "step_2_product"),
        ("step_4_checkout", "step_3_cart"),
        ("step_5_purchase", "step_4_checkout"),
    ]
    out = CONVERSION_FUNNEL_SQL
    for i, (n, d) in enumerate(pairs, 1):
        out = out.replace("{r%d}" % i, round2_sql(pct_sql(n, d)))
    return out


CONVERSION_FUNNEL_SQL = _funnel_sql()
