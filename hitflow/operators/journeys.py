"""How visits and customers move: channel attribution, page flow and return by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum

DAY_MICROS = 86_400 * 1_000_000


def channel_attribution(sessions: DataFrame, channels: DataFrame, days: int = 30) -> DataFrame:
    """Revenue of buying sessions by the channels of the customer's sessions in the `days` before.

    Each buying session is credited to the first of these sessions, to the last (which is always itself), and in
    equal shares to all.  Two frames over the customer's sessions do this without joining sessions to each other:
    one looks back from a purchase to count its touches, the other forward from a touch to collect its shares.
    A session without a start or customer touches only itself.
    """
    s = sessions.select("session_id", "party_id", "channel_sk", "session_revenue", F.unix_micros("session_start_timestamp").alias("at"))
    buys, reach = F.col("session_revenue") > 0, days * DAY_MICROS
    customer = Window.partitionBy("party_id")
    back, ahead = (customer.orderBy("at").rangeBetween(*frame) for frame in ((-reach, 0), (0, reach)))
    together = Window.partitionBy("party_id", "at").orderBy("session_id")
    this = F.struct("at", "session_id", "channel_sk")
    timed = s.where("party_id is not null and at is not null").withColumn("bought", F.max("session_revenue").over(customer)).where("bought > 0")
    timed = (
        timed.withColumn("next", F.lead(this).over(together))
        .withColumn("touches", F.count("*").over(back))
        .withColumn("first", F.min(this).over(back))
        .withColumn("touched_by", F.when(buys, F.collect_set("channel_sk").over(back)))
        .withColumn("linear", F.sum(F.when(buys, F.col("session_revenue") / F.col("touches"))).over(ahead))
        # A purchase comes last among sessions that start with it.
        .withColumn("first", F.when((F.col("first.session_id") == F.col("session_id")) & (F.col("touches") > 1), F.col("next")).otherwise(F.col("first")))
    )
    alone = s.where((F.col("party_id").isNull() | F.col("at").isNull()) & buys)
    revenue, nothing, none = F.col("session_revenue"), F.lit(0.0), F.lit(0).cast("long")

    def credits(rows: DataFrame, channel, conversions=none, first=nothing, last=nothing, linear=nothing) -> DataFrame:
        return rows.select(channel.alias("sk"), conversions.alias("conversions"), first.alias("first"), last.alias("last"), linear.alias("linear"))

    one = F.lit(1).cast("long")
    purchases = timed.where(buys)
    rows = (
        credits(timed.where("linear is not null"), F.col("channel_sk"), linear=F.col("linear"))
        .union(credits(purchases, F.explode("touched_by"), conversions=one))
        .union(credits(purchases, F.col("first.channel_sk"), first=revenue))
        .union(credits(purchases, F.col("channel_sk"), last=revenue))
        .union(credits(alone, F.col("channel_sk"), one, revenue, revenue, revenue))
    )
    by_channel = rows.groupBy("sk").agg(
        F.sum("conversions").alias("conversions"),
        decimal_sum("first").alias("first_touch_revenue"),
        decimal_sum("last").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"),
    )
    return by_channel.join(channels.select("channel_sk", "channel_name", "channel_type"), F.col("sk") == F.col("channel_sk")).select(
        "channel_name", "channel_type", "conversions", "first_touch_revenue", "last_touch_revenue", "linear_revenue"
    )


def page_flow(stg: DataFrame) -> DataFrame:
    """Steps from page to page within visits; a NULL page stands before the first and after the last one."""
    views = stg.where("event_type = 'page_view' and session_id is not null and page_path is not null")
    order = Window.partitionBy("session_id").orderBy(*[F.asc_nulls_first(c) for c in ("event_timestamp", "page_sequence_in_session", "hit_id")])
    step = F.struct(F.col("page_path").alias("from_page"), F.lead("page_path").over(order).alias("to_page"))
    start = F.when(F.lag(F.lit(1)).over(order).isNull(), F.struct(F.lit(None).cast("string").alias("from_page"), F.col("page_path").alias("to_page")))
    steps = views.select("session_id", step.alias("step"), start.alias("start"))
    steps = steps.select("session_id", F.explode(F.array_compact(F.array("step", "start"))).alias("s"))
    # One row per visit and pair first, so that distinct visits need no second look at the steps.
    by_visit = steps.groupBy("session_id", "s.from_page", "s.to_page").agg(F.count("*").alias("steps"))
    pairs = by_visit.groupBy("from_page", "to_page").agg(F.sum("steps").alias("steps"), F.count("*").alias("sessions"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))


def visitor_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Visitors of each first-visit week that return in every later week, and what they spend."""
    week = F.date_trunc("week", F.col("session_date")).cast("date")  # a Monday
    weekly = sessions.where("visitor_id is not null and session_date is not null").groupBy("visitor_id", week.alias("week")).agg(
        F.count("*").alias("sessions"), decimal_sum("session_revenue").alias("revenue")
    )
    first = F.min("week").over(Window.partitionBy("visitor_id"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("long")
    cohorts = weekly.withColumn("cohort_week", first).groupBy("cohort_week", since.alias("weeks_since")).agg(
        F.count("*").alias("visitors"), F.sum("sessions").alias("sessions"), decimal_sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    cohorts = cohorts.withColumn("cohort_visitors", size).withColumn("retention", F.col("visitors") / F.col("cohort_visitors"))
    return cohorts.select("cohort_week", "weeks_since", "cohort_visitors", "visitors", "retention", "sessions", "revenue")
