"""The product fact: one row per product listed on a hit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.columns import AMOUNT_PATTERN
from hitflow.operators.staging import stage_hits
from hitflow.plans.storage import TableStore


def _number(field: Column) -> Column:
    """A field as a number when it is a plainly written finite one, as revenue counts them."""
    value = field.try_cast("double")
    return F.when(field.rlike(AMOUNT_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def fct_products(raw: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Products of all hits delivered up to as_of, numbered in the order of their list."""
    staged = stage_hits(raw, run_ts, ("post_product_list",)).where(F.col("event_date") <= F.lit(as_of))
    items = F.filter(F.split("post_product_list", ",", -1), lambda item: item != F.lit(""))
    hit = ["hit_id", "session_id", F.col("stitched_visitor_id").alias("visitor_id"), "party_id", "event_timestamp", "event_date"]
    rows = staged.select(*hit, F.posexplode(items).alias("place", "item")).withColumn("fields", F.split("item", ";", -1))
    field = [F.try_element_at("fields", F.lit(k)) for k in range(1, 5)]
    return rows.select(
        "hit_id", (F.col("place") + 1).cast("long").alias("item_number"), "session_id", "visitor_id", "party_id", "event_timestamp", "event_date",
        field[0].alias("category"), field[1].alias("product"), _number(field[2]).alias("quantity"), _number(field[3]).alias("amount"),
    )


def write_product_fact(store: TableStore, raw: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Replaces the product fact's dates and returns the stored table."""
    rows = fct_products(raw, as_of, run_ts)
    store.overwrite_partitions("fct_products", rows, "event_date", ("product", "session_id"), "hit_id")
    stored = store.read("fct_products")
    return rows.limit(0) if stored is None else stored.select(rows.columns)
