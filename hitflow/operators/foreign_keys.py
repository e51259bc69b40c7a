"""Documented foreign keys of the facts, checked together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARED = {
    "visitor_id": ("dim_visitor_profiles", "visitor_id"),
    "device_sk": ("dim_devices", "device_sk"),
    "channel_sk": ("dim_channels", "channel_sk"),
    "geo_sk": ("dim_geos", "geo_sk"),
    "campaign_sk": ("dim_campaigns", "campaign_sk"),
}
#: Column of each fact -> referenced table and column.
FOREIGN_KEYS = {
    "fct_events": _SHARED | {"session_id": ("fct_sessions", "session_id"), "page_sk": ("dim_pages", "page_sk")},
    "fct_sessions": _SHARED | {"landing_page_sk": ("dim_pages", "page_sk"), "exit_page_sk": ("dim_pages", "page_sk")},
}


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and keys without a referenced row, for every foreign key.

    Each fact is read once: all its keys become rows of one column, which are counted by value and then meet the
    values of all referenced columns in one join.
    """
    used, held = [], []
    for fact, keys in FOREIGN_KEYS.items():
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(ref).alias("referenced_table"), F.col(c).cast("string").alias("value")) for c, (ref, _) in keys.items()]
        used.append(tables[fact].select(F.lit(fact).alias("fact_table"), F.explode(F.array(*entries)).alias("k")).select("fact_table", "k.*"))
    for ref, column in sorted({target for keys in FOREIGN_KEYS.values() for target in keys.values()}):
        held.append(tables[ref].select(F.lit(ref).alias("referenced_table"), F.col(column).cast("string").alias("value")))
    values = held[0]
    for more in held[1:]:
        values = values.union(more)
    key = ["fact_table", "column_name", "referenced_table"]
    counted = used[0].union(used[1]).groupBy(*key, "value").agg(F.count("*").alias("n"))
    values = values.where("value is not null").distinct().withColumn("found", F.lit(True))
    rows = F.col("n")
    report = counted.join(values, ["referenced_table", "value"], "left").groupBy(*key).agg(
        F.sum(rows).alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), rows).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("found").isNull(), rows).otherwise(0)).alias("orphan_rows"),
    )
    # Keys of empty facts have a row too.
    listed = [(fact, c, ref) for fact, keys in FOREIGN_KEYS.items() for c, (ref, _) in keys.items()]
    every = report.sparkSession.createDataFrame(listed, "fact_table string, column_name string, referenced_table string")
    return every.join(report, key, "left").na.fill(0, ["total_rows", "null_rows", "orphan_rows"])
