"""Real customers behind their CRM, loyalty and login IDs.

IDs that occur on one hit belong to one person, and so do IDs linked by a chain
of such hits.  Devices link nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.columns import decimal_sum, trim_ws
from hitflow.plans.storage import TableStore

# Kinds of person ID with their feed columns; a person is named by an ID of the first kind they have.
ID_KINDS = (("crm", "post_evar1"), ("loyalty", "post_evar20"), ("login", "post_evar5"))


def person_id_keys() -> Column:
    """The person IDs of a hit, as `<order><kind>:<value>`, so that text order is the order of preference."""
    keys = [
        F.concat(F.lit(f"{order}{kind}:"), F.nullif(trim_ws(column), F.lit("")))
        for order, (kind, column) in enumerate(ID_KINDS)
    ]
    return F.array_compact(F.array(*keys))


def connected_labels(links: DataFrame, store: TableStore, name: str = "labels") -> DataFrame:
    """(node, label): every node of the undirected `links` (a, b) with the smallest node it is connected to.

    Every node points to itself or a smaller one.  A step lets both ends of each link, and what they point to,
    take over the smaller pointer, then follows each pointer once more and replaces the ends of the links by what
    they point to.  Links whose ends agree are dropped, so a node with many links soon has few, and a chain takes
    steps in the order of the logarithm of its length.  Pointers and links are stored after each step.
    """
    both = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stored = store.spark.read.parquet(store.write_version(name, both.select("node", F.col("node").alias("label"))))
    open_links = store.spark.read.parquet(store.write_version(f"{name}_links", links.where("a != b").distinct()))
    changed = True
    while changed:
        a, b = (stored.select(F.col("node").alias(c), F.col("label").alias(f"to_{c}")) for c in "ab")
        ends = open_links.join(a, "a").join(b, "b").select("a", "b", "to_a", "to_b")
        low = F.least("to_a", "to_b").alias("low")
        offers = ends.select(F.explode(F.array("a", "b", "to_a", "to_b")).alias("node"), low).groupBy("node").agg(F.min("low").alias("low"))
        nearer = stored.join(offers, "node", "left").select("node", F.least("label", "low").alias("label"))
        nearer = store.spark.read.parquet(store.write_version(f"{name}_nearer", nearer))
        onward = nearer.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = store.spark.read.parquet(store.write_version(name, nearer.join(onward, "label").select("node", F.col("further").alias("label"))))
        a, b = (after.select(F.col("node").alias(c), F.col("label").alias(f"to_{c}")) for c in "ab")
        left = open_links.join(a, "a").join(b, "b").where("to_a != to_b")
        left = left.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        open_links = store.spark.read.parquet(store.write_version(f"{name}_links", left))
        moved = stored.join(after.withColumnRenamed("label", "now"), "node").where("label != now")
        changed = bool(open_links.take(1)) or bool(moved.take(1))
        stored = after
    return stored


def unify_person_ids(stg: DataFrame, store: TableStore) -> DataFrame:
    """One row per person ID with the person it belongs to and the hits that carry it.

    Hits are first counted by their combination of IDs; everything after that works on the combinations.
    """
    counted = stg.select(person_id_keys().alias("ids")).where(F.size("ids") > 0).groupBy("ids").agg(F.count("*").alias("hits"))
    combinations = store.spark.read.parquet(store.write_version("id_combinations", counted))
    links = combinations.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b"))
    persons = connected_labels(links, store, "person_labels")
    hits = combinations.select(F.explode("ids").alias("node"), "hits").groupBy("node").agg(F.sum("hits").alias("hits"))
    sizes = persons.groupBy("label").agg(F.count("*").alias("ids_of_person"))
    key = F.split(F.substr("node", F.lit(2)), ":", 2)
    return hits.join(persons, "node").join(sizes, "label").select(
        key[0].alias("id_type"), key[1].alias("id_value"), F.substr("label", F.lit(2)).alias("person_id"), "ids_of_person", "hits"
    )


def unified_customers(stg: DataFrame, persons: DataFrame) -> DataFrame:
    """One profile per person over all IDs and devices.

    Hits without a person ID count for the only person known on their device; on devices with several known persons,
    or none, they count for nobody.  Hits are summed up by device, ID and session before anything is joined, so a
    crawler's or a shared device's hits are a few rows.
    """
    device = F.coalesce(F.nullif(F.col("mcid"), F.lit("")), F.col("visitor_id"))
    cells = stg.groupBy(device.alias("device"), F.try_element_at(person_id_keys(), F.lit(1)).alias("id"), "session_id").agg(
        F.count("*").alias("hits"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        decimal_sum("revenue").alias("revenue"),
    )
    names = persons.select(F.concat_ws(":", "id_type", "id_value").alias("named"), "person_id")
    known = cells.where("id is not null").join(names, F.substr("id", F.lit(2)) == F.col("named")).drop("named")
    owners = known.where("device is not null").groupBy("device").agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("other"))
    credited = cells.where("id is null").join(owners.where("person_id = other").drop("other"), "device")
    rows = known.withColumn("known", F.lit(True)).unionByName(credited.withColumn("known", F.lit(False)))
    return rows.groupBy("person_id").agg(
        F.sum(F.when(F.col("known"), F.col("hits")).otherwise(0)).alias("known_hits"),
        F.sum(F.when(~F.col("known"), F.col("hits")).otherwise(0)).alias("credited_hits"),
        F.countDistinct("device").alias("devices"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("first_ts").alias("first_seen_ts"),
        F.max("last_ts").alias("last_seen_ts"),
        F.coalesce(decimal_sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
