"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """(node, component) of every linked node but the component's smallest, which names it.

    `links` has long columns `a` and `b`.  Each step hangs the larger neighbours of every node on its
    smallest neighbour and then the smaller ones too, which turns each component into a star around its
    smallest node within a few steps.  Each step's links are written, so that no step is ever repeated.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    name = f"stars-{uuid.uuid4().hex[:8]}"
    links = space.keep(links, f"{name}-0")
    before, step = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = space.keep(large.filter("a != b"), f"{name}-large-{step}")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        kept = space.keep(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{name}-{step}")
        space.drop(f"{name}-{step - 1}", f"{name}-large-{step}")
        links = kept
