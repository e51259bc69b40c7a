"""Which conversations begin with the same turns: a prefix trie over all of them, one row for each node.

A burst trie.  Every node of the trie that is reached by few turns heads a container with the sequences below
it.  A container that is too large bursts: its sequences move to containers under the next turn's node.  The
containers that remain are sorted and swept into nodes, each by one task, and the burst nodes are summed up
from the nodes below them.

Equal conversations are one sequence with a count.  Turns are known by digests, so that texts are read once
and never shuffled.  A conversation's digests are held together, like a document's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: Turns that a container holds at most, unless it has one sequence only.
CONTAINER = 50_000
#: Burst nodes that are sent to all executors; beyond that they are joined by a shuffle.
SENT = 100_000
#: Conversation ids that are joined to one text at a time.
IDS = 1 << 16

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): each conversation's turns in order, as digests of role and text with the text's length.

    `turns` has conv_id, turn, role and text.  A null turn number comes first, equal ones are ordered by role
    and digest, and a null role or text counts as empty.  `conversations` may name ids (conv_id) that have no
    turns.  Rows without conv_id belong to no conversation.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    one = F.struct(turns["turn"], role.alias("role"), digest.alias("id"), F.length(text).alias("size"))
    rows = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return found.select("conv_id", F.transform("all", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("path"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows in the order of paths and ids; holds one digest at a time."""
    path = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    out.append((path, n, first, ends.hexdigest()))
                path, n, first, ends = row["path"], 0, row["first"], hashlib.sha256()
            ends.update((b"," if n else b"") + row["ids"].encode())
            n += row["n"]
        yield _path_rows(out, batch.schema.field("path").type)
        kind = batch.schema.field("path").type
    if path is not None:
        yield _path_rows([(path, n, first, ends.hexdigest())], kind)


def _path_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    arrays = [pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64(), pa.string()))]
    return pa.RecordBatch.from_arrays(arrays, ["path", "n", "first", "ends"])


def distinct_paths(lists: DataFrame) -> DataFrame:
    """(path, n, first, ends): each sequence of turns with the number, the smallest and a digest of the ids that have it."""
    # Ids are distinct, so a block of them has a bounded size however many conversations are equal.
    blocks = lists.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("first"),
    )
    kind = lists.schema["path"].dataType.simpleString()
    ordered = blocks.repartition("path").sortWithinPartitions("path", "block")
    return ordered.mapInArrow(_digest_ends, f"path {kind}, n long, first long, ends string")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every container, from sequences in order."""
    container, path, nodes, stack, out = None, [], [], [], []

    def close() -> None:
        for first, depth, above, convs, children, leaves, saved, ends, size in reversed(nodes):
            leaves, saved = leaves or 1, saved + (convs - 1) * size
            parent = container[1] if above is None else nodes[above][0]
            out.append((first, depth, parent, convs, children, leaves, saved, ends, above is None))
            if above is not None:  # nodes are made before those below them
                nodes[above][5] += leaves
                nodes[above][6] += saved
        nodes.clear()

    nothing = hashlib.sha256().hexdigest()
    for batch in batches:
        for row in batch.to_pylist():
            ids, depth = [t["id"] for t in row["path"]], row["depth"]
            if container is None or depth != container[0] or ids[:depth] != path[:depth]:
                close()
                container, path, stack = (depth, row["parent"]), ids[:depth], []
            shared = depth
            while shared < min(len(path), len(ids)) and path[shared] == ids[shared]:
                shared += 1
            del stack[shared - depth + 1 :]
            for level in range(depth + len(stack), len(ids) + 1):
                above = stack[-1] if stack else None
                if above is not None:
                    nodes[above][4] += 1
                stack.append(len(nodes))
                nodes.append([row["first"], level, above, 0, 0, 0, 0, nothing, row["path"][level - 1]["size"] if level else 0])
            for k in stack:
                nodes[k][0] = min(nodes[k][0], row["first"])
                nodes[k][3] += row["n"]
            nodes[stack[-1]][7], path = row["ends"], ids
        if out:
            yield _node_rows(out)
            out.clear()
    close()
    if out:
        yield _node_rows(out)


def _node_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in NODES.split(", ")] + ["top"]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _with_heads(rows: DataFrame, heads: DataFrame, head: Column, n_heads: int, how: str) -> DataFrame:
    return rows.join(F.broadcast(heads) if n_heads <= SENT else heads, head == heads["head"], how)


def conversation_trie(lists: DataFrame, space: Workspace, container: int = CONTAINER) -> DataFrame:
    """The nodes of the prefix trie over `lists` (conv_id, path); conv_id is distinct.

    A node stands for a sequence of first turns, the root for none, and its members are the conversations that
    begin with it.  Columns: conv_id, the smallest member, which with depth names the node; parent_conv_id, the
    parent's; n_convs, members; n_children; n_leaves, nodes without children from here down; saved_tokens, the
    characters that need no second storing from here down; ends_sha256, a digest of the members that end here,
    as ids in order joined by commas.  Without conversations there are no nodes.
    """
    live = space.keep(distinct_paths(lists).withColumn("parent", F.lit(None).cast("long")), "paths-0")
    containers, burst, depth = [], [], 0
    while True:
        head, ends_here = F.slice("path", 1, depth), F.size("path") == depth
        found = live.groupBy(head.alias("head")).agg(
            F.min("first").alias("conv_id"),
            F.first("parent").alias("parent_conv_id"),
            F.sum("n").alias("n_convs"),
            F.max(F.when(ends_here, F.col("ends"))).alias("ends"),
            F.count("*").alias("sequences"),
            F.sum(F.size("path") - depth).alias("turns"),
        )
        large = space.keep(found.filter(f"turns > {container} and sequences > 1").drop("sequences", "turns"), f"burst-{depth}")
        if not (n_large := large.count()):
            containers.append(live.withColumn("depth", F.lit(depth)))
            break
        containers.append(_with_heads(live, large, head, n_large, "left_anti").withColumn("depth", F.lit(depth)))
        below = _with_heads(live.drop("parent"), large.select("head", F.col("conv_id").alias("parent")), head, n_large, "inner")
        burst.append(large)
        depth += 1
        live = space.keep(below.filter(F.size("path") >= depth).select(live.columns), f"paths-{depth}")
    held = containers[0]
    for more in containers[1:]:
        held = held.union(more)
    held = held.repartition("depth", F.expr("slice(path, 1, depth)")).sortWithinPartitions("depth", "path")
    nodes = space.keep(held.mapInArrow(_sweep, f"{NODES}, top boolean"), "nodes")
    space.drop(*(f"paths-{k}" for k in range(depth + 1)))
    return _add_burst_nodes(nodes, burst, space)


def _add_burst_nodes(nodes: DataFrame, burst: list[DataFrame], space: Workspace) -> DataFrame:
    """Adds the nodes whose containers burst, from the deepest to the root."""
    sums = F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")

    def by_parent(rows: DataFrame) -> DataFrame:
        return rows.withColumn("n_children", F.lit(1)).groupBy("depth", F.col("parent_conv_id").alias("parent")).agg(*sums)

    result = nodes.drop("top")
    if not burst:
        return result
    tops = space.keep(by_parent(nodes.filter("top")), "tops")  # a row for each burst node at most
    above = None
    for depth in reversed(range(len(burst))):
        below = tops.filter(F.col("depth") == depth + 1)
        if above is not None:
            below = below.union(by_parent(above)).groupBy("depth", "parent").agg(*sums)
        size = F.coalesce(F.try_element_at("head", F.lit(-1))["size"], F.lit(0))
        above = burst[depth].join(below.drop("depth"), F.col("conv_id") == F.col("parent")).select(
            "conv_id", F.lit(depth).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * size).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
        above = space.keep(above, f"burst-nodes-{depth}")
        result = result.union(above)
    return result
