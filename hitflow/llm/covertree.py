"""Exact search for the highest inner products with cover trees over queries and data together.

All vectors are dealt to covering nodes, balls around centres from a bounded sample.  A query first searches
its own node, which gives it a score that its k-th best must reach.  Then it visits only nodes whose covering
radius allows such a score.  Inside a task, queries and data are both held in cover trees, and a pair of tree
nodes is passed over when no pair of their members can reach the worst k-th score of the query node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: Most centres, and vectors they are chosen from.
CENTRES, SAMPLE = 32, 4096
#: Vectors of a node, or queries, in one task's group.
GROUP = 8192
#: Most members of a leaf, and most children of a tree node.
LEAF, CHILDREN = 256, 16


class Tree:
    """A node of a cover tree: all members lie within `radius` of `centre`."""

    def __init__(self, points: np.ndarray, members: np.ndarray, centre: np.ndarray):
        self.members, self.centre, self.length = members, centre, float(np.linalg.norm(centre))
        apart = np.linalg.norm(points[members] - centre, axis=1)
        self.radius = float(apart.max(initial=0.0))
        self.children: list[Tree] = []
        if len(members) > LEAF and self.radius > 0:
            left, parts = members, []
            while len(left) and len(parts) < CHILDREN:
                inside = np.linalg.norm(points[left] - points[left[0]], axis=1) <= self.radius / 2
                parts.append((left[inside], points[left[0]]))
                left = left[~inside]
            if not len(left):
                self.children = [Tree(points, part, head) for part, head in parts]
        if len(members) > LEAF and not self.children:  # nothing to cover more closely: only cut to size
            self.children = [
                _Leaf(points, members[i : i + LEAF], centre) for i in range(0, len(members), LEAF)
            ]


class _Leaf(Tree):
    def __init__(self, points: np.ndarray, members: np.ndarray, centre: np.ndarray):
        self.members, self.centre, self.length, self.children = members, centre, float(np.linalg.norm(centre)), []
        self.radius = float(np.linalg.norm(points[members] - centre, axis=1).max(initial=0.0))


def most(centre: np.ndarray, radius: float, other: np.ndarray, other_radius: float) -> float:
    """No inner product of members of two balls is higher."""
    lengths = np.linalg.norm(centre) * other_radius + np.linalg.norm(other) * radius
    return float(centre @ other + lengths + radius * other_radius) * (1 + 1e-12) + 1e-6


def search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best, -inf where there are fewer; scores under `least` may be missing."""
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    worst = least.astype(float).copy()
    pairs = [(Tree(queries, np.arange(len(queries)), queries.mean(axis=0)), Tree(data, np.arange(len(data)), data.mean(axis=0)))]
    while pairs:
        q, d = pairs.pop()
        if most(q.centre, q.radius, d.centre, d.radius) < worst[q.members].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pairs.extend((child, d) for child in q.children)
        elif d.children:
            # The most promising child comes last, so it is taken first.
            pairs.extend((q, child) for child in sorted(d.children, key=lambda c: float(q.centre @ c.centre)))
        else:
            new = queries[q.members] @ data[d.members].T
            new[query_ids[q.members][:, None] == ids[d.members][None, :]] = -np.inf
            both = np.concatenate((scores[q.members], new), axis=1)
            names = np.concatenate((found[q.members], np.broadcast_to(ids[d.members], new.shape)), axis=1)
            order = np.lexsort((names, -both), axis=1)[:, :k]
            scores[q.members], found[q.members] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
            worst[q.members] = np.maximum(worst[q.members], scores[q.members, k - 1])
    return scores, found


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, dtype=np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for to, row in zip(out, rows):
        to[: len(row)] = row
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64).tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], names=["id", "vector"])


def _place(centres):
    """Adds each vector's nearest centre and its distance."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, heads = _matrix(batch.column(1).to_pylist()), centres.value
            width = max(points.shape[1], heads.shape[1])
            points, heads = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (points, heads))
            apart = np.stack([np.linalg.norm(points - head, axis=1) for head in heads], axis=1)
            node = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node, pa.int32()), pa.array(apart.min(axis=1))], names=["id", "vector", "node", "apart"])

    return place


def _visits(centres, nodes: list[tuple[int, float, int]], own: bool):
    """(id, vector, least, node, chunk) for each part of each node that a query must search; nodes are (node, radius, chunks)."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, vector, home, least in zip(*(c.to_pylist() for c in batch.columns)):
                point = np.frombuffer(vector, dtype=np.float64)
                for node, radius, chunks in nodes:
                    head = centres.value[node]
                    width = min(len(point), len(head))
                    # A query is a ball of radius 0.
                    reach = point[:width] @ head[:width] + np.linalg.norm(point) * radius
                    if (node == home) == own and (own or least is None or reach * (1 + 1e-12) + 1e-6 >= least):
                        rows.extend((id_, vector, least, node, chunk) for chunk in range(chunks))
            kinds = (pa.int64(), pa.binary(), pa.float64(), pa.int32(), pa.int32())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "vector", "least", "node", "chunk"])

    return visit


def _searched(k: int):
    """Searches each group of rows (part, node, chunk, is_query, id, vector, least) that lie together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, ([], [])

        def out() -> Iterator[pa.RecordBatch]:
            data, queries = rows
            if not data or not queries:
                return
            points = _matrix([r[1] for r in queries] + [r[1] for r in data])
            ids = np.array([r[0] for r in queries] + [r[0] for r in data], dtype=np.int64)
            least = np.array([-np.inf if r[2] is None else r[2] for r in queries])
            n = len(queries)
            scores, found = search(points[:n], ids[:n], least, points[n:], ids[n:], k)
            good = (scores >= least[:, None]) & (scores > -np.inf)
            names = np.broadcast_to(ids[:n, None], scores.shape)[good]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(found[good]), pa.array(scores[good].astype(np.int64))], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for part, node, chunk, is_query, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (part, node, chunk) != key:
                    yield from out()
                    key, rows = (part, node, chunk), ([], [])
                rows[is_query].append(row)
        yield from out()

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int, space: Workspace) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with other ids, ties to the smaller id.

    `vectors` has an id and a list of whole numbers as doubles, `queries` the ids that ask.  Products are
    exact while they stay under 2**53.  Fewer than k vectors give fewer rows.
    """
    spark = vectors.sparkSession
    packed = vectors.toDF("id", "values").mapInArrow(_packed, "id long, vector binary")
    packed = space.keep(packed, "packed")
    sample = packed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0).to_pylist()
    points = _matrix(sample)
    heads = [0] if len(points) else []
    apart = np.full(len(points), np.inf)
    while heads and len(heads) < CENTRES:  # each centre is the sampled vector farthest from those before it
        apart = np.minimum(apart, np.linalg.norm(points - points[heads[-1]], axis=1))
        if apart.max() == 0:
            break
        heads.append(int(apart.argmax()))
    centres = spark.sparkContext.broadcast(points[heads] if heads else np.zeros((1, 0)))
    placed = space.keep(packed.mapInArrow(_place(centres), "id long, vector binary, node int, apart double"), "placed")
    nodes = [(r.node, r.radius, -(-r.held // GROUP)) for r in placed.groupBy("node").agg(F.max("apart").alias("radius"), F.count("*").alias("held")).collect()]
    chunks = F.element_at(F.create_map(*[F.lit(x) for n, _, c in nodes for x in (n, c)]) if nodes else F.expr("map(0, 1)"), F.col("node"))
    data = placed.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
    asking = placed.join(queries.toDF("id").distinct(), "id", "left_semi")
    parts = max(1, -(-asking.count() // GROUP))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int")
    data = data.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "node", "chunk", F.lit(0).alias("is_query"), "id", "vector", F.lit(None).cast("double").alias("least"))

    def found(queries: DataFrame, own: bool) -> DataFrame:
        """Searches the queries' own nodes, or the others that they must visit."""
        visits = queries.mapInArrow(_visits(centres, nodes, own), "id long, vector binary, least double, node int, chunk int")
        visits = visits.select(part.alias("part"), "node", "chunk", F.lit(1).alias("is_query"), "id", "vector", "least")
        together = data.unionByName(visits).repartition("part", "node", "chunk").sortWithinPartitions("part", "node", "chunk")
        return together.mapInArrow(_searched(k), "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = space.keep(found(asking.select("id", "vector", "node", F.lit(None).cast("double").alias("least")), True), "first")
    reached = first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
    reached = reached.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    others = found(asking.join(reached, "id", "left").select("id", "vector", "node", "least"), False)
    return first.union(others).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """Ids and vectors with each component times `scale`, rounded down; vectors that are null or hold anything but finite numbers are left out."""
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).filter(sound)
    return rows.select(vec_id, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("values"))


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector of the `embeddings` table."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0").select("vec_id"), 20, Workspace(spark, "vectors"))
