"""Join of documents whose sets of word runs are nearly equal, filtered by several global token orders.

Two sets can only be similar enough if, under any fixed order of all tokens, they share a token among
their first few.  Documents are brought together by the first tokens of one order, and of these only pairs
that also share a first token of another order go on to be compared.  Both orders begin with tokens made of rare words, one
by all words of a token and one by its rarest, so that common phrases and passages bring nobody together.

Documents with equal sets form one class, represented by its smallest id, before any comparison.
Classes that meet are compared inside tasks, in blocks of bounded size: first by short bit sketches that
never hide a similar pair, then, where those agree, by their whole sets.  Only links that connect
something new leave a task.  So a large group of copies costs neither a row per pair nor one huge task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.components import connected_components
from hitflow.llm.words import chunks, distinct, mix, runs, shingles, words
from hitflow.llm.workspace import Workspace

#: Word run length and least similarity, in per cent, of near-duplicate removal.
RUN_WORDS, MIN_PERCENT = 5, 80
#: Words are counted in 2**20 bins, given by the top bits of their hashes.
BIN_SHIFT = np.uint64(44)
#: A token holds the sum of its words' frequency classes, the least of them, and a hash.
SUM_SHIFT, LEAST_SHIFT = np.uint64(56), np.uint64(51)
#: Bytes in a block of sketches or sets that one task compares with another block.
BLOCK_BYTES = 8_000_000
ORDER_SEEDS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def _token_sets(column: pa.Array, size: int, classes: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Sorted distinct word runs of each text; with frequency classes, these come first in a token's bits."""
    for chunk in chunks(column):
        found = words(chunk)
        if classes is None:
            all_runs = runs(found.hashes, size)
            for row in range(len(chunk.offsets) - 1):
                yield shingles(found, row, size, all_runs)
            continue
        own = classes[(found.hashes >> BIN_SHIFT).astype(np.int64)]
        all_runs = _classed(found.hashes, own, size)
        for row in range(len(chunk.offsets) - 1):
            a, b = found.bounds[row], found.bounds[row + 1]
            short = 0 < b - a < size
            yield _classed(found.hashes[a:b], own[a:b], int(b - a)) if short else shingles(found, row, size, all_runs)


def _classed(hashes: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """Word runs with the sum and the least of their words' classes in their top bits."""
    count = max(0, len(hashes) - size + 1)
    total, least = classes[:count].copy(), classes[:count].copy()
    for k in range(1, size):
        total += classes[k : k + count]
        np.minimum(least, classes[k : k + count], out=least)
    rest = runs(hashes, size) & np.uint64((1 << int(LEAST_SHIFT)) - 1)
    return rest | (least << LEAST_SHIFT) | (np.minimum(total, np.uint64(255)) << SUM_SHIFT)


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bins that hold clearly more than the average number of a partition's words, and their numbers of words."""
    bins = np.zeros(1 << 20, dtype=np.int64)
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            bins += np.bincount((words(chunk).hashes >> BIN_SHIFT).astype(np.int64), minlength=len(bins))
    many = np.flatnonzero(bins > 1.5 * bins.mean() + 4)
    yield pa.RecordBatch.from_arrays([pa.array(many), pa.array(bins[many])], names=["bin", "words"])


def word_classes(docs: DataFrame) -> np.ndarray:
    """A class from 0 (rare) to 31 for each bin of words, by doublings of its count over the whole table."""
    counts = docs.select("text").mapInArrow(_frequent_words, "bin long, words long").groupBy("bin").agg(F.sum("words").alias("words"))
    rows = counts.toArrow()  # at most one row per bin
    classes = np.zeros(1 << 20, dtype=np.uint64)
    if rows.num_rows:
        found = rows.column("words").to_numpy()
        classes[rows.column("bin").to_numpy()] = np.minimum(31, 1 + np.log2(found / found.min()).astype(np.uint64))
    return classes


def _sketch(tokens: np.ndarray) -> bytes:
    """Which of 2n to 4n hash classes hold an odd number of the tokens; two sketches differ in no more bits than their sets in tokens."""
    width = 1 << max(8, int(2 * len(tokens) - 1).bit_length())
    held = np.bincount((tokens & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((held & 1).astype(bool)).tobytes()


def _aligned(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, all folded to the shortest."""
    width = min(map(len, sketches)) // 8
    rows = np.empty((len(sketches), width), dtype=np.uint64)
    for row, sketch in zip(rows, sketches):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint64).reshape(-1, width), axis=0)
    return rows


def _describe(size: int, percent: int, classes):
    """Size, set hashes, first tokens under both orders and sketch of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, one, two, firsts, bits = [], [], [], ([], []), []
            for tokens in _token_sets(batch.column(1), size, classes.value):
                n = len(tokens)
                counts.append(n)
                bits.append(_sketch(tokens))
                one.append(int(np.bitwise_xor.reduce(mix(tokens + ORDER_SEEDS[0])).astype(np.int64)) if n else 0)
                two.append(int(mix(tokens + ORDER_SEEDS[1]).sum(dtype=np.uint64).astype(np.int64)) if n else 0)
                length = n - -(-percent * n // 100) + 1 if n else 0
                rarest = (tokens >> LEAST_SHIFT) & np.uint64(31)
                second = (mix(tokens ^ ORDER_SEEDS[0]) >> np.uint64(5)) | (rarest << np.uint64(59))
                # 32 bits tell tokens apart well enough here: a mix-up only adds a comparison.
                for first, out in zip((tokens[:length], np.partition(second, length - 1)[:length] if n else second), firsts):
                    out.append(mix(first).astype(np.uint32).view(np.int32))
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum([len(x) for x in out]))).astype(np.int32)),
                    pa.array(np.concatenate(out or [np.zeros(0, np.int32)])),
                )
                for out in firsts
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), *lists, pa.array(bits, pa.binary())],
                names=["doc", "n", "h1", "h2", "first1", "first2", "bits"],
            )

    return describe


def _sets(size: int):
    """The tokens of each text, as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [found.tobytes() for found in _token_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], names=["doc", "tokens"])

    return collect


def _link_group(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links that connect a group's documents as all similar pairs would.

    Rows are (side, doc, n, bits, tokens, first2).  Where tokens are null, sketches and the first tokens of the
    second order decide.  If there are two sides, only pairs across them count.
    """
    rows = sorted(rows, key=lambda r: (r[2], r[1]))
    side, ids, n = (np.array([r[k] for r in rows], dtype=np.int64) for k in range(3))
    across = side.min() != side.max()
    odd = _aligned([r[3] for r in rows])
    sets = [r[4] and np.frombuffer(r[4], dtype=np.uint64) for r in rows]
    second = [r[5] and frozenset(r[5]) for r in rows]
    last = np.searchsorted(n, n * 100 // percent, side="right")
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        near = slice(i + 1, int(last[i]))
        new = np.flatnonzero(group[near] != group[i]) + i + 1
        if across:
            new = new[side[new] != side[i]]
        if not len(new):
            continue
        apart = np.bitwise_count(odd[new] ^ odd[i]).sum(axis=1, dtype=np.int64)
        for j in new[apart <= (n[i] + n[new]) * (100 - percent) // (100 + percent)]:
            if group[j] == group[i]:
                continue
            if sets[i] is None:
                if second[i].isdisjoint(second[j]):
                    continue
            else:
                union = len(distinct(np.concatenate((sets[i], sets[j]))))
                if 100 * (n[i] + n[j] - union) < percent * union:
                    continue
            links.append((int(ids[i]), int(ids[j])))
            group[group == group[j]] = group[i]
    return links


def _link(percent: int):
    """Compares the documents of each group; a group's rows lie together and have its key in front."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def out() -> pa.RecordBatch:
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != key:
                    if len(rows) > 1:
                        found.extend(_link_group(rows, percent))
                    key, rows = row[:3], []
                rows.append(row[3:])
            if found:
                yield out()
        if len(rows) > 1:
            found.extend(_link_group(rows, percent))
        yield out()

    return link


def _meetings(heads: DataFrame, first: str, name: str, percent: int) -> DataFrame:
    """(doc, name): for each shared first token, the smallest document that has it; each pair once.

    Only documents of like size can be similar, so a token counts apart in every doubling of size; one near
    the upper end of its range also joins the next.
    """
    ranges = F.array_distinct(F.array(F.floor(F.log2("n")), F.floor(F.log2(F.floor(F.col("n") * 100 / percent)))))
    tokens = heads.select("doc", F.explode(ranges).alias("range"), first).select("doc", "range", F.explode(first).alias("token"))
    tokens = tokens.select("doc", (F.col("token").cast("long") * 64 + F.col("range")).alias("token"))
    shared = tokens.groupBy("token").agg(F.min("doc").alias(name), F.count("*").alias("docs")).filter("docs > 1")
    return tokens.join(shared, "token").select("doc", name).distinct()


def _in_blocks(members: DataFrame, keys: list[str], bytes_each: str) -> DataFrame:
    """Adds `low`, `high` and `own` to (keys, doc): every pair of blocks of a group that a document is compared in."""
    groups = members.groupBy(*keys).agg(F.count("*").alias("docs"), F.sum(bytes_each).alias("bytes")).filter("docs > 1")
    groups = groups.select(*keys, F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = members.join(groups, keys).withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    placed = placed.select(*members.columns, "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return placed.select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")


def _compared(placed: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) within the groups of placed documents."""
    keys = [*keys, "low", "high"]
    grouped = placed.select(*keys, "own", "doc", "n", "bits", "tokens", "first2").repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(_link(percent), "a long, b long")


def similar_components(
    docs: DataFrame, size: int = RUN_WORDS, percent: int = MIN_PERCENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, class_id, component_id) of every document.

    A document's set holds its distinct runs of `size` lower-case words; a shorter text is one run, and a
    text without words (or null) is empty and linked with nothing.  Documents link when intersection is at
    least `percent` per cent of union.  `component_id` is the smallest id reachable over links, `class_id`
    the smallest with an equal set.  Rows with a null id are left out; repeated ids give repeated rows.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "jaccard")
    docs = docs.select(docs[doc_id].cast("long").alias("doc"), docs[text].alias("text")).filter("doc is not null")
    classes = spark.sparkContext.broadcast(word_classes(docs))
    fields = "doc long, n long, h1 long, h2 long, first1 array<int>, first2 array<int>, bits binary"
    described = space.keep(docs.mapInArrow(_describe(size, percent, classes), fields), "described")
    members = described.select("doc", "n", "h1", "h2")
    heads = members.filter("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc").alias("class_id"))
    equal = space.keep(heads, "equal")
    heads = described.join(equal.select(F.col("class_id").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])

    # Who meets whom under the first order; the second is tried on each pair of those.
    met = space.keep(_meetings(heads, "first1", "head", percent), "met")
    sketches = heads.select("doc", "n", "bits", F.length("bits").alias("size"), "first2")
    placed = _in_blocks(met.join(sketches, "doc").withColumn("tokens", F.lit(None).cast("binary")), ["head"], "size")
    close = space.keep(_compared(placed, ["head"], percent), "close")

    # Documents whose sketches connect them are compared by their whole sets.
    near = connected_components(close, space)
    near = space.keep(near.union(near.select("component", "component").distinct()).toDF("doc", "head"), "near")
    texts = docs.join(near, "doc", "left_semi").dropDuplicates(["doc"])
    sets = texts.mapInArrow(_sets(size), "doc long, tokens binary")
    near = near.join(sketches.drop("first2"), "doc").withColumns({"first2": F.lit(None).cast("array<int>"), "size": F.col("n") * 8})
    placed = _in_blocks(near, ["head"], "size").join(sets, "doc")
    links = space.keep(_compared(placed, ["head"], percent), "links")
    reached = connected_components(links, space)

    heads = equal.join(reached, equal.class_id == reached.node, "left").select(
        "n", "h1", "h2", "class_id", F.coalesce("component", "class_id").alias("component_id")
    )
    result = members.join(heads, ["n", "h1", "h2"], "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("class_id", "doc").alias("class_id"),
        F.coalesce("component_id", "doc").alias("component_id"),
    )
    return result


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays.

    Documents with a null id cannot be told apart and stay; so do texts without words.
    """
    found = similar_components(docs, doc_id=doc_id, text=text)
    gone = found.filter("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs[doc_id] == gone.gone_id, "left_anti")


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose three-word runs agree to 90 per cent."""
    return similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
