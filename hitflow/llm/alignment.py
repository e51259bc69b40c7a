"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences give rising lists of byte offsets at which tokens end.  Where tokens match one to one,
the lists agree at a fixed shift of their indexes; such stretches are compared in slices that double in
length for as long as they are equal.  Where they stop, the next common offset closes an irregular group and
gives the next shift.

Tokens that end together are linked.  How often two token ids are linked in the whole corpus shows which
tokens of one vocabulary stand for those of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: Bytes of text aligned at once, whose links are counted together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21
#: How byte-level tokenizers of the json format split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteVocabulary:
    """A byte-level tokenizer file of the tokenizers library; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        parsed = json.loads(definition)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"]["".join(m)] for m in merges]
        if splitter != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or parsed["normalizer"] or order != sorted(order):
            raise ValueError("only byte-level vocabularies are supported, with ids in the order of merging")
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)).difference(plain)))}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.library = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(" " + text) for text in texts]


class PieceVocabulary:
    """A sentencepiece model that puts a space before a text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.library.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def common_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (i, j, n) with a[i + k] == b[j + k] for k < n, which hold every common value of two rising arrays.

    Both have the same type and the same last value.
    """
    runs, i, j, size, width = [], 0, 0, len(a), a.itemsize
    (raw_a, raw_b), (a, b) = (a.tobytes(), b.tobytes()), (a.tolist(), b.tolist())
    while i < size:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        first, shift, at, step = i, j - i, (i + 1) * width, 8 * width
        lag = shift * width
        while (part := raw_a[at : at + step]) and part == raw_b[at + lag : at + lag + step]:
            at += step
            step *= 2
        while step > width:
            step //= 2
            if (part := raw_a[at : at + step]) and part == raw_b[at + lag : at + lag + step]:
                at += step
        i = min(at // width, size)
        runs.append((first, first + shift, i - first))
        j = i + shift
    return runs


class Sequences(NamedTuple):
    """Token ids of several texts in a row; text k has ids bounds[k] to bounds[k + 1]."""

    ids: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Aligns texts and names their groups."""

    def __init__(self, definition: str, model: bytes):
        self.kinds = ByteVocabulary(definition), PieceVocabulary(model)
        self.lengths = [np.array(list(map(len, kind.bytes)), dtype=np.int64) for kind in self.kinds]
        # Every id with each mark that can follow it, as `,` `|` and `;` in turn.
        most = max(len(kind.bytes) for kind in self.kinds)
        self.names = [f"{i}{mark}" for i in range(most) for mark in ",|;"]

    def encode(self, texts: list[str]) -> tuple[Sequences, Sequences]:
        """Both token sequences of every text, none where tokens do not give back the text behind a space."""
        found = [kind.encode(texts) for kind in self.kinds]
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(kind.bytes.__getitem__, ids[k])) != whole for kind, ids in zip(self.kinds, found)):
                found[0][k] = found[1][k] = []
        bounds = [np.concatenate(([0], np.cumsum(list(map(len, ids)), dtype=np.int64))) for ids in found]
        return tuple(Sequences(np.fromiter(chain.from_iterable(ids), np.int64, int(ends[-1])), ends) for ids, ends in zip(found, bounds))

    def links(self, a: Sequences, b: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens that end together; each pair closes a group."""
        ends = [np.cumsum(lengths[x.ids]) for lengths, x in zip(self.lengths, (a, b))]
        runs = np.array(common_ends(*ends), dtype=np.int64).reshape(-1, 3)
        i, j, n = runs.T
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(i, n) + within, np.repeat(j, n) + within

    def group_names(self, a: Sequences, b: Sequences, i: np.ndarray, j: np.ndarray) -> list[str]:
        """The groups of every text as `a1,a2|b1;a3|b2,b3`."""
        marks = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
        marks[0][i], marks[1][j] = 1, 2
        groups = [np.cumsum(mark > 0) - (mark > 0) for mark in marks]
        # A group's tokens of b follow all its tokens of a.
        order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        order[np.arange(len(a.ids)) + np.concatenate(([0], j + 1))[groups[0]]] = 3 * a.ids + marks[0]
        order[np.arange(len(b.ids)) + (i + 1)[groups[1]]] = 3 * b.ids + marks[1]
        bounds, named = (a.bounds + b.bounds).tolist(), list(map(self.names.__getitem__, order.tolist()))
        return ["".join(named[x:y])[:-1] for x, y in zip(bounds, bounds[1:])]


_aligners: dict[str, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner for two vocabularies; it lasts from task to task."""
    key = hashlib.sha256(definition.encode() + model).hexdigest()
    if key not in _aligners:
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of every block."""
    first, held, size = 0, [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > BLOCK_BYTES:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def align_texts(docs: DataFrame, tokenizer_file: str, model_file: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Blocks of aligned texts: (block, docs, links, pairs, counts).

    `docs` has for each text its columns as `row`, the number of tokens, groups and links, and a digest of the
    groups.  `pairs` are the distinct pairs of linked ids in the block, as one number each, `counts` how often
    each is linked, and `links` the place in `pairs` of every link, text after text, as 32-bit numbers.  A text
    that is null, empty or not given back by its tokens has none.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    own = F.struct(*[docs[c] for c in carry or docs.columns if c != text])
    rows = docs.select(own.alias("row"), docs[text].alias("text"))
    counted = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tool, block = aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                a, b = tool.encode(texts)
                i, j = tool.links(a, b)
                digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in tool.group_names(a, b, i, j)]
                pairs, links, counts = np.unique(a.ids[i] << 32 | b.ids[j], return_inverse=True, return_counts=True)
                n_links = np.diff(np.searchsorted(i, a.bounds))
                numbers = [pa.array(x) for x in (np.diff(a.bounds), np.diff(b.bounds), n_links, n_links)]
                found = pa.StructArray.from_arrays([batch.column(0).slice(first, len(texts)), *numbers, pa.array(digests, pa.string())], ["row", *counted, "groups_sha256"])
                values = {
                    "block": pa.array([block], pa.int64()),
                    "docs": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), found),
                    "links": pa.array([links.astype("<u4").tobytes()], pa.binary()),
                    "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(values)
                block += 1
            pa.default_memory_pool().release_unused()

    kinds = f"row: {rows.schema['row'].dataType.simpleString()}, {', '.join(f'{c}: bigint' for c in counted)}, groups_sha256: string"
    return rows.mapInArrow(align, f"block long, docs array<struct<{kinds}>>, links binary, pairs array<long>, counts array<long>")


def _weigh(block: pa.Table, known: pa.Table) -> pa.Table:
    """Sums each text's link counts, and counts its links that are the most frequent for their second id."""
    docs, links = block.column("docs")[0].values, np.frombuffer(block.column("links")[0].as_py(), dtype="<u4")
    bounds = np.concatenate(([0], np.cumsum(docs.field("n_links").to_numpy())))
    at, sums = known.column("at").to_numpy(), []
    for weight in ("best", "total"):
        by_place = np.zeros(len(at), dtype=np.int64)
        by_place[at] = known.column(weight).to_numpy()
        sums.append(pa.array(np.diff(np.concatenate(([0], np.cumsum(by_place[links])))[bounds])))
    fields = [docs.field(c) for c in ("row", "n_a", "n_b", "n_groups", "n_links")]
    names = ["row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.Table.from_arrays([*fields, *sums, docs.field("groups_sha256")], names=names)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(pair, total, best) of each pair of ids linked in the corpus: its links, and whether no other pair with the same second id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    totals = pairs.agg(F.sum("p.counts").alias("total"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row for each id of the second vocabulary at most.
    highest = totals.groupBy(second.alias("b")).agg(F.max("total").alias("top"))
    return totals.join(F.broadcast(highest), second == F.col("b")).select("pair", "total", (F.col("total") == F.col("top")).cast("int").alias("best"))


def weigh_links(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every text in the blocks.

    `count_sum` adds up the corpus-wide counts of the text's links; `n_best` counts the links that are the most
    frequent ones for their second id.
    """
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    known = asked.join(counts, "pair").select(F.col("block").alias("of"), "at", "total", "best")
    row = blocks.schema["docs"].dataType.elementType["row"].dataType.simpleString()
    kinds = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    # Sorted by block, the counts spill instead of piling up, and a task holds those of one block at a time.
    texts = blocks.select("block", "docs", "links").groupBy("block")
    return texts.cogroup(known.groupBy("of")).applyInArrow(_weigh, f"row {row}, {kinds}")


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    space, folder = Workspace(spark, "alignment"), os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    blocks = space.keep(align_texts(docs, *files, ["doc_id"]), "blocks", large_rows=True)
    counts = space.keep(link_counts(blocks), "counts")
    return weigh_links(blocks, counts).select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
