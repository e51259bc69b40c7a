"""Removal of passages that repeat across documents or within one.

Texts are cut into sentences.  The shortest runs of consecutive sentences with enough words that begin and
that end at every sentence are hashed, and the hashes of all documents are joined.  A sentence goes if it
lies in a run that occurred before, in a document with a smaller id or earlier in the same one.  Every
sentence of a repeated passage lies in a run within it: one that begins there or, near the passage's end,
the one that ends with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.words import IS_SPACE, Chunk, chunks, mix, powers, words
from hitflow.llm.workspace import Workspace

#: A run has two sentences or more with this many words in all ...
RUN_WORDS = 20
#: ... or a single sentence of at least this many.
LONG_SENTENCE = 40

_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", dtype=np.uint8))


def _sentences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and first word of every sentence, the sentence range of each row, and all word hashes.

    A sentence ends at a word that ends in . ! or ?, and at each line end.
    """
    found = words(chunk)
    data, start = chunk.data, found.start
    if not len(start):
        return start, start, np.zeros(len(chunk.offsets), dtype=np.int64), found.hashes
    # The byte before the white space in front of each word, and whether that space holds a line end.
    ink = np.flatnonzero(~IS_SPACE[data])
    before = ink[np.maximum(np.searchsorted(ink, start) - 1, 0)]
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    begins = _STOP[data[before]] | (lines[start] > lines[before])
    begins[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    first = np.flatnonzero(begins)
    return start[first], first, np.searchsorted(first, found.bounds), found.hashes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(h1, h2, doc, first, last): every run of sentences."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column(1)):
            _, first, bounds, hashes = _sentences(chunk)
            if not len(first):
                continue
            ends = np.append(first[1:], len(hashes))  # word behind each sentence
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            at = np.arange(len(first))
            last = np.maximum(np.searchsorted(ends, first + RUN_WORDS), at + 1)
            last = np.minimum(last, np.searchsorted(ends, first + LONG_SENTENCE))
            # Runs that end at each sentence, but for those that are also the shortest from their first on.
            back = np.minimum(np.searchsorted(first, ends - RUN_WORDS, side="right") - 1, at - 1)
            ending = (back >= bounds[row]) & (last[back] != at)
            whole = last < bounds[row + 1]
            at, last, row = (np.concatenate(x) for x in ((at[whole], back[ending]), (last[whole], at[ending]), (row[whole], row[ending])))
            # A run's hash: its words' hashes weighted by powers, counted from its first word.
            weights = powers(len(hashes) + 1)
            a, b = first[at], ends[last]
            sums = []
            for seed in (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)):
                total = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ seed) * weights[:-1], dtype=np.uint64)))
                # All runs are brought to the same power, that of the chunk's last word.
                sums.append(mix((total[b] - total[a]) * _lifted(weights, a)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, sums), pa.array(ids[chunk.first + row], pa.int64()), *(pa.array((x - bounds[row]).astype(np.int32)) for x in (at, last))],
                names=["h1", "h2", "doc", "first", "last"],
            )


#: Inverse of the hash base modulo 2**64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_inverses = np.multiply.accumulate(np.full(1 << 12, _INVERSE, dtype=np.uint64))


def _lifted(weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Factors that take the weight of the words at the given places to that of the first."""
    global _inverses
    if len(weights) > len(_inverses):
        _inverses = np.multiply.accumulate(np.full(1 << int(len(weights)).bit_length(), _INVERSE, dtype=np.uint64))
    return _inverses[at]


def repeated_runs(docs: DataFrame, space: Workspace) -> DataFrame:
    """(doc, first, last) of every run but the first of its kind; `docs` has columns doc and text.

    Runs are counted before they are joined, so a passage in a third of all documents is one row on one
    side of the join, and its many rows on the other can be split.
    """
    runs = docs.mapInArrow(_runs, "h1 long, h2 long, doc long, first int, last int")
    kinds = runs.groupBy("h1", "h2").agg(F.min(F.struct("doc", "first")).alias("origin"), F.count("*").alias("times"))
    kinds = space.keep(kinds.filter("times > 1").select("h1", "h2", "origin"), "repeated")
    return runs.join(kinds, ["h1", "h2"]).filter(F.struct("doc", "first") != F.col("origin")).select("doc", "first", "last")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the named sentences out of each text; columns: row, text, gone (list of first * 2**32 + last)."""
    for batch in batches:
        gone = batch.column(2).to_pylist()
        texts, counts, removed = [], [], []
        for chunk in chunks(batch.column(1)):
            start, _, bounds, _ = _sentences(chunk)
            for row in range(len(bounds) - 1):
                a, b = chunk.offsets[row], chunk.offsets[row + 1]
                own = start[bounds[row] : bounds[row + 1]]
                counts.append(len(own))
                ranges = gone[chunk.first + row]
                if not ranges:
                    texts.append(chunk.data[a:b].tobytes())
                    removed.append(0)
                    continue
                keep = np.ones(len(own), dtype=bool)
                for code in ranges:
                    keep[code >> 32 : (code & 0xFFFFFFFF) + 1] = False
                removed.append(int((~keep).sum()))
                edges = np.concatenate(([a], own[1:], [b]))
                texts.append(b"".join(chunk.data[edges[k] : edges[k + 1]].tobytes() for k in np.flatnonzero(keep)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["row", "text", "n_sentences", "n_removed"],
        )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, text, n_sentences, n_removed): each document's columns, its text without repeated passages, and counts.

    Every row stays, with an empty text where nothing is left; a null text becomes empty.  Rows with a null
    id are neither compared nor changed.  Rows that share an id count as one document: what goes from one
    goes from all.
    """
    space = Workspace(docs.sparkSession, "repeats")
    pairs = docs.select(docs[doc_id].cast("long").alias("doc"), docs[text].alias("text"))
    runs = repeated_runs(pairs.filter("doc is not null"), space)
    # Runs overlap: only the places are kept, once each.
    gone = runs.groupBy("doc").agg(F.collect_set(F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")).alias("gone"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"), docs[text].alias("text"), docs[doc_id].cast("long").alias("doc"))
    rows = rows.join(gone, "doc", "left").select("row", "text", "gone")
    return rows.mapInArrow(_cut, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_sentences long, n_removed long")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with the same columns, their texts without repeated passages and `n_chars` to match."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return remove_repeats(docs).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the `documents` table without repeated passages."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "text", "n_sentences", "n_removed")
