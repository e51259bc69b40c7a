"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.  Each word of a text, taken as
a window of its own, is compressed with both.  A window that is shorter with the toxic dictionary speaks for
toxicity; how many windows pass each of several thresholds is calibrated to a probability on labelled texts.

Most words are common to both kinds of text and would only add noise, so the dictionaries share one body and
differ in their ends: the windows that are typical of toxic texts against as much ordinary text.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: Labelled texts, chosen by a hash of their ids, that dictionaries and thresholds are fitted on.
FITTED = 20_000
#: Windows that the shared body and the ordinary end are trained on.
BODY_WINDOWS = 400_000
#: Bytes of the shared body, and of each end at most.
BODY, END = 1 << 15, 1 << 13
#: Standard errors by which a window must be more frequent in toxic texts to be typical of them.
TYPICAL = 5
#: Bytes, and shares of a window's compressed length, that the toxic dictionary must save for it to count.
BYTES, SHARES = (2, 4, 6, 8), (0.5, 0.9)
LEVEL = 16
#: Stands before every window and before the windows at the ends of both dictionaries.  zstandard leaves very
#: short inputs as they are, and so a window that is in a dictionary takes one match with what precedes it.
_LEAD = bytes(range(14, 24))
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def windows(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without digits and marks."""
    return (text or "").lower().encode().translate(_LETTERS).split()


def _framed(window: bytes) -> bytes:
    return b"%b %b " % (_LEAD, window)


class Model(NamedTuple):
    """Both dictionaries, and the weights of the standardised measures."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


class Compressor:
    """Compressed lengths of windows with one dictionary."""

    def __init__(self, content: bytes):
        import zstandard

        self.library = zstandard
        held = zstandard.ZstdCompressionDict(content + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.tool = zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)

    def lengths(self, found: list[bytes]) -> np.ndarray:
        if not found:
            return np.zeros(0, dtype=np.int64)
        texts = list(map(_framed, found))
        sizes = np.fromiter(map(len, texts), np.uint64, len(texts))
        places = np.stack((np.cumsum(sizes) - sizes, sizes), axis=1).tobytes()
        out = self.tool.multi_compress_to_buffer(self.library.BufferWithSegments(b"".join(texts), places), threads=1)
        return np.fromiter((len(out[k]) for k in range(len(out))), np.int64, len(texts))


def _measures(texts: list[str | None], ordinary: Compressor, toxic: Compressor) -> np.ndarray:
    """A row for each text: windows over each threshold, all windows, mean and most of the bytes saved."""
    found = list(map(windows, texts))
    places = {window: k for k, window in enumerate(set().union(*found), 1)}
    with_ordinary, with_toxic = (tool.lengths([b"", *places]) for tool in (ordinary, toxic))
    saved = with_ordinary - with_toxic
    shares = saved / np.maximum(with_ordinary - min(with_ordinary[0], with_toxic[0]), 1)  # no window takes less than none
    passed = np.column_stack([*(saved >= least for least in BYTES), *(shares >= least for least in SHARES)])
    out = np.zeros((len(texts), passed.shape[1] + 3))
    for row, words in zip(out, found):
        if words:
            at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            row[:-3] = np.log1p(np.count_nonzero(passed[at], axis=0))
            row[-3:] = np.log1p(len(words)), saved[at].mean(), saved[at].max()
    return out


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, toxic, n): texts of each kind that hold a window; the empty window counts all texts."""
    for batch in batches:
        counts: Counter = Counter()
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
            counts.update((window, toxic) for window in {b"", *windows(text.as_py())})
        if counts:
            names, kinds = zip(*counts)
            columns = [pa.array(names, pa.binary()), pa.array(kinds, pa.int32()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["window", "toxic", "n"])


def _dictionaries(labelled: DataFrame, space: Workspace) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary."""
    import zstandard

    counted = labelled.mapInArrow(_count_windows, "window binary, toxic int, n long").groupBy("window")
    of = {kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)) for kind in (0, 1)}
    counted = space.keep(counted.agg(of[0].alias("ordinary"), of[1].alias("toxic")), "windows")
    n0, n1 = counted.filter("window = x''").select("ordinary", "toxic").first()
    share = (F.col("ordinary") + F.col("toxic")) / (n0 + n1)
    error = F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    typical = counted.filter("window != x''").withColumn("z", (F.col("toxic") / n1 - F.col("ordinary") / n0) / error)
    typical = typical.filter(f"z >= {TYPICAL} and toxic > 2").orderBy(F.desc("z"), "window").limit(END // 4)
    # The most typical come last, where zstandard reaches them most cheaply.
    end = b"".join(_framed(bytes(row.window)) for row in reversed(typical.collect()))[-END:]
    common = counted.filter("window != x'' and ordinary > 0").orderBy(F.xxhash64("window"), "window").limit(BODY_WINDOWS // 2)
    common = common.select("window", "ordinary").collect()
    space.drop("windows")
    samples = [b" %b " % row.window for row in common for _ in range(min(row.ordinary, 20))][:BODY_WINDOWS]
    try:
        body = zstandard.train_dictionary(BODY, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        body = b"".join(samples)[:BODY]
    return body + b"".join(_framed(bytes(row.window)) for row in common[: END // len(_LEAD)])[: len(end)], body + end


def _fit(x: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the constant first) of a logistic regression with a mild penalty."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack((np.ones(len(x)), (x - centre) / scale))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(weights)), x.T @ (toxic - p) - weights)
    return centre, scale, weights


def train_toxicity(docs: DataFrame, labels: DataFrame, space: Workspace, doc_id: str = "doc_id", text: str = "text") -> Model | None:
    """A model from documents and their labels (doc_id, toxic 0 or 1), or None unless there are texts of both kinds.

    At most FITTED labelled texts are used, whole.  Null labels do not count; of repeated ones the highest does.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("of"), "of").limit(FITTED)
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).join(F.broadcast(known), F.col("id") == F.col("of"))
    labelled = space.keep(texts.select("toxic", "text"), "labelled")
    if labelled.select("toxic").distinct().count() < 2:
        space.drop("labelled")
        return None
    ordinary, toxic = _dictionaries(labelled, space)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Compressor(ordinary), Compressor(toxic)
        for batch in batches:
            values = pa.array(list(_measures(batch.column("text").to_pylist(), *tools)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), values], ["toxic", "measures"])

    rows = labelled.mapInArrow(measure, "toxic int, measures array<double>").collect()
    space.drop("labelled")
    return Model(ordinary, toxic, *_fit(np.array([r.measures for r in rows]), np.array([r.toxic for r in rows])))


def score_toxicity(docs: DataFrame, model: Model | None, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """(row, score): each document's columns and the probability that its text is toxic.

    Only the text counts.  A null text is an empty one, which scores like any text without words.  Without a
    model every text scores 0.
    """
    own = F.struct(*[docs[c] for c in carry or docs.columns if c != text])
    rows = docs.select(own.alias("row"), docs[text].alias("text"))
    if model is None:
        return rows.select("row", F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, toxic, centre, scale, weights = sent.value
        tools = Compressor(ordinary), Compressor(toxic)
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                x = (_measures(batch.column(1).to_pylist(), *tools) - centre) / scale
                scores = 1 / (1 + np.exp(-(x @ weights[1:] + weights[0])))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by their ids, is kept out of the training."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, labels.filter(~held_out), Workspace(spark, "toxicity"))
    scored = score_toxicity(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
