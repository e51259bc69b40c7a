"""Hidden Markov language model of word sequences.

Latent states are trained by Baum-Welch: every task runs the scaled forward and backward recursions over its
part of the training texts, and the expected counts of all tasks are summed.  A state emits frequent words
one by one; other words by their ending, within which a word has its share of all training words of that
ending.  The forward recursion over a whole text then gives its exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.words import chunks, distinct, words
from hitflow.llm.workspace import Workspace

#: Latent states, words that are emitted one by one, classes of endings, and rounds of training.
STATES, FREQUENT, ENDINGS, ROUNDS = 8, 16384, 1024, 5
#: Words whose counts every task holds; those of others come by a join.
COUNTED = 262144
#: Training texts are cut into stretches of so many tokens.
STRETCH = 64


@dataclass
class Vocabulary:
    """Frequent words, by sorted hash: count in training and place among the symbols (-1: by ending)."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


#: The symbol of a text's end follows those of words and endings.
END = FREQUENT + ENDINGS


def _endings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Class of each word by its last two bytes, A-Z as a-z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    last = start + length - 1
    return (low[last] * 31 + np.where(length > 1, low[last - 1], 0) * 7 + np.minimum(length, 8)) % ENDINGS


def _lengths(found, chunk) -> np.ndarray:
    """Bytes of each word."""
    from hitflow.llm.words import IS_SPACE

    ink = np.concatenate(([0], np.cumsum(~IS_SPACE[chunk.data])))
    return np.diff(ink[np.append(found.start, len(chunk.data))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, ending, n) of each chunk of texts, and the ends of texts as word 0 of ending -1."""
    for batch in batches:
        for chunk in chunks(batch.column(0), 1 << 22):
            found = words(chunk)
            hashes, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
            endings = _endings(chunk.data, found.start[first], _lengths(found, chunk)[first]) if len(first) else first
            columns = (np.append(hashes.view(np.int64), 0), np.append(endings, -1), np.append(counts, len(chunk.offsets) - 1))
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["word", "ending", "n"])


def _symbols(chunk, vocabulary: Vocabulary):
    """Every row's symbols with its end, their bounds, and words, endings and rows of those not in the vocabulary."""
    found = words(chunk)
    at = vocabulary.find(found.hashes)
    endings = _endings(chunk.data, found.start, _lengths(found, chunk)) if len(at) else at
    symbols = np.where(at >= 0, vocabulary.symbols[at] if len(vocabulary.symbols) else -1, -1)
    symbols = np.where(symbols >= 0, symbols, FREQUENT + endings)
    rows = len(chunk.offsets) - 1
    place = np.arange(len(at)) + np.repeat(np.arange(rows), np.diff(found.bounds))
    out = np.full(len(at) + rows, END, dtype=np.uint16)
    out[place] = symbols
    return out, found.bounds + np.arange(rows + 1), found, at, endings


def _encode(vocabulary):
    """Training texts as stretches of symbols."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                symbols, *_ = _symbols(chunk, vocabulary.value)
                yield pa.RecordBatch.from_arrays([pa.array([symbols.tobytes()], pa.binary())], names=["symbols"])

    return encode


@dataclass
class Model:
    """First state, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbol x state


def _expect(model):
    """Expected counts of states, moves and emitted symbols in stretches of text."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        states = len(m.start)
        start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((END + 1, states))
        for batch in batches:
            for value in batch.column(0):
                symbols = np.frombuffer(value.as_buffer(), dtype=np.uint16)
                whole = len(symbols) // STRETCH * STRETCH
                for part in (symbols[:whole].reshape(-1, STRETCH), symbols[None, whole:]):
                    if part.size:
                        _expect_part(m, part, start, moves, emits)
        seen = np.flatnonzero(emits.sum(axis=1))
        keys = np.concatenate((seen, -1 - np.arange(states), [-1 - states]))
        rows = np.concatenate((emits[seen], moves, start[None]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, np.ascontiguousarray(rows.T))], names=["key", *(f"s{k}" for k in range(states))])

    return expect


def _expect_part(m: Model, symbols: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
    """Adds the counts of equally long sequences, one a row."""
    length = symbols.shape[1]
    given = m.emits[symbols.T]  # time x sequence x state
    forward, scale = np.empty_like(given), np.empty(given.shape[:2])
    state = m.start * given[0]
    for t in range(length):
        if t:
            state = (forward[t - 1] @ m.moves) * given[t]
        scale[t] = state.sum(axis=1)
        forward[t] = state / scale[t][:, None]
    after = np.ones_like(state)
    for t in range(length - 1, -1, -1):
        forward_t = forward[t]
        ahead = given[t] * after / scale[t][:, None]
        forward[t] = forward_t * after  # now the probability of each state at t
        if t:
            moves += m.moves * (forward[t - 1].T @ ahead)
            after = ahead @ m.moves.T
    start += forward[0].sum(axis=0)
    flat = symbols.T.ravel()
    for k in range(len(start)):
        emits[:, k] += np.bincount(flat, forward[:, :, k].ravel(), minlength=END + 1)


def train(encoded: DataFrame, frequency: np.ndarray) -> Model:
    """Baum-Welch over stretches of symbols; `frequency` is the training count of each symbol."""
    spark = encoded.sparkSession
    share = (frequency + 0.5) / (frequency + 0.5).sum()
    noise = np.random.default_rng(11).gamma(2.0, size=(END + 1, STATES))
    emits = share[:, None] * noise
    model = Model(np.full(STATES, 1 / STATES), 0.9 * np.eye(STATES) + 0.1 / STATES, emits / emits.sum(axis=0))
    fields = ", ".join(f"s{k} double" for k in range(STATES))
    for _ in range(ROUNDS):
        sums = encoded.mapInArrow(_expect(spark.sparkContext.broadcast(model)), f"key long, {fields}")
        table = sums.groupBy("key").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).toArrow()  # a row for each symbol and state
        keys = table.column("key").to_numpy()
        rows = np.stack([table.column(f"s{k}").to_numpy() for k in range(STATES)], axis=1) if len(keys) else np.zeros((0, STATES))
        counts = np.zeros((END + 1, STATES))
        counts[keys[keys >= 0]] = rows[keys >= 0]
        moves, start = np.full((STATES, STATES), 0.1), np.full(STATES, 0.1)
        for key, row in zip(keys, rows):
            if -STATES <= key < 0:
                moves[-1 - key] += row
            elif key < -STATES:
                start += row
        counts += share[:, None] * 20  # what a state has not seen keeps a little of its overall share
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), counts / counts.sum(axis=0))
    return model


def log_likelihoods(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence, all at once; the longest come first, so those still running stay together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros(len(order))
    state = None
    for t, count in enumerate(running):
        ahead = model.start if state is None else state[:count] @ model.moves
        state = ahead * model.emits[symbols[begin[:count] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:count] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def _score(vocabulary, model, within):
    """Scores each text apart from words whose counts are not held here; these are listed by hash."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        log_counts = np.log10(v.counts + 1.0)
        for batch in batches:
            parts, rare_words, rare_counts = [], [], []
            for chunk in chunks(batch.column(1), 1 << 22):
                symbols, bounds, found, at, endings = _symbols(chunk, v)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(found.bounds))
                known = at >= 0
                logs = np.where(known, log_counts[at] if len(log_counts) else 0.0, 0.0)
                # A word emitted by its ending has (count + 1) of the ending's (words + kinds + 1).
                by_ending = symbols[np.arange(len(at)) + row] != END
                by_ending &= symbols[np.arange(len(at)) + row] >= FREQUENT
                inner = np.where(by_ending, np.where(known, logs, 0.0) - within.value[endings], 0.0) if len(at) else logs
                sums = [np.bincount(row, x, minlength=len(bounds) - 1) for x in (logs, inner, known)]
                parts.append([np.diff(bounds), *sums, log_likelihoods(model.value, symbols, bounds)])
                unknown = np.flatnonzero(~known)
                edges = np.searchsorted(row[unknown], np.arange(len(bounds)))
                for a, b in zip(edges, edges[1:]):
                    kinds, times = np.unique(found.hashes[unknown[a:b]].view(np.int64), return_counts=True)
                    rare_words.append(kinds)
                    rare_counts.append(times)
            n, logs, inner, known, likelihood = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0),) * 5
            columns = (pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(likelihood + inner))
            lists = (pa.array(rare_words, pa.list_(pa.int64())), pa.array(rare_counts, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *lists], names=["doc_id", "n_tokens", "n_held", "logs", "part_score", "rare", "times"])

    return score


def score_texts(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Trains on the documents where the condition `held_out` is false, and scores all.

    Returns doc_id, held_out, n_tokens (with the end), n_known (seen in training), train_tokens, base_score
    (word frequencies with one added) and score (the model's log10 probability of the text).  A null text is
    empty: it has only its end.  Rows that share an id are each scored; their rare words are shared out
    evenly.  Rows with a null id are left out.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "hmm")
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), held_out.alias("held_out")).filter("doc_id is not null")
    seen = docs.filter(~F.col("held_out")).select("text")
    counts = seen.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))
    counts = space.keep(counts, "counts")
    total, kinds = (int(x or 0) for x in counts.filter("n > 0").agg(F.sum("n"), F.count("*")).first())
    ends = int(counts.filter("ending = -1").agg(F.sum("n")).first()[0] or 0)
    counts = counts.filter("ending >= 0")

    top = counts.orderBy(F.desc("n"), "word").limit(COUNTED).select("word", "ending", "n").toArrow()
    hashes, endings, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
    order = np.argsort(hashes.view(np.uint64))
    symbols = np.where(np.arange(len(n)) < FREQUENT, np.arange(len(n)), -1)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(hashes.view(np.uint64)[order], n[order], symbols[order]))
    frequency = np.zeros(END + 1)
    frequency[: min(len(n), FREQUENT)] = n[:FREQUENT]
    frequency[END] = ends
    own = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()  # a row for each ending
    held, sizes = np.zeros(ENDINGS), np.zeros(ENDINGS)
    held[own.column("ending").to_numpy()] = own.column("n").to_numpy()
    sizes[own.column("ending").to_numpy()] = own.column("kinds").to_numpy()
    held -= np.bincount(endings[:FREQUENT], n[:FREQUENT], minlength=ENDINGS)
    sizes -= np.bincount(endings[:FREQUENT], minlength=ENDINGS)
    frequency[FREQUENT:END] = held
    within = spark.sparkContext.broadcast(np.log10(held + sizes + 1))

    encoded = space.keep(seen.mapInArrow(_encode(vocabulary), "symbols binary"), "encoded")
    model = spark.sparkContext.broadcast(train(encoded, frequency))
    fields = "doc_id long, n_tokens long, n_held long, logs double, part_score double, rare array<long>, times array<long>"
    scored = space.keep(docs.select("doc_id", "text").mapInArrow(_score(vocabulary, model, within), fields), "scored")
    space.drop("encoded")

    rare = scored.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("doc_id", "r.rare", "r.times")
    rare = rare.join(counts.select(F.col("word").alias("rare"), "n"), "rare")
    rare = rare.groupBy("doc_id").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    more, logs = F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    result = scored.drop("rare", "times").join(rare, "doc_id", "left").join(docs.select("doc_id", "held_out").distinct(), "doc_id")
    end_log, all_log = (float(np.log10(x)) for x in (ends + 1, total + kinds + 1))
    return result.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_held") + more + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + logs + end_log - F.col("n_tokens") * all_log).alias("base_score"),
        (F.col("part_score") + logs).alias("score"),
    )


def run_text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document of the `documents` table; a seventh of them, by id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
