"""Quality rules whose strictness follows each host's record.

Every text is measured once.  Texts that fail a base rule are rejected.  The
other rules only raise suspicion: their failures are summed by host, each
host's failure rate is shrunk towards the corpus with a beta prior fitted to
all hosts, and how far it then lies above the corpus rate decides how many
suspicions a document may have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.words import BYTE_CODES, IS_SPACE, chunks, runs, segment_hashes, words
from hitflow.llm.workspace import Workspace

#: Base rules: fewer words than this, or more than this share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Suspicious: more symbols for each word, or a larger share of repeated lines, of capitals among letters, or of words without a letter or digit.
MAX_SYMBOLS, MAX_DUP_LINES, MAX_CAPITALS, MAX_BARE = 0.1, 0.5, 0.5, 0.3
#: A host whose rate lies above the corpus rate by more than this many standard deviations of the prior must have
#: documents without suspicions; one at or over this rate loses all its documents.
STRICT_DISTANCE, BLOCKED_RATE = 0.5, 0.95

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "capitals_permille", "n_bare_words"
)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = (np.arange(256) >= 128) | _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
_LETTER_OR_DIGIT = _LETTER | ((np.arange(256) >= 48) & (np.arange(256) <= 57))
_POINT = (np.arange(256) & 0xC0) != 0x80  # first byte of a code point


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of flagged bytes between each pair of offsets."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(total[offsets])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for chunk in chunks(batch.column(1)):
            data, offsets = chunk.data, chunk.offsets
            found = words(chunk, lower=False)
            ink = ~IS_SPACE[data]
            all_runs = runs(found.hashes, 3)
            # Lines: a new one starts with each text and after each \n; its hash leaves the \n out.
            newline = data == 10
            line_start = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(newline) + 1)))
            line_start = line_start[line_start < len(data)]
            line_hash = segment_hashes(np.where(newline, np.uint64(0), BYTE_CODES[data]), line_start)
            written = _sums(ink, np.append(line_start, len(data))) > 0
            line_bounds = np.searchsorted(line_start, offsets)
            # Words without a letter or digit: the bars of tables and other marks.
            word_ends = np.append(found.start, len(data))
            bare = (_sums(_LETTER_OR_DIGIT[data], word_ends) == 0) if len(found.start) else np.zeros(0, bool)
            rows = len(offsets) - 1
            repeated, lines, copies = (np.zeros(rows, dtype=np.int64) for _ in range(3))
            for row in range(rows):
                a, b = found.bounds[row], found.bounds[row + 1]
                if b - a > 3:
                    windows = np.sort(all_runs[a : b - 2])
                    twice = windows[1:][windows[1:] == windows[:-1]]
                    if len(twice):
                        hit = np.flatnonzero(np.isin(all_runs[a : b - 2], twice))
                        seen = np.zeros(b - a, dtype=bool)
                        seen[hit] = seen[hit + 1] = seen[hit + 2] = True
                        repeated[row] = seen.sum()
                a, b = line_bounds[row], line_bounds[row + 1]
                own = line_hash[a:b][written[a:b]]
                lines[row], copies[row] = len(own), len(own) - len(np.unique(own))
            letters = _sums(_CAPITAL[data], offsets) * 1000 // np.maximum(1, _sums(_LETTER[data] & _POINT[data], offsets))
            bare_sum = np.diff(np.concatenate(([0], np.cumsum(bare)))[found.bounds])
            parts.append([
                np.diff(found.bounds), _sums(ink & _POINT[data], offsets), _sums(_SYMBOL[data], offsets),
                copies, repeated, lines, letters, bare_sum,
            ])
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("host"), *map(pa.array, columns)], names=["row", "host", *MEASURES]
        )


def _repeats() -> Column:
    return F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")


def measure(docs: DataFrame, carry: list[str], text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: `row` (a struct of the columns to carry), `host`, the measures and the rules' findings.

    A null text counts as empty.  `suspicions` counts the failed rules beside the base rules.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"), docs[text].alias("text"), docs[host].cast("string").alias("host")
    )
    fields = ", ".join(f"{m} long" for m in MEASURES)
    kind = rows.schema["row"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"row {kind}, host string, {fields}")
    suspicious = [
        F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"),
        F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"),
        F.col("capitals_permille") > 1000 * MAX_CAPITALS,
        F.col("n_bare_words") > MAX_BARE * F.col("n_words"),
    ]
    return measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | _repeats(),
        "suspicions": sum((s.cast("int") for s in suspicious), F.lit(0)),
    })


def host_record(measured: DataFrame) -> DataFrame:
    """The documents as they count for their hosts: being short is no failure of the host."""
    return measured.withColumn("base_failed", _repeats())


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and how many suspicions its documents may have.

    The beta prior has the mean failure rate of all documents; its strength comes from the spread of the
    hosts' rates beyond what chance gives hosts of their sizes.  Hosts that differ by chance alone are all
    treated alike.  A null host is a host of its own.
    """
    failed = (F.col("base_failed") | (F.col("suspicions") > 0)).cast("long")
    hosts = measured.groupBy("host").agg(F.count("*").alias("host_docs"), F.sum(failed).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    total = hosts.agg(
        F.sum("host_docs"), F.sum("host_failures"), F.count("*"), F.sum(F.col("host_docs") * rate * rate)
    ).first()
    docs, failures, count, squares = (float(x or 0) for x in total)
    mean = failures / docs if docs else 0.0
    chance = mean * (1 - mean)
    spread = squares / docs - mean * mean - chance * count / docs if docs else 0.0
    strength = min(1e6, max(1.0, chance / spread - 1)) if spread > 0 else 1e6
    shrunk = (F.col("host_failures") + strength * mean) / (F.col("host_docs") + strength)
    strict = mean + STRICT_DISTANCE * (chance / (strength + 1)) ** 0.5
    allowed = F.when(shrunk >= BLOCKED_RATE, -1).when(shrunk > strict, 0).otherwise(1)
    return hosts.withColumns({"host_rate": shrunk, "allowed_suspicions": allowed})


def judge(measured: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Adds the host's figures and `kept` to each measured document."""
    hosts = verdicts.withColumnRenamed("host", "verdict_host")
    joined = measured.join(hosts, F.col("host").eqNullSafe(F.col("verdict_host")), "left").drop("verdict_host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("suspicions") <= F.col("allowed_suspicions")))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Texts are measured a second time for the verdicts to be applied, which costs less than sending
    every text through a shuffle.  Repeated rows are judged each on their own; an empty table stays empty.
    """
    space = Workspace(docs.sparkSession, "host-verdicts")
    verdicts = space.keep(host_verdicts(host_record(measure(docs, [text], text, host).drop("row"))), "hosts")
    return judge(measure(docs, docs.columns, text, host), verdicts).filter("kept").select("row.*")


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document of the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    space = Workspace(spark, "quality-rules")
    measured = space.keep(measure(docs, ["doc_id"]), "measured")
    verdicts = space.keep(host_verdicts(host_record(measured)), "hosts")
    return judge(measured, verdicts).select("row.doc_id", *[c for c in measured.columns if c != "row"], "host_rate", "kept")
