"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic.  Weights of these cells are raked until the weighted
tokens match the target share of every source, language and topic.  Documents are then drawn with
probabilities in proportion to their cell's weight, scaled so that the expected number of tokens is the
one asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.words import chunks, words
from hitflow.llm.workspace import Workspace

#: Share of all tokens to keep, and the power that flattens the tokens' shares into targets.
KEPT_TOKENS, FLATTEN = 0.8, 0.7
#: Topics, rounds in which their centres move at most, and hashed word classes of a profile.
TOPICS, ROUNDS, WORD_CLASSES = 6, 10, 256
#: Whole numbers that stand for 1 in stored profiles and in sums of distances from a language's mean.
PROFILE_UNIT, CENTRE_UNIT = 1 << 14, 1 << 20
#: A source or language with fewer of all tokens than this counts under "other", so there are at most 1000 of each.
LEAST_SHARE = 0.001
#: How far the expected shares may lie from the targets.
MISSED = 0.002
MARGINS = ("source", "lang", "topic")


def _profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and its shares of hashed word classes, damped by square roots and of length 1."""
    counts, profiles = [], []
    for chunk in chunks(column):
        found = words(chunk)
        n = np.diff(found.bounds)
        place = np.repeat(np.arange(len(n)), n) * WORD_CLASSES + (found.hashes & np.uint64(WORD_CLASSES - 1)).astype(np.int64)
        held = np.sqrt(np.bincount(place, minlength=len(n) * WORD_CLASSES).reshape(len(n), WORD_CLASSES))
        counts.append(n)
        profiles.append(held / np.maximum(1e-9, np.linalg.norm(held, axis=1, keepdims=True)))
    if not counts:
        return np.zeros(0, np.int64), np.zeros((0, WORD_CLASSES))
    return np.concatenate(counts), np.concatenate(profiles)


def _stored_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, profiles = _profiles(batch.column(2))
        held = np.rint(profiles * PROFILE_UNIT).astype("<i2")
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([x.tobytes() for x in held], pa.binary())], names=["key", "lang", "profile"])


def _read_profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i2").reshape(-1, WORD_CLASSES)


def _group_sums(profiles: DataFrame, groups: int, place) -> np.ndarray:
    """Sums of the points and number of documents in each group, one row a group.

    `place` gives the group and whole-numbered point of every document, so the sums do not depend on the order.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((groups, WORD_CLASSES + 1), dtype=np.int64)
        for batch in batches:
            own, points = place(batch.column(0).to_pylist(), _read_profiles(batch.column(1)))
            for k in np.unique(own):
                sums[k, :-1] += points[own == k].sum(axis=0, dtype=np.int64)
                sums[k, -1] += (own == k).sum()
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "value"])

    added = profiles.select("lang", "profile").mapInArrow(add, "at long, value long")
    total = np.zeros((groups, WORD_CLASSES + 1))
    for at, value in added.groupBy("at").agg(F.sum("value")).collect():
        total.flat[at] = value
    return total


def fit_topics(docs: DataFrame, space: Workspace, text: str = "text", lang: str = "lang") -> tuple[dict, np.ndarray]:
    """Mean profile of each language and the topic centres around it, from all documents with a text.

    Languages with few documents share the mean under None.  The centres start at the documents with the
    smallest text hash of each residue class.
    """
    texts = docs.filter(docs[text].isNotNull()).select(F.xxhash64(docs[text]).alias("key"), docs[lang].cast("string").alias("lang"), docs[text].alias("text"))
    profiles = space.keep(texts.mapInArrow(_stored_profiles, "key long, lang string, profile binary"), "profiles")
    least = LEAST_SHARE * profiles.count()
    large = profiles.groupBy("lang").count().filter((F.col("count") >= least) & F.col("lang").isNotNull())
    names = [None, *sorted(r[0] for r in large.collect())]  # at most 1 / LEAST_SHARE
    number = {x: i for i, x in enumerate(names)}

    def by_language(langs: list, held: np.ndarray):
        return np.array([number.get(x, 0) for x in langs], dtype=np.int64), held

    sums = _group_sums(profiles, len(names), by_language)
    means = sums[:, :-1] / np.maximum(1, sums[:, -1:]) / PROFILE_UNIT

    def around_mean(langs: list, held: np.ndarray) -> np.ndarray:
        return held / PROFILE_UNIT - means[by_language(langs, held)[0]]

    firsts = [r[1] for r in profiles.groupBy(F.pmod("key", F.lit(TOPICS)).alias("class")).agg(F.min("key")).collect()]
    seeds = profiles.filter(F.col("key").isin(firsts)).groupBy("key").agg(F.min(F.struct("lang", "profile")).alias("seed")).orderBy("key").select("seed.*").toArrow()
    centres = np.zeros((TOPICS, WORD_CLASSES))
    if len(seeds):
        centres[: len(seeds)] = around_mean(seeds.column("lang").to_pylist(), _read_profiles(seeds.column("profile")))
        for _ in range(ROUNDS):

            def by_topic(langs: list, held: np.ndarray, centres=centres):
                points = around_mean(langs, held)
                return _nearest(points, centres), np.rint(points * CENTRE_UNIT).astype(np.int64)

            sums = _group_sums(profiles, TOPICS, by_topic)
            moved = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(1, sums[:, -1:]) / CENTRE_UNIT, centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
    space.drop("profiles")
    return dict(zip(names, means)), centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _describe(model):
    """Adds number of words and topic to (row, text, source, lang)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means, centres = model.value
        for batch in batches:
            counts, profiles = _profiles(batch.column(1))
            base = np.array([means.get(x, means[None]) for x in batch.column(3).to_pylist()]).reshape(profiles.shape)
            topics = _nearest(profiles - base, centres)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(topics).cast(pa.string()), pa.array(counts, pa.int64())],
                names=["row", *MARGINS, "tokens"],
            )

    return describe


def flattened(shares: dict[str, float], kept: float) -> dict[str, float]:
    """Target shares between the given ones and equal ones, none above what its documents can fill.

    When the share `kept` of all tokens is drawn, a category can make up at most its own share divided by `kept`.
    """
    own = np.array(list(shares.values()), dtype=float)
    wanted = own**FLATTEN
    for _ in range(len(own) + 1):
        wanted = wanted / max(wanted.sum(), 1e-300)
        full = wanted >= own / kept - 1e-12
        room = 1 - own[full].sum() / kept
        if not (wanted > own / kept + 1e-12).any() or full.all():
            break
        wanted = np.where(full, own / kept, wanted * room / max(wanted[~full].sum(), 1e-300))
    return dict(zip(shares, wanted.tolist()))


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], share: float, rounds: int = 500) -> np.ndarray:
    """Each cell's probability of being drawn, such that the drawn tokens have the target shares of each margin.

    members[m] holds each cell's category in margin m and targets[m] the share of every category.  Probabilities
    end at 1 within the fitting itself.  The given share of all tokens is drawn, or less where the targets cannot
    be met otherwise.
    """
    total = tokens.sum()
    for own, target in zip(members, targets):
        held = np.bincount(own, tokens, minlength=len(target)) / max(total, 1)
        share = min(share, (held[target > 0] / target[target > 0]).min(initial=share))
    best, least = np.zeros(len(tokens)), np.inf
    for _ in range(30):
        chances = np.full(len(tokens), share)
        for _ in range(rounds):
            off = 0.0
            for own, target in zip(members, targets):
                drawn = np.bincount(own, chances * tokens, minlength=len(target))
                off = max(off, np.abs(drawn / max(share * total, 1e-300) - target).max(initial=0))
                chances = np.minimum(1, chances * (target * share * total / np.maximum(drawn, 1e-300))[own])
            if off < 1e-9:
                break
        if off < least:
            best, least = chances, off
        if least < MISSED:
            break
        share *= 0.9
    return best


def mix_sources(
    docs: DataFrame,
    share: float = KEPT_TOKENS,
    targets: dict[str, dict[str, float]] | None = None,
    carry: list[str] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
) -> DataFrame:
    """(row, source, lang, topic, tokens, weight, probability) of the documents that were drawn.

    `targets` may give shares by category for each of source, lang and topic; else the tokens' own shares
    are flattened.  At most the given share of all tokens is drawn, less if the targets cannot be met otherwise.
    `weight` is a category's share after drawing against that before.  A null or rare category counts as "other".  Whether a document is drawn depends on its
    id and text alone, so a repeated run draws the same ones and repeated rows go together.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "mixing")
    model = spark.sparkContext.broadcast(fit_topics(docs, space, text, lang))
    own = F.struct(*[docs[c] for c in carry or docs.columns])
    carried = F.struct(own.alias("doc"), F.xxhash64(docs[doc_id], docs[text], F.lit(17)).alias("draw"))
    rows = docs.select(carried.alias("row"), docs[text].alias("text"), docs[source].cast("string").alias("source"), docs[lang].cast("string").alias("lang"))
    kind = rows.schema["row"].dataType.simpleString()
    described = rows.mapInArrow(_describe(model), f"row {kind}, source string, lang string, topic string, tokens long")

    cells = space.keep(described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    named = cells
    for margin in ("source", "lang"):
        large = cells.groupBy(margin).agg(F.sum("tokens").alias("held")).filter((F.col("held") >= LEAST_SHARE * total) & F.col(margin).isNotNull())
        names = [r[0] for r in large.select(margin).collect()]  # at most 1 / LEAST_SHARE
        named = named.withColumn(margin, F.when(F.col(margin).isin(names), F.col(margin)).otherwise("other"))
        described = described.withColumn(f"{margin}_cell", F.when(F.col(margin).isin(names), F.col(margin)).otherwise("other"))
    table = named.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").orderBy(*MARGINS).toPandas()
    tokens = table["tokens"].to_numpy(dtype=float)
    members, goals = [], []
    for margin in MARGINS:
        names, own = np.unique(table[margin].to_numpy(dtype=str), return_inverse=True)
        held = dict(zip(names, np.bincount(own, tokens, minlength=len(names)) / max(1.0, tokens.sum())))
        wanted = (targets or {}).get(margin) or flattened(held, share)
        members.append(own)
        goals.append(np.array([wanted.get(n, 0.0) for n in names]))
    table["probability"] = rake(tokens, members, goals, share)
    table["weight"] = table["probability"] * tokens.sum() / max(1e-300, (table["probability"] * tokens).sum())
    rates = spark.createDataFrame(
        [(*map(str, r[:3]), float(r[3]), float(r[4])) for r in table[[*MARGINS, "weight", "probability"]].itertuples(index=False)],
        "source_cell string, lang_cell string, topic string, weight double, probability double",
    )
    # The table of cells is bounded by the categories kept above.
    drawn = described.join(F.broadcast(rates), ["source_cell", "lang_cell", "topic"])
    chance = (F.shiftrightunsigned("row.draw", 11).cast("double")) / float(1 << 53)
    return drawn.filter(chance < F.col("probability")).select(F.col("row.doc").alias("row"), *MARGINS, "tokens", "weight", "probability")


def draw_mixture(docs: DataFrame) -> DataFrame:
    """The drawn documents with their columns unchanged."""
    return mix_sources(docs).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def run_source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn from the `documents` table, with their weights and probabilities."""
    drawn = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), carry=["doc_id"])
    return drawn.select("row.doc_id", *MARGINS, "tokens", "weight", "probability")
