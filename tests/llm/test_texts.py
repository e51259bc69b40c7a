"""Operators on documents against plain versions that read one text at a time."""

import collections
import hashlib
import math
import os
import pathlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitflow.llm import hmm, jaccard, licences, mixing, pieces, quality, sentences, tokenfiles
from hitflow.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = {i: i + 32 for i in range(65, 91)}


def lower_words(text):
    return WORD.findall((text or "").translate(LOW))


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def measured(text):
    words, places = WORD.findall(text or ""), collections.defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_quality_measures(table, request):
    docs = request.getfixturevalue(table)
    got = quality.measure(docs, ["doc_id", "text"]).select("row.*", *quality.MEASURES[:5]).collect()
    assert len(got) == docs.count()
    assert all(tuple(r)[2:] == measured(r.text) for r in got)


def test_host_record_decides_on_suspicious_documents(spark):
    # Made-up measures: one host with many failures, one with none, each with one suspicious document more.
    rows = [("bad", False, 1)] * 40 + [("bad", False, 0)] * 60 + [("good", False, 0)] * 9999 + [("good", False, 1), (None, True, 0)]
    table = spark.createDataFrame(rows, "host string, base_failed boolean, suspicions int")
    kept = {(r.host, r.suspicions): r.kept for r in quality.judge(table, quality.host_verdicts(table)).distinct().collect()}
    assert kept == {("bad", 1): False, ("bad", 0): True, ("good", 0): True, ("good", 1): True, (None, 0): False}


def test_hosts_are_compared_with_each_other(spark):
    # Made-up texts: both hosts have some suspicious ones in capitals; the better host has many short ones too.
    clean = " ".join(f"word{i}" for i in range(60))
    texts = {"clean": clean, "capitals": clean.upper(), "short": "a few words"}
    numbers = {"better": {"clean": 90, "capitals": 10, "short": 100}, "worse": {"clean": 60, "capitals": 40}}
    rows = [(host, texts[kind]) for host, kinds in numbers.items() for kind, n in kinds.items() for _ in range(n)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "source string, text string"))
    assert {tuple(r) for r in kept.distinct().collect()} == {("better", clean), ("better", clean.upper()), ("worse", clean)}


def components(rows, size, percent):
    """Set size and smallest linked id of each document, by comparing all that share a run."""
    sets = {}
    for key, text in rows:
        words = lower_words(text)
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[key] = frozenset(runs)
    root, having = {k: k for k in sets}, collections.defaultdict(list)

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for key in sorted(sets):
        shared = collections.Counter(other for run in sets[key] for other in having[run])
        for run in sets[key]:
            having[run].append(key)
        for other, n in shared.items():
            if 100 * n >= percent * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((top(key), top(other)))
                root[b] = a
    return {k: (len(s), top(k)) for k, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_components(spark, odd_docs, small_docs, size, percent):
    # Made-up chain of texts: each is close to the next, the ends are far apart.
    chain = [(10_000 + k, " ".join(f"w{i}x" if i in range(k * 4, k * 4 + 200) else f"v{i}" for i in range(260))) for k in range(12)]
    docs = small_docs.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    for table in (docs, odd_docs.withColumn("n", F.lit(1))):
        found = jaccard.similar_components(table, size, percent).collect()
        want = components([r for r in texts_of(table) if r[0] is not None], size, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_near_copies_leave_one_of_each_group(odd_docs, no_docs):
    left = jaccard.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count()  # the repeated row shares its id, so neither is another's copy
    assert jaccard.drop_near_copies(no_docs).count() == 0


def test_repeated_passages_stay_once(spark):
    # Made-up passage in three documents, in one of them behind a half sentence.
    passage = " ".join(f"Sentence {'abcdefgh'[i]} of the passage has some words of its own." for i in range(6))
    texts = [f"First text begins. {passage} First text ends.", f"Second is other. {passage}\nAnd it ends.", "Nothing here repeats. " * 1, f"A half {passage} Last."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in sentences.remove_repeats(docs).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1] == "Second is other. And it ends."
    assert "Sentence b" not in got[3] and got[3].endswith("Last.")


@pytest.mark.parametrize("lengths", [(41, 39), (41, 3), (15, 12, 4, 3), (3, 45, 2, 2), (19, 1)])
def test_repeated_passages_go_to_their_last_sentence(spark, lengths):
    # Made-up passages of sentences with these numbers of words, between texts of their own.
    passage = " ".join(" ".join(f"p{i}w{k}" for k in range(n)) + "." for i, n in enumerate(lengths))
    docs = spark.createDataFrame([(i, f"Begin {i}. {passage} End {i}.") for i in range(3)], "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in sentences.remove_repeats(docs).collect()}
    assert got == {0: f"Begin 0. {passage} End 0.", 1: "Begin 1. End 1.", 2: "Begin 2. End 2."}


def test_repeated_passages_with_odd_rows(odd_docs, no_docs):
    cleaned = sentences.drop_repeated_passages(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    assert {r.doc_id: r.text for r in cleaned.filter("doc_id between 3 and 10").collect()} == dict(texts_of(odd_docs.filter("doc_id between 3 and 10")))
    assert sentences.drop_repeated_passages(no_docs).count() == 0


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    members = [np.repeat(np.arange(4), 15), np.tile(np.repeat(np.arange(3), 5), 4), np.tile(np.arange(5), 12)]
    tokens, targets = rng.random(60) * 1000 + 1, [rng.dirichlet(np.ones(n) * 5) for n in (4, 3, 5)]
    chances = mixing.rake(tokens, members, targets, 0.3)
    assert chances.max() <= 1 and math.isclose((chances * tokens).sum(), 0.3 * tokens.sum(), rel_tol=1e-6)
    for own, target in zip(members, targets):
        assert np.allclose(np.bincount(own, chances * tokens) / (chances * tokens).sum(), target, atol=1e-6)


def test_mixture_draws_whole_rows(small_docs, odd_docs, no_docs):
    drawn = mixing.draw_mixture(small_docs)
    assert drawn.columns == small_docs.columns and drawn.exceptAll(small_docs).count() == 0
    share = drawn.agg(F.sum("n_chars")).first()[0] / small_docs.agg(F.sum("n_chars")).first()[0]
    assert 0.7 < share < 0.9
    assert mixing.draw_mixture(odd_docs).columns == odd_docs.columns and mixing.draw_mixture(no_docs).count() == 0


def test_topics_are_fitted_on_every_document(spark):
    # Made-up texts: five copies in one language, then one other text whose share of the mean must show.
    rows = [("en", "alpha beta gamma")] * 5 + [("en", "delta epsilon zeta"), ("fr", "un deux"), (None, "eins zwei")]
    docs = spark.createDataFrame(rows * 700, "lang string, text string")
    means, centres = mixing.fit_topics(docs, Workspace(spark, "topics"))
    _, profiles = mixing._profiles(pa.array([text for _, text in rows]))
    assert set(means) == {None, "en", "fr"} and centres.shape == (mixing.TOPICS, mixing.WORD_CLASSES)
    for lang, mean in means.items():
        own = profiles[[x == lang for x, _ in rows]]
        assert np.allclose(mean, own.mean(axis=0), atol=1e-4)


def test_large_rows_lie_in_small_row_groups(spark):
    table = spark.range(0, 40, 1, 1).selectExpr("id", "randstr(1000000, 7) as text")
    space = Workspace(spark, "large")
    space.keep(table, "rows", large_rows=True)
    (file,) = pathlib.Path(space.path("rows").removeprefix("file:")).glob("*.parquet")
    found = pq.ParquetFile(file).metadata
    assert max(found.row_group(k).total_byte_size for k in range(found.num_row_groups)) < 24 << 20


def test_mixture_meets_given_targets(small_docs):
    docs = small_docs.filter("n_chars < 6000").drop("source").withColumn("source", F.lit("one"))
    # More rows, so that chance moves the drawn shares little.
    docs = docs.crossJoin(small_docs.sparkSession.range(12).withColumnRenamed("id", "copy")).withColumn("doc_id", F.col("doc_id") * 12 + F.col("copy"))
    wanted = {"en": 0.25, "de": 0.25, "fr": 0.25, "es": 0.25}
    rows = mixing.mix_sources(docs, targets={"lang": wanted}).groupBy("lang").agg(F.sum("tokens").alias("tokens")).collect()
    drawn = {r["lang"]: r.tokens / sum(x.tokens for x in rows) for r in rows}
    assert drawn == pytest.approx(wanted, abs=0.01)


def test_raking_keeps_probabilities_within_one():
    rng = np.random.default_rng(3)
    tokens, members = rng.integers(1, 10_000, 60).astype(float), [np.repeat(np.arange(5), 12), np.tile(np.arange(4), 15)]
    held = [np.bincount(m, tokens) / tokens.sum() for m in members]
    for goals in ([np.full(5, 0.2), np.full(4, 0.25)], [np.array(list(mixing.flattened(dict(enumerate(h)), 0.8).values())) for h in held]):
        chances = mixing.rake(tokens, members, goals, 0.8)
        assert 0 <= chances.min() and chances.max() <= 1
        for own, goal in zip(members, goals):
            drawn = np.bincount(own, chances * tokens)
            assert drawn / drawn.sum() == pytest.approx(goal, abs=0.005)


def test_pieces_agree_with_the_library(odd_texts, small_docs, odd_docs, no_docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    with open(pieces.default_model(), "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    for text in filter(None, odd_texts):
        assert encoder.encode(text).tolist() == library.encode(text)
    for table in (small_docs, odd_docs, no_docs):
        for r in pieces.encode_pieces(table, pieces.default_model(), ["doc_id", "text"]).join(table.select("doc_id", "text"), F.col("row.doc_id") == table.doc_id).collect():
            assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)


def test_agendas_side_by_side_equal_single_ones(odd_texts, small_docs):
    with open(pieces.default_model(), "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    words = {pieces.SPACE + word for text in odd_texts + [r.text for r in small_docs.limit(100).collect()] for word in (text or "").split()}
    parts = ["", "a", "x" * 64, "x" * 65, *words]
    assert encoder.merge_all(parts) == [np.array(encoder.merge(part), dtype=np.int32).tobytes() for part in parts]
    assert encoder.merge_all([]) == []


def test_token_files_give_back_every_document(spark, small_docs, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for table in (small_docs, odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), no_docs):
        space = Workspace(spark, "tokens")
        index = space.keep(tokenfiles.write_token_files(table, path, space.path("files"), 2), "index")
        got, at = {r.doc_id: tuple(r)[1:] for r in tokenfiles.read_checksums(index).collect()}, 0
        for key, text in sorted(texts_of(table)):
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
            assert got.pop(key) == (at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
            at += len(ids)
        assert not got


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_licence_phrases(table, request):
    docs = request.getfixturevalue(table).filter("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert len(got) == docs.count()
    for key, text in texts_of(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))
        found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places, labels = [i for i, _ in found], sorted({label for _, label in found})
        r = got[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(labels)
        )
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_every_notice_of_a_text_is_found(spark):
    # Made-up texts: one holds all notices, and the words of the Apache header are the most common ones.
    notices = [text for _, text, _ in licences.NOTICES]
    texts = [". ".join(notices), f"{notices[0]}. {notices[7]}", *[notices[0]] * 20]
    got = {r.doc_id: r.labels for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert set(got[0].split(",")) == {label for label, _, _ in licences.NOTICES} | set(licences.PHRASES.values())
    assert got[1] == "apache,apache-2.0,mit" and got[2] == "apache,apache-2.0"


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    emits = rng.random((hmm.END + 1, 3))
    model = hmm.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), emits / emits.sum(axis=0))
    symbols, bounds = np.array([4, 9, 4, 2, 7, hmm.END]), np.array([0, 5, 6])

    def all_paths(sequence):
        paths = {(): 1.0}
        for t, symbol in enumerate(sequence):
            step = lambda p, k: model.start[k] if t == 0 else model.moves[p[-1], k]
            paths = {(*p, k): v * step(p, k) * model.emits[symbol, k] for p, v in paths.items() for k in range(3)}
        return math.log10(sum(paths.values()))

    assert np.allclose(hmm.log_likelihoods(model, symbols, bounds), [all_paths(symbols[:5]), all_paths(symbols[5:])])


def test_scores_beat_word_frequencies_on_held_out_texts(small_docs, odd_docs, no_docs):
    held_out = F.col("doc_id") % 7 == 2
    got = {r.doc_id: r for r in hmm.score_texts(small_docs, held_out).collect()}
    rows = texts_of(small_docs)
    counts = collections.Counter(w for k, t in rows if k % 7 != 2 for w in [*lower_words(t), None])
    total = sum(counts.values())
    for key, text in rows:
        words, r = [*lower_words(text), None], got[key]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert hmm.score_texts(no_docs, held_out).count() == 0
    assert {r.doc_id: r.n_tokens for r in hmm.score_texts(odd_docs, held_out).collect()} == {k: len(lower_words(t)) + 1 for k, t in texts_of(odd_docs) if k is not None}


def test_digests_of_pieces(odd_docs):
    r = pieces.encode_pieces(odd_docs.filter("doc_id = 1"), pieces.default_model(), ["doc_id"], digests=True).first()
    assert (r.n_tokens, r.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_forgotten_words_are_learned_again(small_docs, monkeypatch):
    with open(pieces.default_model(), "rb") as f:
        model = f.read()
    texts = [r.text or "" for r in small_docs.select("text").collect()] * 2
    encoder = pieces.PieceEncoder(model)
    expected = [encoder.encode(text).tolist() for text in texts]
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    encoder = pieces.PieceEncoder(model)
    assert [encoder.encode(text).tolist() for text in texts] == expected
