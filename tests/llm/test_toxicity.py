"""Toxicity scores on texts that the model has not seen."""

import random

import pytest

from hitflow.llm import toxicity
from hitflow.llm.workspace import Workspace

#: Stand-ins made up for the test: harmless words in the place of insults.
MARKS = ["grumblebert", "sniffworth", "zonk", "blarg"]


@pytest.fixture(scope="module")
def labelled(spark, small_docs):
    """Real texts, each fourth with two to four marks among its words."""
    choose, rows = random.Random(5), []
    for doc_id, text in sorted((r.doc_id, r.text) for r in small_docs.filter("n_chars < 3000").collect()):
        words = text.split(" ")
        if toxic := int(choose.random() < 0.25):
            for _ in range(choose.randint(2, 4)):
                words.insert(choose.randrange(len(words) + 1), choose.choice(MARKS).upper() + choose.choice([",", "!", ""]))
        rows.append((doc_id, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_held_out_texts(spark, labelled):
    model = toxicity.train_toxicity(labelled, labelled.filter("doc_id % 3 > 0"), Workspace(spark, "test-toxicity"))
    found = toxicity.score_toxicity(labelled.filter("doc_id % 3 = 0"), model).select("row.toxic", "score").collect()
    caught = [r.score >= 0.5 for r in found if r.toxic]
    alarms = [r.score >= 0.5 for r in found if not r.toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(alarms) <= 0.03 * len(alarms)


def test_odd_rows(spark, labelled, odd_docs, no_docs):
    space = Workspace(spark, "test-toxicity")
    twice = labelled.select("doc_id", "toxic").union(labelled.select("doc_id", "toxic").limit(50))
    model = toxicity.train_toxicity(labelled, twice.union(spark.createDataFrame([(None, 1), (2, None)], "doc_id long, toxic int")), space)
    odd = odd_docs.withColumnRenamed("n_words", "score")
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.row.doc_id in (0, 1, 2)}) == 1  # null, empty and blank texts are alike
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_without_labels_of_both_kinds(spark, labelled):
    space = Workspace(spark, "test-toxicity")
    assert toxicity.train_toxicity(labelled, labelled.filter("toxic = 0"), space) is None
    assert {r.score for r in toxicity.score_toxicity(labelled, None).collect()} == {0.0}


def test_very_long_text(spark, labelled):
    model = toxicity.train_toxicity(labelled, labelled, Workspace(spark, "test-toxicity"))
    texts = [(1, "plain words " * 200_000), (2, "x" * 2_000_000)]
    assert toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).count() == 2
