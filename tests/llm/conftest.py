import os

import pytest

#: Texts made up for these tests: none, empty, blank, one word, repeats, marks and other scripts.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "Two  words.", "a b\nc d\n", "\n\n x", "Mit License, MIT-license; the GNU General Public License!",
    "it's we'll 12 34 <|endoftext|> <s> </s>", "日本語 テスト é ́x　y", "▁a▁▁b \r\n==== ....", "x" * 3000,
    "The same long text that stands here twice, word for word and line for line. It has two sentences with words enough.\n" * 2,
]


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with odd texts, a repeated row, a null in each column and columns named like the results'."""
    rows = [(i, text, None if i == 3 else "en", None if i == 4 else "s", 7, i) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "text without an id", "en", "s", 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept long").coalesce(2)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
