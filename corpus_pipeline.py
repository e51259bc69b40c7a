"""Cleans a text corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, folder of source tables) and returns a table; `run` writes each stage's
result as Parquet and hands it, read back, to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitflow.llm.jaccard import drop_near_copies
from hitflow.llm.mixing import draw_mixture
from hitflow.llm.pieces import default_model, encode_pieces
from hitflow.llm.quality import keep_good_documents
from hitflow.llm.sentences import drop_repeated_passages
from hitflow.llm.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occurred before."""
    return drop_repeated_passages(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their target weights."""
    return draw_mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    return encode_pieces(docs, default_model()).select("row.*", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    space = Workspace(spark, "corpus")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = space.keep(stage(spark, docs, sf_dir), table)
        if before:
            space.drop(before)
        before = table
    return docs
