"""Licence scan with a positional index of rare licence words, in DataFrame functions alone.

Each text's licence words are kept with their places.  A notice is looked for wherever such words stand in the
same relative places as in its template, scored by how much of the template, weighted by rarity, stands there,
and accepted if its key phrase is complete.  The score cannot be reached without some of the template's own
rarest words; what else a text holds does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.workspace import Workspace

#: What stands between words, which are runs of ASCII letters and digits and of any characters outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that are counted wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices: label, template and the key phrase that must be complete.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", "lesser general public license version 2 1"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "lesser general public license version 3"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    ("cc0-1.0", "dedicated to the public domain under cc0 1 0", "cc0 1 0"),
)
#: Words too common to be looked up; a notice is known by the places of the others.
COMMON = frozenset("a and any are by following for free from in is of or out that the this to under use with without".split())
#: The least share of a template that must stand in a text.
LEAST_SCORE = 0.6


def _postings(spark: SparkSession) -> DataFrame:
    """(word, template, label, place, is_key, is_phrase): every word of every template."""
    rows = []
    for template, (label, text, key) in enumerate([*NOTICES, *((label, phrase, phrase) for phrase, label in PHRASES.items())]):
        words, needed = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(needed)] == needed)
        rows += [(w, template, label, i, at <= i < at + len(needed), template >= len(NOTICES)) for i, w in enumerate(words) if w not in COMMON]
    return spark.createDataFrame(rows, "word string, template int, label string, place int, is_key boolean, is_phrase boolean")


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, phrase places, labels and best score of every document.

    A null text has no words.  Rows that share an id keep their own number of words and share what is found
    in any of them; rows with a null id count as one such group.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "licences")
    # Never longer than the templates above, so it can go to every task.
    postings = _postings(spark)
    texts = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # A gap in front or at the end splits off an empty string.
    ahead, behind = (F.substring("text", at, 1).rlike(GAP).cast("int") for at in (1, -1))
    placed = texts.select("doc_id", ahead.alias("ahead"), F.posexplode(F.split(F.lower("text"), GAP)).alias("at", "word"))
    placed = placed.join(F.broadcast(postings.select("word").distinct()), "word").select("doc_id", (F.col("at") - F.col("ahead")).alias("at"), "word")
    placed = space.keep(placed, "placed")

    # How rare each licence word is among all documents.
    documents = F.lit(max(1, docs.count()))
    rarity = placed.select("doc_id", "word").distinct().groupBy("word").count()
    rarity = rarity.select("word", F.log((documents + 1) / F.col("count")).alias("weight"))
    index = space.keep(postings.join(rarity, "word", "left").withColumn("weight", F.coalesce("weight", F.log(documents + 1))).coalesce(1), "index")
    index = F.broadcast(index)

    # Words whose places agree with the template's have the same start.
    matched = placed.join(index, "word").withColumn("start", F.col("at") - F.col("place"))
    whole = index.groupBy("template").agg(F.sum("weight").alias("weight_of"), F.sum(F.col("is_key").cast("int")).alias("keys_of"))
    places = matched.groupBy("doc_id", "template", "label", "is_phrase", "start").agg(
        F.sum("weight").alias("weight"), F.sum(F.col("is_key").cast("int")).alias("keys")
    )
    places = places.join(F.broadcast(whole), "template").filter("keys = keys_of").withColumn("score", F.least(F.lit(1.0), F.col("weight") / F.col("weight_of")))
    places = places.filter(F.col("is_phrase") | (F.col("score") >= LEAST_SCORE))
    phrase = F.col("is_phrase")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    result = places.groupBy("doc_id").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    ).withColumnRenamed("doc_id", "found_id")
    count = F.when(F.length("text") > 0, F.size(F.split("text", GAP)) - ahead - behind).otherwise(0).cast("long")
    joined = texts.select("doc_id", count.alias("n_words")).join(result, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def run_licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document of the `documents` table."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
