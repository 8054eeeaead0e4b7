"""License statements in documents, found by voting on diagonals.

License phrases and notices are templates. Every run of three words of a
document is joined by its hash to the template positions that hold the same
three words. A copy of a template gives many matches whose position in the
document less that in the template, the diagonal, is the same. Matches are
counted per diagonal, diagonals that a few inserted or missing words have set
apart are merged, and the merged span must hold enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
# Diagonals this many words apart belong to one span.
SLACK = 2
# Share of a notice's word runs that a span must hold; phrases must be complete.
LEAST_SHARE = 0.7

# Phrases that name a license wherever their words follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of well-known license notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
}

# Runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text; A-Z as a-z in words of ASCII only, the only ones that templates hold."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(found, lambda w: F.when(F.octet_length(w) == F.char_length(w), F.lower(w)).otherwise(w))


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and word run: its hash, place, and the template's number of runs."""
    rows = []
    for n, (phrase, label) in enumerate([*phrases.items(), *notices.items()]):
        w = phrase.split()
        rows += [(n, label, n < len(phrases), len(w) - GRAM + 1, i, *w[i : i + GRAM]) for i in range(len(w) - GRAM + 1)]
    schema = "template int, label string, phrase boolean, runs int, place int, a string, b string, c string"
    return spark.createDataFrame(rows, schema).select(F.xxhash64("a", "b", "c").alias("gram"), "template", "label", "phrase", "runs", "place")


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every span of a document that holds a template: key, label, phrase, first (word number from 0) and score.

    ``score`` is the share of the template's word runs found. Documents with
    null or short texts have no rows; rows that repeat a key count as one text.
    """
    numbered = docs.select(key, words(F.col(text)).alias("w")).where(F.size("w") >= GRAM)
    run = lambda i: F.xxhash64(*(F.get(F.col("w"), i + k) for k in range(GRAM)))
    grams = numbered.select(key, F.posexplode(F.transform(F.sequence(F.lit(0), F.size("w") - GRAM), run)).alias("at", "gram"))
    hits = grams.join(F.broadcast(template_positions(docs.sparkSession, phrases, notices)), "gram")
    each = [key, "template", "label", "phrase", "runs"]
    diagonals = hits.groupBy(*each, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy(key, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(True)) | F.col("phrase")
    spans = (
        diagonals.withColumn("apart", apart)
        .withColumn("span", F.sum(F.col("apart").cast("int")).over(order))
        .groupBy(*each, "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"), F.min("diagonal").alias("first"))
    )
    share = F.col("found") / F.col("runs")
    whole = F.when(F.col("phrase"), F.col("found") == F.col("runs")).otherwise(share >= LEAST_SHARE)
    return spans.where(whole).select(key, "label", "phrase", F.greatest("first", F.lit(0)).cast("long").alias("first"), share.alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, and where the plain license phrases stand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    place = F.when(F.col("phrase"), F.col("first"))
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        labels(F.col("phrase")).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.max("score").alias("score"),
    )
    counted = docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
