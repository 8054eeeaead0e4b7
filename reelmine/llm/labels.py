"""Labelled documents for the classifiers: what they learn from and what is held out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def balanced_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[DataFrame, tuple[int, int]]:
    """Up to ``max_rows`` texts of each label 0 and 1 (columns text, label), and how many there are of each.

    ``labels`` (doc_id and ``label``) is cut to the documents that learning may
    use. Ids alone are joined and picked by their hash; the picked ids, a fixed
    number, are then broadcast to the texts, which are never shuffled whole.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    ids = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    shares = {r["label"]: r["count"] for r in ids.groupBy("label").count().collect()}
    picked = reduce(DataFrame.union, (ids.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for y in (0, 1)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picked.distinct()), "doc_id").select("text", "label").repartition(24)
    return sample, (shares.get(0, 0), shares.get(1, 0))
