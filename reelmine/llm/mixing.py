"""Mixing a corpus to target shares of sources, languages and topics by raking.

Tokens are summed per cell, a combination of source, language and topic.
Iterative proportional fitting scales the cells to one target margin after
another until all margins hold. What a cell keeps of its tokens is then the
probability with which each of its documents is sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.saved import saved
from reelmine.llm.words import blocks, word_hashes
from reelmine.operators.joins import fits_broadcast, lookup_join

MARGINS = ("source", "lang", "topic")
# Stands for all values that given targets don't name.
OTHER = "(other)"
TOPIC_BUCKETS = 512
# Parts of one that word vectors are rounded to, so that their sums don't depend on the order of tasks.
VECTOR_PARTS = 1 << 20
# Cells that the driver rakes in memory; more of them stay in Spark.
DRIVER_CELLS = 200_000


def rake(tokens: np.ndarray, targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Sampling probability of each cell of ``tokens``, an array with one axis per margin; see :func:`rake_cells`."""
    places = [i.ravel() for i in np.indices(tokens.shape)]
    return rake_cells(tokens.ravel(), places, targets, keep).reshape(tokens.shape)


def rake_cells(tokens: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], keep: float, rounds: int = 500, tolerance: float = 1e-6) -> np.ndarray:
    """Sampling probability of each cell that occurs, given its ``tokens`` and its place in each margin.

    ``targets`` are the wanted shares of each margin; ``keep`` is the share of
    all tokens to keep. No cell can give more than it has: where a target asks
    for more, its cells are kept whole and the result comes as near as it can.
    """
    total = tokens.sum()
    chance = np.full(tokens.shape, keep, float)
    if not total:
        return chance
    for _ in range(rounds):
        before = chance
        for place, share in zip(places, targets):
            kept = np.bincount(place, tokens * chance, len(share))
            wanted = share / share.sum() * keep * total
            scale = np.divide(wanted, kept, out=np.ones_like(kept), where=kept > 0)
            chance = np.clip(chance * scale[place], 1e-9, 1)
        if np.abs(chance - before).max() < tolerance:
            break
    return chance


@dataclass
class TopicModel:
    """Hashed word weights and topic centres."""

    rarity: np.ndarray
    centres: np.ndarray

    def vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = word_hashes(texts)
        owner = np.repeat(np.arange(len(texts)), counts)
        cells = owner * TOPIC_BUCKETS + (hashes % np.uint64(TOPIC_BUCKETS)).astype(np.int64)
        v = np.log1p(np.bincount(cells, minlength=len(texts) * TOPIC_BUCKETS)).reshape(-1, TOPIC_BUCKETS) * self.rarity
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12), counts

    def assign(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centre, and the number of words, of each text."""
        v, counts = self.vectors(texts)
        return (v @ self.centres.T).argmax(axis=1), counts


def total_of(docs: DataFrame, measure: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """Sum over all texts of ``measure``, which turns a block of them into an array of whole numbers.

    Each task adds up its own texts, so the shuffled sums are as many as the
    tasks, whatever the number of documents.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            rows = b["text"].tolist()
            for start, end in blocks(rows):
                total = total + measure(rows[start:end]).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "amount": total})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    sums = texts.mapInPandas(add, "place int, amount long").groupBy("place").agg(F.sum("amount").alias("amount"))
    return sums.toPandas().sort_values("place")["amount"].to_numpy(np.int64)


def train_topics(docs: DataFrame, topics: int = 8, first_rows: int = 2000, rounds: int = 25) -> TopicModel:
    """Group the word vectors of all documents around ``topics`` centres.

    Word rarity counts every document. The centres start from ``first_rows``
    documents, chosen by a hash of their id, and each then moves to the mean
    of all documents of the corpus that lie nearest to it.
    """
    plain = TopicModel(np.ones(TOPIC_BUCKETS), np.zeros((1, TOPIC_BUCKETS)))

    def holders(texts: list[str]) -> np.ndarray:
        return np.r_[len(texts), (plain.vectors(texts)[0] > 0).sum(axis=0)]

    found = total_of(docs, holders)
    if not len(found):
        return plain
    rarity = np.log((found[0] + 1) / (found[1:] + 1)) + 0.1
    weighted = TopicModel(rarity, plain.centres)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"vector": [v.astype("<f4").tobytes() for v in weighted.vectors(b["text"].tolist())[0]]})

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_rows).distinct()
    texts = docs.join(F.broadcast(ids), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.repartition(8).mapInPandas(features, "vector binary").toPandas()["vector"]
    # In the order of their bytes, so that the same rows give the same topics however Spark deals them.
    v = np.array([np.frombuffer(r, "<f4") for r in sorted(rows)], float).reshape(-1, TOPIC_BUCKETS)
    if not len(v):
        return plain
    centres = v[np.random.default_rng(5).choice(len(v), min(topics, len(v)), replace=False)]
    for _ in range(rounds):
        near = (v @ centres.T).argmax(axis=1)
        centres = np.array([v[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)

    def members(texts: list[str]) -> np.ndarray:
        v = weighted.vectors(texts)[0]
        nearest = np.eye(len(centres))[(v @ centres.T).argmax(axis=1)]
        return (nearest.T @ np.rint(v * VECTOR_PARTS)).astype(np.int64)

    moved = total_of(docs, members).reshape(centres.shape).astype(float)
    moved = np.where(moved.any(axis=1, keepdims=True), moved, centres)
    return TopicModel(rarity, moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12))


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """``docs`` with columns topic and n_words of the whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("topic string, n_words long")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = texts.tolist()
            parts = [shared.value.assign(rows[start:end]) for start, end in blocks(rows)]
            topic, words = (np.concatenate(x) if x else np.empty(0, int) for x in (list(zip(*parts)) or [(), ()]))
            yield pd.DataFrame({"topic": topic.astype(str), "n_words": words})

    return docs.withColumn("_t", assign(F.coalesce("text", F.lit("")))).select(*docs.columns, "_t.topic", "_t.n_words")


def tempered(tokens: dict[str, float], power: float) -> dict[str, float]:
    """Target shares that lie between the present ones (``power`` 1) and equal ones (0)."""
    scaled = {k: v**power if v else 0.0 for k, v in tokens.items()}
    total = sum(scaled.values()) or 1.0
    return {k: v / total for k, v in scaled.items()}


def rake_in_spark(cells: DataFrame, targets: dict[str, dict[str, float]], keep: float, power: float, rounds: int = 500, tolerance: float = 1e-6) -> DataFrame:
    """The result of :func:`rake_cells` for cells too many to gather: ``cells`` with a ``probability``.

    One step scales the cells to one margin, whose sums Spark takes with
    partial aggregation, and is saved before the next.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("t")).first()[0]
    cells = cells.withColumn("probability", F.lit(float(keep)))
    if not total:
        return cells
    wanted = {}
    for m in MARGINS:
        if m in targets:
            shares = spark.createDataFrame(list({OTHER: 0.0, **targets[m]}.items()), f"_{m} string, share double")
        else:
            shares = cells.groupBy(f"_{m}").agg(F.sum("t").alias("t")).select(f"_{m}", F.when(F.col("t") > 0, F.pow("t", F.lit(power))).otherwise(0.0).alias("share"))
        shares = saved(shares, "mix_targets")
        # Values that no document has count in the sum of the targets too.
        every = shares.agg(F.sum("share")).first()[0] or 1.0
        wanted[m] = shares.select(f"_{m}", (F.col("share") / every * keep * total).alias("wanted")), fits_broadcast(shares)
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("probability"))
        for m, (amounts, small) in wanted.items():
            kept = cells.groupBy(f"_{m}").agg(F.sum(F.col("t") * F.col("probability")).alias("kept")).join(amounts, f"_{m}")
            scales = kept.select(f"_{m}", F.when(F.col("kept") > 0, F.col("wanted") / F.col("kept")).otherwise(1.0).alias("scale"))
            scaled = lookup_join(cells, scales, f"_{m}", checked=small)
            cells = saved(scaled.withColumn("probability", F.greatest(F.lit(1e-9), F.least(F.lit(1.0), F.col("probability") * F.col("scale")))).drop("scale"), "mix_cells")
        if cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < tolerance:
            break
    return cells.drop("before")


def sampling_chances(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.5, power: float = 0.5, driver_cells: int = DRIVER_CELLS) -> tuple[DataFrame, dict[str, Column]]:
    """Raked probabilities by cell, and the expression that gives a row's value of each margin.

    ``docs`` needs source, lang, topic and n_words. ``targets`` gives shares per
    margin and value; a margin without them gets its present shares tempered
    by ``power``. Values that given targets don't name count together; null is
    a value of its own. More than ``driver_cells`` cells, as with web hosts for
    sources, are raked in Spark, with the same result.
    """
    targets = {m: shares for m, shares in (targets or {}).items() if m in MARGINS}
    values = {m: F.coalesce(F.col(m).cast("string"), F.lit("(none)")) for m in MARGINS}
    for m in targets:
        values[m] = F.when(values[m].isin(list(targets[m])), values[m]).otherwise(OTHER)
    names = [f"_{m}" for m in MARGINS]
    found = docs.groupBy(*(values[m].alias(f"_{m}") for m in MARGINS)).agg(F.coalesce(F.sum("n_words"), F.lit(0)).cast("double").alias("t"))
    found = saved(found, "mix_cells")
    if found.count() > driver_cells:
        return rake_in_spark(found, targets, keep, power).select(*names, "probability"), values
    cells = found.toPandas().sort_values(names, ignore_index=True)
    places, shares = [], []
    for m in MARGINS:
        wanted = {OTHER: 0.0, **targets[m]} if m in targets else tempered(cells.groupby(f"_{m}")["t"].sum().to_dict(), power)
        places.append(pd.Index(list(wanted), dtype=object).get_indexer(cells[f"_{m}"]))
        shares.append(np.array(list(wanted.values()), float))
    cells["probability"] = rake_cells(cells["t"].to_numpy(), places, shares, keep)
    schema = ", ".join(f"{n} string" for n in names) + ", probability double"
    return docs.sparkSession.createDataFrame(cells.drop(columns="t"), schema), values


def sample_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.5, power: float = 0.5, seed: int = 11) -> DataFrame:
    """The sampled rows of ``docs`` with their ``probability``.

    A row is drawn by a hash of its doc_id, so a repeated run draws the same
    rows, and rows with equal ids are drawn together.
    """
    chances, values = sampling_chances(docs, targets, keep, power)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    celled = docs.withColumns({f"_{m}": values[m] for m in MARGINS})
    joined = lookup_join(celled, chances, [f"_{m}" for m in MARGINS])
    return joined.where(draw < F.col("probability")).select(*docs.columns, "probability")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, topic and n_words of every document, saved so that texts are read once."""
    docs = docs.select("doc_id", "text", "source", "lang")
    return saved(with_topics(docs, train_topics(docs)).select("doc_id", *MARGINS, "n_words"), "measures")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled so that no source, language or topic dominates, with their sampling probability."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return sample_mix(measured(docs))
