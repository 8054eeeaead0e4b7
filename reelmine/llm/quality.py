"""A quality classifier: a factorisation machine over words and text structure.

Every text becomes a sparse vector of its hashed words (each distinct word
once, scaled to unit length), statistics of its structure, and its length
class as metadata. The model adds to a linear score the interactions of all
feature pairs through short factor vectors; the sum-of-squares identity gives
that sum in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.labels import balanced_sample, held_out
from reelmine.llm.words import blocks, word_hashes

WORD_BUCKETS = 1 << 12
LENGTH_CLASSES = 12
STATISTICS = 10


def structure(text: str, n_words: int, n_distinct: int) -> list[float]:
    """Statistics of a text's structure, each from 0 to about 1.

    Shares of upper-case letters, digits, symbols and white space; mean word
    length; share of repeated words; share of repeated lines; share of lines
    that end a sentence; logarithm of the length; and a constant.
    """
    n = max(len(text), 1)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(raw, minlength=256)
    upper, digits, blank = kinds[65:91].sum(), kinds[48:58].sum(), kinds[9:14].sum() + kinds[32]
    symbols = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    lines = [x for x in text.split("\n") if x]
    closed = sum(x[-1] in ".!?" for x in lines)
    return [
        upper / n,
        digits / n,
        symbols / n,
        blank / n,
        min(n / max(n_words, 1) / 20, 1.0),
        1 - n_distinct / max(n_words, 1),
        1 - len(set(lines)) / max(len(lines), 1),
        closed / max(len(lines), 1),
        np.log1p(n) / 12,
        1.0,
    ]


def feature_rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts as (text number, feature number, value)."""
    hashes, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = np.unique(owner * WORD_BUCKETS + (hashes >> np.uint64(52)).astype(np.int64))
    row, col = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    distinct = np.bincount(row, minlength=len(texts))
    value = 1 / np.sqrt(distinct[row])
    classes = np.minimum(np.log2(counts + 1).astype(int), LENGTH_CLASSES - 1) + WORD_BUCKETS
    stats = np.array([structure(t, n, d) for t, n, d in zip(texts, counts, distinct)]).reshape(len(texts), STATISTICS)
    every = np.arange(len(texts))
    return (
        np.concatenate([row, every, np.repeat(every, STATISTICS)]),
        np.concatenate([col, classes, np.tile(WORD_BUCKETS + LENGTH_CLASSES + np.arange(STATISTICS), len(texts))]),
        np.concatenate([value, np.ones(len(texts)), stats.ravel()]),
    )


def sums(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` for each of ``n`` row numbers."""
    return np.stack([np.bincount(row, v, n) for v in values.T], axis=1)


@dataclass
class FactorisationMachine:
    """Intercept, linear weights and factor vectors by feature number."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the factor sums that training reuses."""
        parts = self.factors[col] * value[:, None]
        total = sums(row, parts, n)
        squares = np.bincount(row, (parts**2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.linear[col] * value, n) + ((total**2).sum(axis=1) - squares) / 2, total

    def scores(self, texts: list[str]) -> np.ndarray:
        out = np.empty(len(texts))
        for start, end in blocks(texts):
            margin, _ = self.margins(*feature_rows(texts[start:end]), end - start)
            out[start:end] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return out


def fit_machine(row: np.ndarray, col: np.ndarray, value: np.ndarray, labels: np.ndarray, shares: tuple[float, float] | None = None, rank: int = 4, passes: int = 25, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, in shuffled batches of texts.

    ``shares`` are the true counts of labels 0 and 1, where the given texts
    hold others. With one label only, every text gets its smoothed share.
    """
    n, labels = len(labels), np.asarray(labels, float)
    size = WORD_BUCKETS + LENGTH_CLASSES + STATISTICS
    n1 = labels.sum()
    weight = np.ones(n)
    if shares and 0 < n1 < n:
        weight = np.where(labels == 1, shares[1] / n1, shares[0] / (n - n1)) * n / sum(shares)
    share = ((weight * labels).sum() + 0.5) / (weight.sum() + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < n1 < n:
        return FactorisationMachine(bias, np.zeros(size), np.zeros((size, rank)))
    order = np.argsort(row, kind="stable")
    col, value = col[order], value[order]
    ends = np.cumsum(np.bincount(row, minlength=n))
    random = np.random.default_rng(7)
    params = [np.array([bias]), np.zeros(size), random.normal(0, 0.05, (size, rank))]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    turns = [part for _ in range(passes) for part in np.array_split(random.permutation(n), max(1, n // batch))]
    for t, texts in enumerate(turns, 1):
        at = np.concatenate([np.arange(ends[i - 1] if i else 0, ends[i]) for i in texts])
        own = np.repeat(np.arange(len(texts)), [ends[i] - (ends[i - 1] if i else 0) for i in texts])
        c, x = col[at], value[at]
        model = FactorisationMachine(params[0][0], params[1], params[2])
        margin, total = model.margins(own, c, x, len(texts))
        error = weight[texts] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[texts]) / len(texts)
        scaled = error[own] * x
        pull = np.bincount(c, scaled * x, size)
        slopes = [
            np.array([error.sum()]),
            np.bincount(c, scaled, size) + decay * params[1],
            sums(c, scaled[:, None] * total[own], size) - pull[:, None] * params[2] + decay * params[2],
        ]
        for p, g, m, s in zip(params, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> FactorisationMachine:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality): at most ``max_rows`` rows of each label, chosen by a hash of the id."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [feature_rows([t])[1:] for t in b["text"]]
            yield pd.DataFrame({"label": b["label"], "col": [c.astype("<i4").tobytes() for c, _ in parts], "value": [v.astype("<f4").tobytes() for _, v in parts]})

    sample, shares = balanced_sample(docs, labels, "quality", max_rows)
    rows = sample.mapInPandas(features, "label int, col binary, value binary").toPandas()
    cols = [np.frombuffer(c, "<i4") for c in rows["col"]]
    row = np.repeat(np.arange(len(rows)), [len(c) for c in cols])
    col, value = (np.concatenate(x) if x else np.empty(0) for x in (cols, [np.frombuffer(v, "<f4") for v in rows["value"]]))
    return fit_machine(row, col.astype(int), value.astype(float), rows["label"].to_numpy(int), shares)


def score_quality(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 of every whole text in column ``name``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
