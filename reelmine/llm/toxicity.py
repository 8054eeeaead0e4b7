"""A linear toxicity classifier on character n-grams scaled by log-count ratios.

Features are the hashed character n-grams present in a text. Each is scaled by
the naive Bayes log ratio of its frequency in toxic and other texts; a
logistic regression is then fitted on the scaled features. N-grams whose
frequencies do not differ clearly get no weight, so long harmless texts do
not add up noise, and scoring keeps only the few n-grams that carry weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.labels import balanced_sample, held_out
from reelmine.llm.words import blocks

SIZES = (3, 4, 5, 6)
BITS = 20


def char_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: hashed n-grams of all texts, and the number of the text each starts in.

    Texts are lower-cased and framed by blanks; no n-gram spans two texts.
    """
    framed = [f" {t.lower()} " for t in texts]
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    ends = np.cumsum(lengths)
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    h = codes.copy()
    for n in range(2, max(SIZES) + 1):
        h = h[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in SIZES and len(h):
            mixed = ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(n)) * np.uint32(0x9E3779B1)
            whole = np.ones(len(h), bool)
            for back in range(1, n):
                cut = ends - back
                whole[cut[(cut >= 0) & (cut < len(h))]] = False
            yield mixed >> np.uint32(32 - BITS), np.where(whole, owner[: len(h)], -1)


def packed(grams: np.ndarray) -> bytes:
    """Sorted distinct n-grams in compressed form: about a byte and a half each."""
    return zlib.compress(np.diff(grams, prepend=np.uint32(0)).astype("<u4").tobytes(), 1)


def unpacked(grams: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(grams), "<u4"), dtype=np.int64)


def present_ngrams(texts: list[str]) -> list[bytes]:
    """The distinct hashed n-grams of each text, packed."""
    out = []
    for t in texts:
        found = [g[o >= 0] for g, o in char_ngrams([t])]
        out.append(packed(np.unique(np.concatenate(found)) if found else np.empty(0, np.uint32)))
    return out


@dataclass
class NgramModel:
    """``weights`` by hashed n-gram (0 for most) and the intercept."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for start, end in blocks(texts):
            pairs = []
            for grams, owner in char_ngrams(texts[start:end]):
                at = np.flatnonzero(self.weights[grams])
                at = at[owner[at] >= 0]
                pairs.append(owner[at].astype(np.int64) << BITS | grams[at])
            pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
            total[start:end] += np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], end - start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_ngram_model(grams: list[bytes], labels: np.ndarray, shares: tuple[float, float] | None = None, smoothing: float = 1.0, least_z: float = 5.0, ridge: float = 1e-4, steps: int = 400) -> NgramModel:
    """Fit on the packed n-grams of labelled texts (``labels``: 1 for toxic).

    N-grams count only where the shares of toxic and other texts holding them
    differ by ``least_z`` standard errors. ``shares`` are the shares of the two
    labels that the scores should assume, where the given texts hold others.
    With one class only, every text gets the smoothed share of toxic texts.
    """
    size, labels = 1 << BITS, np.asarray(labels, float)
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    prior = np.log((n1 + 0.5) / (n0 + 0.5))
    weights = np.zeros(size, np.float32)
    if not n1 or not n0:
        return NgramModel(weights, float(prior))
    weight = np.ones(len(labels))
    if shares:
        weight = np.where(labels == 1, shares[1] / n1, shares[0] / n0) * len(labels) / sum(shares)
        prior = np.log(shares[1] / shares[0])
    toxic, other = np.zeros(size), np.zeros(size)
    for g, y in zip(grams, labels):
        (toxic if y else other)[unpacked(g)] += 1
    p, q, share = toxic / n1, other / n0, (toxic + other) / len(labels)
    z = (p - q) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
    kept = np.flatnonzero((np.abs(z) >= least_z) & (toxic + other >= 4))
    if not len(kept):
        return NgramModel(weights, float(prior))
    ratio = np.log((toxic[kept] + smoothing) / (n1 + 2 * smoothing)) - np.log((other[kept] + smoothing) / (n0 + 2 * smoothing))
    column = np.full(size, -1, np.int32)
    column[kept] = np.arange(len(kept))
    cols = [c[c >= 0] for c in (column[unpacked(g)] for g in grams)]
    row, col = np.repeat(np.arange(len(cols), dtype=np.int32), [len(c) for c in cols]), np.concatenate(cols)
    value = ratio[col]
    forward = lambda w: np.bincount(row, value * w[col], len(labels))
    back = lambda e: np.bincount(col, value * e[row], len(kept)) / len(labels)
    # The largest curvature of the loss, by power iteration, bounds the step.
    v = np.ones(len(kept))
    for _ in range(15):
        v = back(forward(v / np.linalg.norm(v)))
    step = 1 / (weight.max() * (np.linalg.norm(v) / 2 + 1) + ridge)
    w = ahead = np.zeros(len(kept))
    b = ahead_b = prior
    for t in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(forward(ahead) + ahead_b, -30, 30))) - labels)
        new_w, new_b = ahead - step * (back(error) + ridge * ahead), ahead_b - step * error.mean()
        ahead, ahead_b = new_w + t / (t + 3) * (new_w - w), new_b + t / (t + 3) * (new_b - b)
        w, b = new_w, new_b
    weights[kept] = w * ratio
    return NgramModel(weights, float(b))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> NgramModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic): at most ``max_rows`` rows of each label.

    The rows are chosen by a hash of their id; the true shares of the labels
    are counted over all rows and set the scores' level.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "grams": present_ngrams(b["text"].tolist())})

    sample, shares = balanced_sample(docs, labels, "toxic", max_rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, found = [], []
        for b in batches:
            grams += b["grams"].tolist()
            found += b["label"].tolist()
        model = fit_ngram_model(grams, np.array(found, int), shares if all(shares) else None)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # The sample has a fixed size; one task fits it, and the driver gets the weights alone.
    row = sample.mapInPandas(features, "label int, grams binary").repartition(1).mapInPandas(fit, "weights binary, bias double").first()
    return NgramModel(np.frombuffer(row["weights"], np.float32), row["bias"]) if row else fit_ngram_model([], np.empty(0, int))


def score_toxicity(docs: DataFrame, model: NgramModel, name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 of every whole text in column ``name``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
