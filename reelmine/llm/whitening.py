"""Whitening of embedding vectors: leading components with variance one and no correlation.

Spark sums the entries of each dimension, then the products of the centred
entries: every task keeps one square matrix, whatever its number of rows. The
matrix has a fixed size, so its eigenvectors are found on the driver and sent
back with the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.eigen import leading_eigenpairs
from reelmine.llm.saved import saved


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: from ``n`` vectors, their sum, and the components with their variances."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance over all dimensions."""
        return (self.variances / self.total_variance).tolist() if self.total_variance else []


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has entries, and has no null, NaN or infinite one."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def dimension_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """How many vectors have the commonest length (the larger of two as common), and the sum of each of its dimensions.

    Whole numbers are summed exactly.
    """
    entries = vectors.select(F.size(column).alias("length"), F.posexplode(column).alias("at", "x"))
    sums = entries.groupBy("length", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum")).collect()
    if not sums:
        return 0, []
    n, length = max((r["n"], r["length"]) for r in sums)
    return n, [r["sum"] for r in sorted(sums, key=lambda r: r["at"]) if r["length"] == length]


def covariance(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """The covariance of the vectors as long as ``centre``, which lies at their mean; the divisor is their number."""
    d = len(centre)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((d + 1, d + 1))
        for b in batches:
            if len(b):
                # The column of ones adds the number of rows and what rounding left of the mean.
                x = np.column_stack([np.stack(b["x"]) - centre, np.ones(len(b))])
                total += x.T @ x
        if total[d, d]:
            yield pd.DataFrame({"i": np.arange(d + 1), "row": list(total)})

    rows = vectors.where(F.size(column) == d).select(F.col(column).cast("array<double>").alias("x"))
    cells = rows.mapInPandas(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    sums = np.zeros((d + 1, d + 1))
    for r in cells.groupBy("i", "j").agg(F.sum("x").alias("x")).toLocalIterator():
        sums[r["i"], r["j"]] = r["x"]
    if not sums[d, d]:
        return np.zeros((d, d))
    rest = sums[:d, d] / sums[d, d]
    return sums[:d, :d] / sums[d, d] - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Learn the leading components of ``column``, an array of numbers without nulls, from all rows.

    Vectors of another length than the commonest play no part. Directions
    without variance, as when all vectors are equal, give no component, so
    there can be fewer than asked for; an empty table gives none.
    """
    n, sums = dimension_sums(vectors, column)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    spread = covariance(vectors, column, np.array([s / n for s in sums]))
    values, rows = leading_eigenpairs(spread, components)
    total = float(np.trace(spread))
    real = values > total * len(sums) * np.finfo(float).eps * 16
    return Whitening(n, sums, rows[real], values[real], total)


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened components of ``column`` as an array ``name``, which replaces a column of that name.

    Null for a null vector or one of another length than the model's.
    """
    centre = np.array([s / model.n for s in model.sums]) if model.n else np.zeros(0)
    weights = (model.components / np.sqrt(model.variances)[:, None]).T if len(model.variances) else np.zeros((len(centre), 0))

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            fits = np.array([v is not None and len(v) == len(centre) for v in x], bool)
            out = np.full(len(x), None, object)
            if fits.any():
                rows = (np.stack(x[fits]) - centre) @ weights
                for i, row in zip(np.flatnonzero(fits), rows):
                    out[i] = row
            yield pd.Series(out)

    return vectors.withColumn(name, project(F.col(column).cast("array<double>")))


def deviations(vectors: DataFrame, column: str, model: Whitening, name: str) -> DataFrame:
    """``vectors`` with the exact sum of (n * x - sum)^2 over the dimensions of a whole-number vector.

    This is the squared distance to the mean, times n^2, without rounding; null where it exceeds a long.
    """
    sums = np.array(model.sums, np.int64)

    @F.pandas_udf("long")
    def squares(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype="Int64")
        rows = np.stack(x)
        apart = rows * model.n - sums
        fits = ((rows.astype(float) * model.n - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pd.Series((apart * apart).sum(axis=1), dtype="Int64").where(fits)

    return vectors.withColumn(name, squares(column))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """The whitened components of all embeddings, one row per embedding and component.

    Entries are taken as whole numbers, 1024 to a unit and moved up by 100,000,
    so that sums and distances to the mean are exact; beyond 10^9 units they
    count as 10^9. ``identity_error`` tells how far the result's own covariance
    is from the identity.
    """
    table = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    within = lambda c: F.greatest(F.least(c.cast("double"), F.lit(1e9)), F.lit(-1e9))
    steps = F.transform("embedding", lambda c: F.floor(within(c) * 1024) + 100000)
    vectors = table.select("vec_id", steps.alias("x"))
    model = fit_whitening(vectors, "x", components)
    used = vectors.where(F.size("x") == len(model.sums))
    done = saved(whiten(deviations(used, "x", model, "deviation"), "x", model).drop("x"), "whitened")
    k = len(model.variances)
    error = float(np.abs(covariance(done, "whitened", np.zeros(k)) - np.eye(k)).max()) if k else 0.0
    share = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
