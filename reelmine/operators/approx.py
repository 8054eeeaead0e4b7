"""Sketch-based and sampled summaries with stated error bounds.

Each summary keeps a small, mergeable state per group (HyperLogLog
registers, counts), so partial aggregation shrinks the
shuffle to a few bytes per group and partition whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.operators.baskets import as_baskets, frequent_items, position_tails, prune_baskets, user_baskets
from reelmine.operators.trends import genre_occurrences, with_period


def approx_distinct_raters(ratings: DataFrame, genres: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct raters per (genre, period) from mergeable HyperLogLog sketches.

    Users are sketched once per (movie, period), before the genre join, and
    the sketches of a genre's movies are merged: no rating row is copied per
    genre. With 2^14 registers the relative standard error is below 1%, and
    small sketches keep the users' hashes themselves, so they count exactly.
    """
    r = with_period(ratings.select("user_id", "movie_id", "rated_epoch")).filter(
        F.col("movie_id").isNotNull() & F.col("period").isNotNull()
    )
    users = r.groupBy("movie_id", "period").agg(F.hll_sketch_agg("user_id", F.lit(lg_k)).alias("users"))
    labels = genre_occurrences(genres).select("movie_id", "genre")
    return (
        users.join(labels, "movie_id")
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("bigint").alias("n_users"))
    )


def heavy_hitters(ratings: DataFrame, phi: float = 0.01) -> DataFrame:
    """Movies with at least ``phi`` of all rating rows (non-null movies).

    Counts are exact: the per-movie count is a partial aggregation whose
    shuffle holds one row per movie and partition, which is as small as a
    frequency sketch's state, and exact counts meet any error bound.
    """
    rows = ratings.filter(F.col("movie_id").isNotNull())
    counts = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_ratings"))
    # The total is a scalar subquery: computed once, then compared per movie.
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_ratings") >= total * phi).select("movie_id", "est_ratings")


def median_rating(histogram: DataFrame) -> DataFrame:
    """The lower median rating of each (genre, period) of a rating histogram.

    The ratings' counts are added up in ascending order; the median is the
    first rating whose running total reaches half of the cell. A cell has one
    row per distinct rating value, however many ratings there are.
    """
    cell = Window.partitionBy("genre", "period")
    upto = F.sum("n_ratings").over(cell.orderBy("rating"))
    reached = histogram.withColumns({"upto": upto, "n": F.sum("n_ratings").over(cell)}).filter(F.col("upto") * 2 >= F.col("n"))
    return reached.groupBy("genre", "period").agg(F.min("rating").alias("median_rating"))


def sample_fraction(n_users: int, min_share: float, rel_error: float = 0.1, z: float = 4.0) -> float:
    """Fraction of baskets to sample so a pair at 0.8 of the threshold share is
    counted within ``rel_error`` at ``z`` standard deviations."""
    need = (z / rel_error) ** 2 / max(1e-9, 0.8 * min_share * n_users)
    return min(1.0, need)


def approx_frequent_pairs(
    ratings: DataFrame, min_share: float = 0.05, seed: int = 17, fraction: float | None = None
) -> DataFrame:
    """Movie pairs rated together by at least ``min_share`` of all users, from a sample.

    Users are sampled by a hash of their id (so a retried task samples the
    same users), pairs are counted in the sampled baskets and scaled up by
    the sampling fraction. The fraction is chosen from the number of users so
    estimates are within 10% at four standard deviations; small inputs are
    counted in full. ``fraction`` overrides the chosen fraction.

    A pair is never rated by more users than either of its movies, and pairs
    below 0.8 of the threshold must not be reported, so movies rated by
    fewer users than that are dropped before pairing (their exact user
    counts are cheap to get); only popular movies are paired.
    """
    baskets = as_baskets(user_baskets(ratings.select("user_id", "movie_id")))
    n_users = baskets.count()
    p = sample_fraction(n_users, min_share) if fraction is None else min(1.0, max(fraction, 1e-9))
    popular = frequent_items(baskets, max(1, math.ceil(0.8 * min_share * n_users)))
    if p < 1.0:
        u = (F.xxhash64(F.col("user_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
        baskets = baskets.filter(u < p)
    baskets = prune_baskets(baskets, popular)
    first = position_tails(baskets).select(F.col("item_a").alias("a"), "tail")
    counts = first.select("a", F.explode("tail").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    est = F.round(F.col("n") / p).cast("bigint")
    return (
        counts.select(F.col("a").alias("movie_a"), F.col("b").alias("movie_b"), est.alias("est_support"))
        .filter(F.col("est_support") >= min_share * n_users)
    )
