"""Ordered patterns: which movies users rate one after another.

Patterns grow by one movie per round. For each user who follows a pattern, the
movies rated later are kept beside it; those are the only ones that can
continue it. A user has one time per movie, so nothing has to be tried twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.baskets import ROW, position_tails
from reelmine.operators.itemsets import containing_baskets
from reelmine.operators.joins import fits_broadcast, lookup_join
from reelmine.session import new_run_dir


def first_times(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, t): when each user first rated each movie, in epoch seconds."""
    known = ratings.filter(F.col("movie_id").isNotNull() & F.col("rated_epoch").isNotNull())
    return known.groupBy("user_id", "movie_id").agg(F.min("rated_epoch").alias("t"))


def rating_order_patterns(times: DataFrame, min_users: int) -> DataFrame:
    """Patterns of two or more movies that at least ``min_users`` users rated in that order.

    ``times`` comes from :func:`first_times`; times must rise strictly along a
    pattern, and other movies may lie between. Returns size, movie_ids,
    n_users and n_raters, the users who rated all its movies in whatever order.
    """
    spark, run = times.sparkSession, new_run_dir(times.sparkSession, "rating_order_patterns")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    raters = times.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_users)
    common = saved(lookup_join(times, saved(raters.select("movie_id"), "movies"), "movie_id", "left_semi"), "times")
    users = common.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("t", "movie_id"))).alias("items"))
    later = lambda rest, t: F.filter(rest, lambda x: x["t"] > t)
    # Rows are (pattern, rest): a user who follows the pattern, with what the user rated after it.
    rows = position_tails(users, keep=[ROW]).select(F.col("item_a.movie_id").alias("pattern"), later("tail", F.col("item_a.t")).alias("rest"))
    rows = rows.filter(F.size("rest") > 0)
    patterns = raters.select(F.col("movie_id").alias("pattern"), F.array("movie_id").alias("movie_ids"))
    levels: list[DataFrame] = []
    while True:
        counts = rows.select("pattern", F.explode("rest.movie_id").alias("next")).groupBy("pattern", "next").agg(F.count(F.lit(1)).alias("n_users"))
        grown = counts.filter(F.col("n_users") >= min_users).join(patterns, "pattern")
        grown = grown.select("pattern", "next", "n_users", F.concat("movie_ids", F.array("next")).alias("movie_ids"), F.monotonically_increasing_id().alias("id"))
        n = len(levels) + 2
        grown = saved(grown, f"patterns_{n}")
        if grown.isEmpty():
            break
        levels.append(grown.select(F.lit(n).alias("size"), "movie_ids", "n_users"))
        keys = grown.select("pattern", "next", "id")
        keys = F.broadcast(keys) if fits_broadcast(keys) else keys
        steps = rows.select("pattern", "rest", F.posexplode("rest").alias("i", "x")).withColumn("next", F.col("x.movie_id"))
        after = later(F.slice("rest", F.col("i") + 2, F.size("rest")), F.col("x.t"))
        rows = saved(steps.join(keys, ["pattern", "next"]).select(F.col("id").alias("pattern"), after.alias("rest")).filter(F.size("rest") > 0), f"rows_{n}")
        patterns = grown.select(F.col("id").alias("pattern"), "movie_ids")
    if not levels:
        return times.limit(0).select(F.lit(0).alias("size"), F.array("movie_id").alias("movie_ids"), F.col("t").alias("n_users"), F.col("t").alias("n_raters"))
    found = reduce(DataFrame.unionByName, levels)
    # Orders of the same movies share their raters, who are counted once per set.
    sets = saved(found.select(F.array_sort("movie_ids").alias("itemset")).distinct().withColumn("set_id", F.monotonically_increasing_id()), "sets")
    support = containing_baskets(common.select("user_id", F.col("movie_id").alias("item")), sets).select("set_id", F.col("support").alias("n_raters"))
    known = sets.join(support, "set_id").select("itemset", "n_raters")
    return found.withColumn("itemset", F.array_sort("movie_ids")).join(known, "itemset").select("size", "movie_ids", "n_users", "n_raters")
