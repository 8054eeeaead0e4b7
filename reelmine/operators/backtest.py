"""Suggestions judged by what users rated later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.joins import lookup_join
from reelmine.operators.ranking import ranked
from reelmine.operators.rules import recommend_from_rules


def popular_unrated(user_movies: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, movie_id, rank): the ``n`` movies rated by most users that each of ``users`` has not rated.

    ``user_movies`` holds distinct (user_id, movie_id) rows; ties go to the
    smaller id. Movies are numbered by popularity. A user with r movies misses
    at least n of the first n + r numbers, so the list is read off the gaps
    between the user's own numbers, and no user meets the whole catalog.
    """
    raters = user_movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    places = ranked(raters, [], [F.col("raters").desc(), F.col("movie_id")], "place").select("movie_id", "place")
    own = lookup_join(user_movies.join(users, "user_id", "left_semi"), places, "movie_id")
    gaps = own.groupBy("user_id").agg(F.collect_list("place").alias("own")).select(
        "user_id", F.posexplode(F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + n), "own"), 1, n)).alias("i", "place")
    )
    return lookup_join(gaps, places, "place").select("user_id", "movie_id", (F.col("i") + 1).alias("rank"))


def hits_by_rank(rule_lists: DataFrame, popular_lists: DataFrame, later: DataFrame) -> DataFrame:
    """For each rank, how many users' lists reach it, and how many have a ``later`` (user_id, movie_id) there."""
    cols = ["user_id", "movie_id", "rank"]
    lists = rule_lists.select(*cols, F.lit(True).alias("rule")).unionByName(popular_lists.select(*cols, F.lit(False).alias("rule")))
    judged = lists.join(later.select("user_id", "movie_id", F.lit(True).alias("hit")), ["user_id", "movie_id"], "left")

    def count(rule: bool, hit: bool):
        return F.count(F.when((F.col("rule") == rule) & (F.col("hit") if hit else F.lit(True)), 1))

    return judged.groupBy("rank").agg(
        count(True, False).alias("n_rule"),
        count(True, True).alias("rule_hits"),
        count(False, False).alias("n_popular"),
        count(False, True).alias("popular_hits"),
    )


def backtest(earlier: DataFrame, later: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Hits of rule-based and of popular suggestions, rank by rank.

    ``earlier`` and ``later`` hold distinct (user_id, movie_id) rows and
    ``rules`` come from the earlier ones. Users with movies in both are judged;
    a later movie counts if the user had not rated it before.
    """
    new = later.join(earlier, ["user_id", "movie_id"], "left_anti")
    users = new.select("user_id").distinct().join(earlier, "user_id", "left_semi")
    suggested = recommend_from_rules(earlier.join(users, "user_id", "left_semi"), rules, n)
    return hits_by_rank(suggested, popular_unrated(earlier, users, n), new)
