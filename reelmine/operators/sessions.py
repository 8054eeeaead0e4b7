"""Rating sessions: a user's ratings between long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def rating_events(ratings: DataFrame) -> DataFrame:
    """(user_id, events): each user's distinct (rated_epoch, movie_id) pairs, in any order.

    Rows without a movie or a time are ignored.
    """
    known = ratings.filter(F.col("movie_id").isNotNull() & F.col("rated_epoch").isNotNull())
    return known.groupBy("user_id").agg(F.collect_set(F.struct("rated_epoch", "movie_id")).alias("events"))


def split_sessions(users: DataFrame, gap_days: float = 7) -> DataFrame:
    """(user_id, sessions) of :func:`rating_events` rows, in order of time.

    A rating more than ``gap_days`` after the one before it starts a new
    session. Each has started, ended, movie_ids (distinct, ascending) and n_items.
    """
    gap = int(gap_days * SECONDS_PER_DAY)
    ordered = users.select("user_id", F.sort_array("events").alias("e"))
    pause = lambda i: F.get("e.rated_epoch", i) - F.get("e.rated_epoch", i - 1) > gap
    starts = F.filter(F.sequence(F.lit(0), F.size("e") - 1), lambda i: (i == 0) | pause(i))
    cut = ordered.withColumn("starts", starts).withColumn("ends", F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("e"))))
    parts = F.transform(F.arrays_zip("starts", "ends"), lambda p: F.slice("e", p["starts"] + 1, p["ends"] - p["starts"]))

    def session(part):
        times, movies = part["rated_epoch"], F.array_sort(F.array_distinct(part["movie_id"]))
        return F.struct(
            F.element_at(times, 1).alias("started"), F.element_at(times, -1).alias("ended"), movies.alias("movie_ids"), F.size(movies).alias("n_items")
        )

    return cut.select("user_id", F.transform(parts, session).alias("sessions"))


def rating_sessions(ratings: DataFrame, gap_days: float = 7) -> DataFrame:
    """One row per session: user_id, started, ended, movie_ids, n_items."""
    return split_sessions(rating_events(ratings), gap_days).select("user_id", F.inline("sessions"))
