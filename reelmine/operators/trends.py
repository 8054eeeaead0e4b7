"""Genre and period trends: rating counts, sums, means and best movies.

Ratings are reduced to one row per (movie, period) before any genre fan-out,
so the join to the catalog sees a few rows per movie however skewed the
ratings are, and the genre fan-out multiplies aggregates instead of rating
rows. A genre label that appears twice for a movie (in one list or in a
repeated catalog row) counts twice, as the catalog states it twice.

Ratings may carry the rating time as ``rated_epoch`` (epoch seconds) or as
``ts`` (a UTC ``TIMESTAMP_NTZ``, as the text reader yields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmine.functions.text import utf16_key
from reelmine.functions.time import MAX_EPOCH, MIN_EPOCH, epoch_to_ts, period_of_ts
from reelmine.operators.joins import dealt_by, lookup_join
from reelmine.operators.ranking import ranked


def rating_time(ratings: DataFrame) -> Column:
    """The UTC NTZ timestamp of each rating, from ``rated_epoch`` or ``ts``."""
    if "rated_epoch" in ratings.columns:
        return epoch_to_ts("rated_epoch")
    return F.col("ts")


def with_period(ratings: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Add ``period``: the start year of the rating's ``years``-long period."""
    return ratings.withColumn("period", period_of_ts(rating_time(ratings), years, tz))


def known_time(ratings: DataFrame) -> Column:
    """Rows whose rating time is known and representable.

    Stated on ``rated_epoch`` itself when present, so the scan can skip
    row groups with it (``IsNotNull`` and range filters are pushed down).
    """
    if "rated_epoch" in ratings.columns:
        return F.col("rated_epoch").between(MIN_EPOCH, MAX_EPOCH)
    return F.col("ts").isNotNull()


def _stats(ratings: DataFrame, rated_only: bool, years: int, tz: str) -> DataFrame:
    r = ratings.filter(known_time(ratings)).select("movie_id", "rating", rating_time(ratings).alias("_ts"))
    cond = F.col("movie_id").isNotNull()
    if rated_only:
        cond = cond & F.col("rating").isNotNull()
    return (
        r.filter(cond)
        .select("movie_id", "rating", period_of_ts("_ts", years, tz).alias("period"))
        .groupBy("movie_id", "period")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )


def item_period_stats(ratings: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Rating rows and rating sum per (movie_id, period).

    Every row with a movie and a time counts, repeats and re-ratings
    included; ``rating_sum`` adds the non-null ratings (null if all are null).
    """
    return _stats(ratings, False, years, tz).select("movie_id", "period", "n_ratings", "rating_sum")


def rated_item_period_stats(ratings: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Like :func:`item_period_stats`, over rows with a non-null rating only."""
    return _stats(ratings, True, years, tz).select("movie_id", "period", "n_ratings", "rating_sum")


def explode_genres(genres: DataFrame) -> DataFrame:
    """One (movie_id, genre) row per label occurrence, exactly as stored."""
    return genres.select("movie_id", F.explode("genres").alias("genre"))


def genre_occurrences(genres: DataFrame) -> DataFrame:
    """(movie_id, genre, n_occ): how often the catalog lists a label for a movie.

    Collapsing repeats into a weight keeps the genre fan-out to one row per
    distinct label while still counting repeats.
    """
    return (
        explode_genres(genres)
        .filter(F.col("genre").isNotNull())
        .groupBy("movie_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_occ"))
    )


def with_genres(stats: DataFrame, genres: DataFrame) -> DataFrame:
    """Fan per-movie rows out to every genre occurrence of the movie (inner join)."""
    return stats.join(explode_genres(genres).filter(F.col("genre").isNotNull()), "movie_id")


def genre_period_counts(ratings: DataFrame, genres: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Ratings per (genre, period); a rating counts once per genre occurrence."""
    stats = item_period_stats(ratings, years, tz)
    return (
        stats.join(genre_occurrences(genres), "movie_id")
        .groupBy("genre", "period")
        .agg(F.sum(F.col("n_ratings") * F.col("n_occ")).alias("n_ratings"))
    )


def genre_period_mean_ratings(ratings: DataFrame, genres: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Count and mean of non-null ratings per (genre, period), per genre occurrence."""
    stats = rated_item_period_stats(ratings, years, tz)
    return (
        stats.join(genre_occurrences(genres), "movie_id")
        .groupBy("genre", "period")
        .agg(
            F.sum(F.col("n_ratings") * F.col("n_occ")).alias("n_ratings"),
            F.sum(F.col("rating_sum") * F.col("n_occ")).alias("rating_sum"),
        )
        .select("genre", "period", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))
    )


def genre_period_rating_histogram(ratings: DataFrame, genres: DataFrame, years: int = 3, tz: str = "UTC") -> DataFrame:
    """How often each rating value was given per (genre, period), per genre occurrence.

    Rows are counted per movie, period and value before the genre join.
    """
    r = with_period(ratings, years, tz).filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("period").isNotNull()
    )
    counts = r.groupBy("movie_id", "period", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(genre_occurrences(genres), "movie_id")
        .groupBy("genre", "period", "rating")
        .agg(F.sum(F.col("n") * F.col("n_occ")).alias("n_ratings"))
    )


def resolve_titles(titles: DataFrame) -> DataFrame:
    """One title per movie: its smallest non-empty title in UTF-16 order.

    Blank-only titles count as non-empty; null and empty ones are ignored.
    """
    return (
        titles.filter(F.col("title").isNotNull() & (F.col("title") != ""))
        .groupBy("movie_id")
        .agg(F.min_by("title", utf16_key("title")).alias("title"))
    )


def item_genre_period_stats(
    ratings: DataFrame, genres: DataFrame, titles: DataFrame, years: int = 3, tz: str = "UTC"
) -> DataFrame:
    """Rating sum, count and mean per (genre, period, titled movie).

    Only movies with a usable title (see :func:`resolve_titles`) and genres
    take part. A label listed twice doubles the movie's sum and count in that
    genre. The mean is taken before that, so that a movie has exactly the same
    mean under all its labels.
    """
    stats = rated_item_period_stats(ratings, years, tz).join(resolve_titles(titles), "movie_id")
    return stats.join(genre_occurrences(genres), "movie_id").select(
        "genre",
        "period",
        "movie_id",
        "title",
        (F.col("rating_sum") * F.col("n_occ")).alias("rating_sum"),
        (F.col("n_ratings") * F.col("n_occ")).alias("n_ratings"),
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
    )


def _id_order(df: DataFrame, col: str) -> list[Column]:
    if isinstance(df.schema[col].dataType, StringType):
        return [F.col(col).try_cast("bigint").asc_nulls_last(), F.col(col)]
    return [F.col(col)]


def _best_first(stats: DataFrame) -> list[Column]:
    """The order that puts the best-rated movie first."""
    return [F.col("avg_rating").desc(), utf16_key("title"), *_id_order(stats, "movie_id")]


def ranked_movies(stats: DataFrame) -> DataFrame:
    """Rank the movies of each (genre, period) cell by mean rating.

    Order: higher mean, then smaller title in UTF-16 order, then smaller id.
    Means are compared exactly, never rounded. Ranks are 1..n with no gaps.
    A cell is sorted by several tasks, since it grows with the catalog.
    """
    means = stats.select("genre", "period", "movie_id", "title", "n_ratings", "avg_rating")
    return ranked(means, ["genre", "period"], _best_first(stats))


def top_rated(stats: DataFrame) -> DataFrame:
    """The best movie of each (genre, period) cell, in the order of :func:`ranked_movies`.

    ``rank == 1`` over a row-number window lets Spark cut each cell to its
    best row before the shuffle (a window group limit).
    """
    best = stats.withColumn("rank", F.row_number().over(Window.partitionBy("genre", "period").orderBy(*_best_first(stats))))
    return best.filter(F.col("rank") == 1).select(
        "period", "genre", "avg_rating", "movie_id", "title"
    )


def user_genre_counts(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Rating rows per (user, genre), each counted once per genre occurrence."""
    per_movie = (
        dealt_by(ratings.filter(F.col("movie_id").isNotNull()), "user_id")
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        lookup_join(per_movie, genre_occurrences(genres), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum(F.col("n") * F.col("n_occ")).alias("n_ratings"))
    )


def top_rated_by_genre_period(
    ratings: DataFrame, genres: DataFrame, titles: DataFrame, years: int = 3, tz: str = "UTC"
) -> DataFrame:
    """The titled movie with the highest mean rating in each (genre, period).

    No minimum rating count; ties as in :func:`ranked_movies`.
    """
    return top_rated(item_genre_period_stats(ratings, genres, titles, years, tz))


def winner_revisions(ratings: DataFrame, genres: DataFrame, titles: DataFrame, years: int = 3) -> DataFrame:
    """The winner of each (genre, period) as known when the period closed, and as known now.

    A period closes with its last year (UTC). The first winner comes from the
    ratings received by then, the final one from all; ``changed`` tells whether
    they are different movies or there was no first one. Both states are summed
    in one pass over the ratings, and both winners picked in one window.
    """
    in_time = F.year("received_at") < F.col("period") + years
    rated = with_period(ratings.filter(known_time(ratings)), years).filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    stats = rated.groupBy("movie_id", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("sum"),
        F.count(F.when(in_time, 1)).alias("n_first"),
        F.sum(F.when(in_time, F.col("rating"))).alias("sum_first"),
    )
    cells = stats.join(resolve_titles(titles), "movie_id").join(genre_occurrences(genres), "movie_id")
    states = F.array(
        *(
            F.struct(F.lit(final).alias("final"), F.try_divide(F.col(total), F.col(n)).alias("avg_rating"))
            for final, total, n in ((False, "sum_first", "n_first"), (True, "sum", "n"))
        )
    )
    known = cells.select("genre", "period", "movie_id", "title", F.inline(states)).filter(F.col("avg_rating").isNotNull())
    place = F.row_number().over(Window.partitionBy("genre", "period", "final").orderBy(*_best_first(known)))
    best = known.withColumn("place", place).filter(F.col("place") == 1)

    def winner(column: str, final: bool) -> Column:
        return F.max(F.when(F.col("final") == final, F.col(column)))

    pairs = best.groupBy("genre", "period").agg(
        winner("movie_id", False).alias("first_movie_id"),
        winner("avg_rating", False).alias("first_avg_rating"),
        winner("movie_id", True).alias("movie_id"),
        winner("avg_rating", True).alias("avg_rating"),
    )
    return pairs.withColumn("changed", ~F.col("first_movie_id").eqNullSafe(F.col("movie_id")))
