"""Genre and period jobs over a folder of tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs whose result is a deliverable table or text export write it
to a new folder under the shared work folder and return what they wrote.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import java_double_text, utf16_key
from reelmine.operators import trends as tr
from reelmine.plans.common import SQL_GENRES, SQL_PERIOD, SQL_TITLES, exported_lines, saved_table
from reelmine.sources import tables as tb


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.ratings(spark, data_dir, "user_id", "movie_id", "rating", "rated_epoch")


def genre_period_counts(spark: SparkSession, data_dir: str, years: int = 3, tz: str = "UTC") -> DataFrame:
    """Ratings per genre and 3-year period, saved as a table."""
    df = tr.genre_period_counts(_ratings(spark, data_dir), tb.movie_genres(spark, data_dir), years, tz)
    return saved_table(spark, df, "genre_period_counts")


GENRE_PERIOD_COUNTS_SQL = f"""
WITH r AS (SELECT movie_id, {SQL_PERIOD} AS period FROM ratings
           WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL),
     g AS ({SQL_GENRES})
SELECT genre, period, CAST(count(*) AS BIGINT) AS n_ratings
FROM r JOIN g USING (movie_id) WHERE genre IS NOT NULL
GROUP BY genre, period
"""


def genre_period_counts_in_zone(
    spark: SparkSession, data_dir: str, tz: str = "America/New_York", years: int = 3
) -> DataFrame:
    """Genre and period counts with the calendar year taken in time zone ``tz``."""
    return tr.genre_period_counts(_ratings(spark, data_dir), tb.movie_genres(spark, data_dir), years, tz)


GENRE_PERIOD_COUNTS_IN_ZONE_SQL = """
WITH r AS (SELECT movie_id,
             CAST((year(timezone('America/New_York', to_timestamp(rated_epoch))) // 3) * 3 AS INTEGER) AS period
           FROM ratings WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL),
     g AS (SELECT movie_id, unnest(genres) AS genre FROM movie_genres)
SELECT genre, period, CAST(count(*) AS BIGINT) AS n_ratings
FROM r JOIN g USING (movie_id) WHERE genre IS NOT NULL
GROUP BY genre, period
"""


def item_period_stats(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Rating rows and rating sum per movie and period."""
    return tr.item_period_stats(_ratings(spark, data_dir), years)


ITEM_PERIOD_STATS_SQL = f"""
SELECT movie_id, {SQL_PERIOD} AS period, CAST(count(*) AS BIGINT) AS n_ratings, sum(rating) AS rating_sum
FROM ratings WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL
GROUP BY movie_id, period
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre label occurrence."""
    return tr.explode_genres(tb.movie_genres(spark, data_dir))


EXPLODE_GENRES_SQL = SQL_GENRES


def with_genres(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Per-movie period counts repeated for each genre occurrence of the movie."""
    stats = tr.item_period_stats(_ratings(spark, data_dir), years).select("movie_id", "period", "n_ratings")
    return tr.with_genres(stats, tb.movie_genres(spark, data_dir)).select(
        "movie_id", "period", "genre", "n_ratings"
    )


WITH_GENRES_SQL = f"""
WITH s AS (SELECT movie_id, {SQL_PERIOD} AS period, CAST(count(*) AS BIGINT) AS n_ratings
           FROM ratings WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY movie_id, period),
     g AS ({SQL_GENRES})
SELECT movie_id, period, genre, n_ratings FROM s JOIN g USING (movie_id) WHERE genre IS NOT NULL
"""


def genre_period_mean_ratings(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Mean of non-null ratings per genre and period."""
    return tr.genre_period_mean_ratings(_ratings(spark, data_dir), tb.movie_genres(spark, data_dir), years)


GENRE_PERIOD_MEAN_RATINGS_SQL = f"""
WITH r AS (SELECT movie_id, rating, {SQL_PERIOD} AS period FROM ratings
           WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL AND rating IS NOT NULL),
     g AS ({SQL_GENRES})
SELECT genre, period, CAST(count(*) AS BIGINT) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM r JOIN g USING (movie_id) WHERE genre IS NOT NULL
GROUP BY genre, period
"""


def genre_period_rating_histogram(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """How often each rating value was given per genre and period."""
    ratings = tb.ratings(spark, data_dir, "movie_id", "rating", "rated_epoch")
    return tr.genre_period_rating_histogram(ratings, tb.movie_genres(spark, data_dir), years)


GENRE_PERIOD_RATING_HISTOGRAM_SQL = f"""
SELECT genre, period, rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM (SELECT movie_id, rating, {SQL_PERIOD} AS period FROM ratings WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL) r
JOIN ({SQL_GENRES}) g USING (movie_id)
WHERE genre IS NOT NULL GROUP BY genre, period, rating
"""


def resolved_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display title per movie."""
    return tr.resolve_titles(tb.movie_titles(spark, data_dir))


RESOLVED_MOVIE_TITLES_SQL = SQL_TITLES


def _item_genre_stats(spark: SparkSession, data_dir: str, years: int) -> DataFrame:
    return tr.item_genre_period_stats(
        _ratings(spark, data_dir), tb.movie_genres(spark, data_dir), tb.movie_titles(spark, data_dir), years
    )


def item_genre_period_stats(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Rating sum and count per genre, period and titled movie."""
    return _item_genre_stats(spark, data_dir, years).drop("avg_rating")


_ITEM_GENRE_STATS_CTE = f"""
WITH r AS (SELECT movie_id, rating, {SQL_PERIOD} AS period FROM ratings
           WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL AND rating IS NOT NULL),
     g AS ({SQL_GENRES}),
     t AS ({SQL_TITLES}),
     s AS (SELECT genre, period, movie_id, title, sum(rating) AS rating_sum, CAST(count(*) AS BIGINT) AS n_ratings
           FROM r JOIN g USING (movie_id) JOIN t USING (movie_id) WHERE genre IS NOT NULL
           GROUP BY genre, period, movie_id, title)
"""

ITEM_GENRE_PERIOD_STATS_SQL = _ITEM_GENRE_STATS_CTE + "SELECT * FROM s"


def ranked_movies_by_genre_period(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Every titled movie of each genre and period, ranked by mean rating."""
    return tr.ranked_movies(_item_genre_stats(spark, data_dir, years))


RANKED_MOVIES_BY_GENRE_PERIOD_SQL = _ITEM_GENRE_STATS_CTE + """
SELECT genre, period, movie_id, title, n_ratings, rating_sum / n_ratings AS avg_rating,
       CAST(row_number() OVER (PARTITION BY genre, period
                               ORDER BY rating_sum / n_ratings DESC, title, movie_id) AS INTEGER) AS rank
FROM s
"""


def top_rated_by_genre_period(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """The best-rated titled movie of each genre and period, saved as a table."""
    df = tr.top_rated(_item_genre_stats(spark, data_dir, years))
    return saved_table(spark, df, "top_rated_by_genre_period")


TOP_RATED_BY_GENRE_PERIOD_SQL = f"""
SELECT period, genre, avg_rating, movie_id, title
FROM ({RANKED_MOVIES_BY_GENRE_PERIOD_SQL}) WHERE rank = 1
"""


def winner_revisions(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Genre and period winners as they stood when the period closed, and as they stand with all late ratings."""
    ratings = tb.ratings(spark, data_dir, "movie_id", "rating", "rated_epoch", "received_at")
    return tr.winner_revisions(ratings, tb.movie_genres(spark, data_dir), tb.movie_titles(spark, data_dir), years)


WINNER_REVISIONS_SQL = f"""
WITH r AS (SELECT movie_id, rating, {SQL_PERIOD} AS period, received_at FROM ratings
           WHERE movie_id IS NOT NULL AND rated_epoch IS NOT NULL AND rating IS NOT NULL),
     g AS (SELECT DISTINCT * FROM ({SQL_GENRES}) WHERE genre IS NOT NULL),
     t AS ({SQL_TITLES}),
     first AS (SELECT genre, period, movie_id, avg(rating) AS mean,
                      row_number() OVER (PARTITION BY genre, period ORDER BY avg(rating) DESC, title, movie_id) AS place
               FROM r JOIN g USING (movie_id) JOIN t USING (movie_id)
               WHERE received_at < make_timestamp(period + 3, 1, 1, 0, 0, 0) GROUP BY genre, period, movie_id, title)
SELECT w.genre, w.period, f.movie_id AS first_movie_id, f.mean AS first_avg_rating, w.movie_id, w.avg_rating,
       f.movie_id IS DISTINCT FROM w.movie_id AS changed
FROM ({TOP_RATED_BY_GENRE_PERIOD_SQL}) w
LEFT JOIN first f ON f.genre = w.genre AND f.period = w.period AND f.place = 1
"""


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per user and genre: a taste profile."""
    return tr.user_genre_counts(
        tb.ratings(spark, data_dir, "user_id", "movie_id"), tb.movie_genres(spark, data_dir)
    )


USER_GENRE_COUNTS_SQL = f"""
SELECT user_id, genre, CAST(count(*) AS BIGINT) AS n_ratings
FROM ratings JOIN ({SQL_GENRES}) g USING (movie_id)
WHERE genre IS NOT NULL
GROUP BY user_id, genre
"""


def export_genre_period_lines(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Genre counts written as ``genre,period,count`` lines in key order."""
    counts = tr.genre_period_counts(_ratings(spark, data_dir), tb.movie_genres(spark, data_dir), years)
    lines = counts.select(
        F.concat_ws(",", "genre", F.col("period").cast("string"), F.col("n_ratings").cast("string")).alias("line"),
        utf16_key(F.concat_ws("_", "genre", F.col("period").cast("string"))).alias("_key"),
    )
    return exported_lines(spark, lines, "export_genre_period_lines", [F.col("_key")])


EXPORT_GENRE_PERIOD_LINES_SQL = f"""
SELECT genre || ',' || CAST(period AS VARCHAR) || ',' || CAST(n_ratings AS VARCHAR) AS line
FROM ({GENRE_PERIOD_COUNTS_SQL})
"""


def export_winner_lines(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Per-genre winners written as ``period,genre,mean,movie,title`` lines."""
    winners = tr.top_rated(_item_genre_stats(spark, data_dir, years))
    lines = winners.select(
        F.concat_ws(
            ",",
            F.col("period").cast("string"),
            "genre",
            java_double_text("avg_rating"),
            F.col("movie_id").cast("string"),
            "title",
        ).alias("line"),
        utf16_key(F.concat_ws("_", "genre", F.col("period").cast("string"))).alias("_key"),
    )
    return exported_lines(spark, lines, "export_winner_lines", [F.col("_key")])
