"""Parquet tables of a data folder: one ``<name>.parquet`` file or folder each.

Readers select only the columns a job needs, so the scan's ``ReadSchema``
stays narrow, and filters placed on the result are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
MOVIE_TITLES = "movie_titles"
MOVIE_GENRES = "movie_genres"
RATING_LINES = "rating_lines"
BASKET_LINES = "basket_lines"
BUNDLES = "bundles"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping ``columns`` if given."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Rating events: user_id, movie_id, rating, rated_epoch, received_at."""
    return read_table(spark, data_dir, RATINGS, *columns)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog genre rows: movie_id, genres (array of labels)."""
    return read_table(spark, data_dir, MOVIE_GENRES, "movie_id", "genres")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog title rows: movie_id, title (raw text)."""
    return read_table(spark, data_dir, MOVIE_TITLES, "movie_id", "title")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating file lines: line_id, file_name, line_no, line."""
    return read_table(spark, data_dir, RATING_LINES)


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw basket export lines: line_id, file_name, line."""
    return read_table(spark, data_dir, BASKET_LINES)


def bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movie sets: bundle_id, bundle_name, movie_ids, created_at."""
    return read_table(spark, data_dir, BUNDLES)
