"""Shared steps of the jobs: durable result tables and text exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.session import new_run_dir
from reelmine.sources.sinks import write_lines, write_table


def saved_table(spark: SparkSession, df: DataFrame, job: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table as read back.

    The table goes to ``path``, or to a new folder for ``job`` below the
    shared work folder. Reading the written table back cuts the lineage, so
    later use of the result never recomputes the job.
    """
    if path is None:
        if job is None:
            raise ValueError("give a job name or a path")
        path = new_run_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def exported_lines(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    order_by: list | None = None,
    path: str | None = None,
    compression: str = "none",
    ordered: bool = False,
) -> DataFrame:
    """Write the ``line`` column of ``df`` as text to a new folder; return its lines.

    They are in order if ``order_by`` is given, or if ``df`` is ``ordered`` already.
    """
    path = path or new_run_dir(spark, job)
    write_lines(df, path, "line", order_by, compression)
    lines = spark.read.text(path)
    if order_by or ordered:
        # Spark reads part files by size, so each is read by itself, in the order of their names.
        names = sorted((f.rsplit("/", 1)[1] for f in lines.inputFiles()), key=lambda name: (len(name), name))
        lines = reduce(DataFrame.unionByName, [spark.read.text(f"{path}/{name}") for name in names] or [lines])
    return lines.select(F.col("value").alias("line"))


# SQL fragments shared by the result statements of several jobs (DuckDB dialect,
# over views named like the tables).
SQL_PERIOD = "CAST((year(epoch_ms(rated_epoch * 1000)) // 3) * 3 AS INTEGER)"
SQL_GENRES = "SELECT movie_id, unnest(genres) AS genre FROM movie_genres"
SQL_TITLES = (
    "SELECT movie_id, min(title) AS title FROM movie_titles "
    "WHERE title IS NOT NULL AND title <> '' GROUP BY movie_id"
)

# Parsed basket lines: line_id, basket_id, items (DuckDB).
SQL_BASKETS = r"""
SELECT line_id, f[1] AS basket_id, f[2:] AS items
FROM (SELECT line_id, string_split(regexp_replace(body, ',+$', ''), ',') AS f
      FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS body FROM basket_lines)
      WHERE body <> '')
"""

# Distinct (user_id, movie_id) pairs of the ratings (DuckDB).
SQL_USER_MOVIES = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL"
