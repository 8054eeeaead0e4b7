"""Comma-separated text inputs: ratings, genres, titles, baskets and itemsets.

Each format has a ``parse_*`` function over a DataFrame with a ``line``
column (so the same parsing serves text files, tables of lines and streams)
and a ``read_*`` function that reads text files with ``spark.read.text``.
There are no quoting rules: a field is whatever lies between two commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import fields, strip_cr
from reelmine.functions.time import epoch_to_ts

# A finite decimal number and a whole number, each with optional surrounding
# blanks: the accepted forms of a rating and of epoch seconds.
DECIMAL_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*$"

# Reasons a rating line is rejected, in the order they are checked.
REJECT_REASONS = ("blank", "too_few_fields", "bad_rating", "bad_epoch")


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- ratings


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,epoch_seconds`` lines and mark the bad ones.

    Adds ``user_id`` and ``movie_id`` (exact text of fields 1 and 2), ``rating``,
    ``ts`` (UTC ``TIMESTAMP_NTZ``) and ``reason``: null for a valid line, else
    the first failed check of :data:`REJECT_REASONS`. Fields past the fourth
    are ignored. An epoch outside the years 1..9999 parses but has a null ts.
    """
    body = strip_cr("line")
    f = F.split(body, ",", -1)
    rating_txt = F.get(f, 2)
    epoch_txt = F.get(f, 3)
    epoch = F.trim(epoch_txt).try_cast("bigint")
    rating = F.trim(rating_txt).cast("double")
    reason = (
        F.when(body == "", F.lit("blank"))
        .when(F.size(f) < 4, F.lit("too_few_fields"))
        .when(~rating_txt.rlike(DECIMAL_PATTERN) | F.isnan(rating) | (F.abs(rating) == float("inf")), F.lit("bad_rating"))
        .when(~epoch_txt.rlike(INTEGER_PATTERN) | epoch.isNull(), F.lit("bad_epoch"))
    )
    valid = reason.isNull()
    return lines.select(
        "*",
        F.when(valid, F.get(f, 0)).alias("user_id"),
        F.when(valid, F.get(f, 1)).alias("movie_id"),
        F.when(valid, rating).alias("rating"),
        F.when(valid, epoch_to_ts(epoch)).alias("ts"),
        reason.alias("reason"),
    )


def parse_rating_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed ratings (user_id, movie_id, rating, ts) from rating lines.

    ``on_error="fail"`` raises on the first bad line when the result is
    computed; ``"drop"`` skips bad lines.
    """
    c = classify_rating_lines(lines)
    keep = [x for x in lines.columns if x != "line"]
    out = ["user_id", "movie_id", "rating", "ts"]
    if on_error == "drop":
        return c.filter(F.col("reason").isNull()).select(*keep, *out)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'drop'")
    # A filter is never pruned away, so the error surfaces on the first bad line.
    checked = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("bad rating line ("), F.col("reason"), F.lit("): "), F.col("line"))),
    ).otherwise(F.lit(True))
    return c.filter(checked).select(*keep, *out)


def read_ratings(spark: SparkSession, path: str | list[str], on_error: str = "fail") -> DataFrame:
    """Read headerless rating files into user_id, movie_id, rating, ts."""
    return parse_rating_lines(_read_lines(spark, path), on_error)


# ---------------------------------------------------------------- catalog


def parse_genre_lines(lines: DataFrame) -> DataFrame:
    """``movie,genre,genre,...`` lines into movie_id (text) and genres.

    Labels keep their order and repeats; trailing empty fields are dropped.
    """
    f = fields(strip_cr("line"))
    return lines.select(
        F.get(f, 0).alias("movie_id"),
        F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))).alias("genres"),
    )


def read_genres(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ragged genre catalog files."""
    return parse_genre_lines(_read_lines(spark, path))


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """``movie,<rest of line>`` lines into movie_id (text) and the verbatim title.

    The title is everything after the first comma, commas, quotes and blanks
    included. A line without a comma has a null title.
    """
    body = strip_cr("line")
    cut = F.instr(body, ",")
    return lines.select(
        F.substring_index(body, ",", 1).alias("movie_id"),
        F.when(cut > 0, body.substr(cut + 1, F.length(body))).alias("title"),
    )


def read_titles(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read title catalog files."""
    return parse_title_lines(_read_lines(spark, path))


# ---------------------------------------------------------------- baskets


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """``basket,item,item,...`` lines into basket_id and items.

    One trailing carriage return and trailing empty fields are dropped; blank
    lines give no row. Items keep line order, repeats and exact text, so
    ``"0200"`` and ``"200"`` stay different items. Other input columns (such
    as ``line_id``) are kept.
    """
    body = strip_cr("line")
    f = fields(body)
    keep = [c for c in lines.columns if c not in ("line", "file_name", "line_no")]
    return lines.filter(body != "").select(
        *keep,
        F.get(f, 0).alias("basket_id"),
        F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))).alias("items"),
    )


def read_baskets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read basket files into basket_id and items."""
    return parse_basket_lines(_read_lines(spark, path))


# ---------------------------------------------------------------- itemsets


def parse_itemset_lines(lines: DataFrame) -> DataFrame:
    """``item,...,item,support`` lines into size, itemset and support.

    A line with fewer than two fields or a support that is not a whole number
    raises an error when the result is computed.
    """
    f = fields(strip_cr("line"))
    n = F.size(f)
    support_txt = F.element_at(f, -1)
    support = support_txt.try_cast("bigint")
    bad = F.coalesce((n < 2) | support.isNull(), F.lit(True))
    # A filter is never pruned away, so the error surfaces whatever columns are read.
    checked = F.when(bad, F.raise_error(F.concat(F.lit("malformed itemset line: "), F.col("line")))).otherwise(F.lit(True))
    return lines.filter(checked).select(
        (n - 1).cast("int").alias("size"),
        F.slice(f, 1, F.greatest(n - 1, F.lit(0))).alias("itemset"),
        support.alias("support"),
    )


def read_itemsets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read saved itemset files; every part file of the folder is read."""
    return parse_itemset_lines(_read_lines(spark, path))
