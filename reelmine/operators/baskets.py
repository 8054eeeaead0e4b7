"""Baskets: per-user movie sets from ratings, and basket-level operations.

A basket DataFrame has an ``items`` array column; every other column is the
basket's key (``line_id``/``basket_id`` for parsed basket lines, ``user_id``
for baskets built from ratings). A user's basket is one row, so its size is
bounded by that user's ratings; no step gathers more than one basket into a
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.joins import lookup_join


def basket_keys(baskets: DataFrame) -> list[str]:
    return [c for c in baskets.columns if c != "items"]


def user_baskets(ratings: DataFrame, distinct: bool = True) -> DataFrame:
    """One basket per user of the movies they rated, ascending.

    With ``distinct`` each movie appears once; otherwise once per rating row.
    Rating value and time play no part. Sets are built by partial
    aggregation, so repeated rows are dropped before the shuffle. Lists with
    repeats are built from (movie, count) pairs and expanded only in the
    output row, so a user with a huge number of rating rows shuffles one
    entry per distinct movie rather than one per row.
    """
    rated = ratings.filter(F.col("movie_id").isNotNull())
    if distinct:
        baskets = rated.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
    else:
        counts = rated.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).cast("int").alias("c"))
        baskets = counts.groupBy("user_id").agg(
            F.flatten(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("movie_id", "c"))),
                    lambda x: F.array_repeat(x["movie_id"], x["c"]),
                )
            ).alias("movie_ids")
        )
    return baskets.withColumn("n_items", F.size("movie_ids"))


def as_baskets(user_basket_rows: DataFrame) -> DataFrame:
    """User baskets in the generic basket shape: user_id, items."""
    return user_basket_rows.select("user_id", F.col("movie_ids").alias("items"))


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """One row per basket and item position (``pos`` is 1-based)."""
    keys = basket_keys(baskets)
    return baskets.select(*keys, F.posexplode("items").alias("pos", "item")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of item positions i < j in each basket, repeats included.

    The first explode emits one row per position carrying only the tail of
    the basket after it; the second pairs the position with each tail item.
    """
    keys = basket_keys(baskets)
    first = position_tails(baskets, keep=keys)
    return first.select(
        *keys,
        (F.col("i") + 1).cast("int").alias("pos_a"),
        "item_a",
        F.posexplode("tail").alias("j", "item_b"),
    ).select(
        *keys,
        "pos_a",
        (F.col("pos_a") + F.col("j") + 1).cast("int").alias("pos_b"),
        "item_a",
        "item_b",
    )


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Baskets per number of distinct items, with the pairs they would yield."""
    n = F.size(F.array_distinct("items"))
    return (
        baskets.groupBy(n.cast("int").alias("n_items"))
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .withColumn(
            "n_pairs",
            (F.col("n_baskets") * F.col("n_items") * (F.col("n_items") - 1) / 2).cast("bigint"),
        )
    )


def item_support(baskets: DataFrame, count: str = "baskets") -> DataFrame:
    """(item, support): baskets holding the item, or its occurrences.

    ``count="baskets"`` counts a basket once however often it repeats the
    item; ``count="occurrences"`` counts every position.
    """
    if count == "baskets":
        items = F.array_distinct("items")
    elif count == "occurrences":
        items = F.col("items")
    else:
        raise ValueError("count must be 'baskets' or 'occurrences'")
    return (
        baskets.select(F.explode(items).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def min_support_of(min_support: int) -> int:
    """Thresholds below 1 act as 1: an itemset must occur to be reported."""
    return max(1, int(min_support))


def frequent_items(baskets: DataFrame, min_support: int = 2, count: str = "baskets") -> DataFrame:
    """Items with support at least ``min_support`` (inclusive)."""
    s = min_support_of(min_support)
    return item_support(baskets, count).filter(F.col("support") >= s)


# Column that tells baskets apart while their items are spread over rows.
ROW = "_row"


def numbered(baskets: DataFrame) -> DataFrame:
    """Baskets with a number per row, so that two baskets with equal keys stay apart."""
    return baskets if ROW in baskets.columns else baskets.withColumn(ROW, F.monotonically_increasing_id())


def prune_baskets(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep each basket's items found in ``frequent`` as a sorted distinct set.

    Items are sorted by their natural order (text order for string items, so
    ``"1196"`` precedes ``"260"``). Baskets left empty give no row; baskets
    with equal keys stay separate rows. The
    frequent items are broadcast when their checked size allows, so a hot
    item does not pile up in one join task.
    """
    keys = basket_keys(baskets)
    exploded = numbered(baskets).select(*keys, ROW, F.explode(F.array_distinct("items")).alias("item"))
    kept = lookup_join(exploded, frequent.select("item"), "item", "left_semi")
    return kept.groupBy(*keys, ROW).agg(F.sort_array(F.collect_list("item")).alias("items")).drop(ROW)


# Basket positions whose pairs one row produces.
CHUNK = 64


def position_tails(baskets: DataFrame, items: str = "items", keep: list[str] | None = None) -> DataFrame:
    """(keep..., i, item_a, tail): each basket position with the items after it.

    A basket of m items yields m(m-1)/2 pairs, so baskets are cut into chunks
    of positions and the chunks are dealt over all partitions first: the pairs
    of a very large basket are built by many tasks. The partition count is
    explicit, so that adaptive execution does not merge the chunks again.
    """
    keep = keep or []
    spread = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.greatest(F.size(items), F.lit(1))
    chunks = (
        numbered(baskets.filter(F.size(items) > 0))
        .select(*dict.fromkeys([*keep, ROW]), items, F.explode(F.sequence(F.lit(0), F.size(items) - 1, F.lit(CHUNK))).alias("start"))
        .withColumn(items, F.slice(items, F.col("start") + 1, n))
        .repartition(spread, ROW, "start")
    )
    positions = chunks.select(*keep, "start", items, F.posexplode(F.slice(items, 1, CHUNK)).alias("j", "item_a"))
    return positions.select(*keep, (F.col("start") + F.col("j")).alias("i"), "item_a", F.slice(items, F.col("j") + 2, n).alias("tail"))
