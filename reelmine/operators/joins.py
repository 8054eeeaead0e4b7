"""Joins of a large, possibly skewed table to a lookup-sized one.

Ratings are heavily skewed: one movie can hold a large share of all rows. A
shuffle join on such a key sends that share to one task. When the other side
is small it is broadcast instead, but only after its size is checked; beyond
the bound the join stays a shuffle join, where adaptive execution splits the
skewed partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bounds for broadcasting a lookup table: rows, and bytes of its rows
# rendered as JSON (a generous stand-in for the in-memory size).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows of one task when rows are dealt by a key.
TASK_ROWS = 500_000


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and more partitions the more rows there are.

    What follows groups by these keys, or by these and others, without another
    shuffle, and the memory it takes in a task doesn't grow with the table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // TASK_ROWS)), *keys)


def fits_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Whether ``df`` is provably within the broadcast bounds.

    Runs one Spark job: a partial aggregate of row count and row bytes, so
    the probe shuffles one row per partition whatever the table's size.
    """
    spark = df.sparkSession
    max_rows = int(spark.conf.get("spark.reelmine.broadcastMaxRows", str(max_rows)))
    max_bytes = int(spark.conf.get("spark.reelmine.broadcastMaxBytes", str(max_bytes)))
    probe = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("b"),
    )
    n, b = probe.first()
    return n <= max_rows and b <= max_bytes


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    checked: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its size allows.

    ``checked`` can pass the result of an earlier :func:`fits_broadcast` on
    the same table to avoid probing it twice.
    """
    ok = fits_broadcast(small) if checked is None else checked
    return big.join(F.broadcast(small) if ok else small, on, how)
