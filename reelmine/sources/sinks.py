"""Text and table sinks.

Every writer uses Spark's ``errorifexists`` mode: a result folder is always
new, and writing over an existing one is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame,
    path: str,
    line: str | Column = "line",
    order_by: list[str | Column] | None = None,
    compression: str = "none",
) -> None:
    """Write one unquoted, headerless text line per row to a new folder.

    With ``compression="gzip"`` the part files end in ``.gz``; Spark and other
    readers of text folders unpack them by themselves.

    With ``order_by`` the rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order.
    """
    c = F.col(line) if isinstance(line, str) else line
    out = df.select(c.alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("errorifexists").text(path, compression=compression)


def in_order(df: DataFrame, key: Column) -> DataFrame:
    """``df`` in order of ``key``, from its first partition to its last.

    Unlike with ``orderBy``, the key is worked out again after the shuffle, so
    only the columns of ``df`` are shuffled. Part files written from the result,
    read in name order, hold the rows in that order.
    """
    return df.repartitionByRange(key).withColumn("_key", key).sortWithinPartitions("_key").drop("_key")


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def itemset_line(itemset: str | Column = "itemset", support: str | Column = "support") -> Column:
    """``item,...,item,support`` text of an itemset row."""
    i = F.col(itemset) if isinstance(itemset, str) else itemset
    s = F.col(support) if isinstance(support, str) else support
    return F.concat_ws(",", F.array_join(F.transform(i, lambda x: x.cast("string")), ","), s.cast("string"))


def write_level(itemsets: DataFrame, prefix: str, size: int) -> str:
    """Write the itemsets of one size as lines to the new folder ``<prefix><size>``."""
    path = f"{prefix}{size}"
    write_lines(itemsets.filter(F.col("size") == size), path, itemset_line())
    return path


def write_levels(itemsets: DataFrame, prefix: str) -> list[str]:
    """Write itemsets of each size n to its own new folder ``<prefix><n>``.

    Sizes with no itemsets get no folder. Returns the folders written.
    """
    sizes = [r[0] for r in itemsets.select("size").distinct().orderBy("size").collect()]
    return [write_level(itemsets, prefix, n) for n in sizes]
