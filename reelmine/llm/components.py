"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``, the smallest node it reaches.

    ``links`` has two columns of node numbers. Rounds of star operations hang
    every node's neighbours from the smallest one it knows, first its larger
    neighbours, then its smaller ones and itself, until nothing moves. The
    number of links never grows, and a round is saved before the next, so a
    lost executor costs at most one round.
    """
    spark = links.sparkSession
    a, b = links.columns
    path = new_run_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{path}/{name}")
        df = spark.read.parquet(f"{path}/{name}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first())

    def hung(pairs: DataFrame) -> DataFrame:
        """Each neighbour of a node, and the node itself, under the smallest of them all."""
        least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        return pairs.join(least, "node")

    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    edges, mark = saved(edges, "0")
    n = 0
    while mark[0]:
        both = edges.select("node", F.col("root").alias("near")).union(edges.select(F.col("root").alias("node"), F.col("node").alias("near")))
        large = hung(both).where("near > node").select(F.col("near").alias("node"), "root").where("node != root").distinct()
        down = large.select("node", F.col("root").alias("near"))
        small = hung(down)
        small = small.select(F.col("near").alias("node"), "root").union(small.select("node", "root")).where("node != root")
        n += 1
        edges, new = saved(small, str(n))
        if new == mark:
            break
        mark = new
    return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())
