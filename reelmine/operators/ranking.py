"""Row numbers within groups too large for one task to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.session import new_run_dir


def ranked(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with the row number of each row within its ``group`` in ``order`` (1 is first).

    Rows are range-partitioned by group and order, so a large group lies in
    several partitions, one after another. Each partition numbers its own rows
    and adds the sizes of the group's earlier partitions. The partitioned rows
    are saved in between, so that all steps see the same partitions. Rows that
    tie in ``order`` are numbered in any order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ranked")
    dealt = df.repartitionByRange(parts, *group, *order).withColumn("_part", F.spark_partition_id())
    dealt.write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    sizes = saved.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy(*group, "_part").orderBy(*order)
    numbered = saved.withColumn("_own", F.row_number().over(own))
    match = [numbered[c].eqNullSafe(offsets[c]) for c in group] + [numbered["_part"] == offsets["_part"]]
    joined = numbered.join(offsets, match)
    return joined.select(*(numbered[c] for c in df.columns), (numbered["_own"] + offsets["_before"]).cast("int").alias(name))
