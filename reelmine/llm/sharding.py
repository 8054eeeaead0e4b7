"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document id's hash. All documents start in
one bucket; only a bucket over the byte limit is split on its next bit, and its
halves again, until each fits. Adding documents later splits the
buckets that overflow and leaves all others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.saved import saved
from reelmine.operators.joins import lookup_join

HASH_BITS = 63


def prefix(code: Column, depth: Column | int, bits: int = HASH_BITS) -> Column:
    """The first ``depth`` bits of a ``bits``-bit number."""
    return F.call_function("shiftright", code, F.lit(bits).cast("int") - (F.lit(depth) if isinstance(depth, int) else depth).cast("int"))


def fitting_depths(cells: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """For each cell (cell: a number of ``high`` bits, bytes) the least depth from ``low`` on whose bucket fits; null if none does."""
    bucket = prefix(F.col("cell"), F.col("depth"), high).alias("bucket")
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")).select("cell", "bytes", "depth", bucket)
    fits = levels.groupBy("depth", "bucket").agg(F.sum("bytes").alias("size")).where(F.col("size") <= max_bytes).select("depth", "bucket")
    least = levels.select("cell", "depth", "bucket").join(fits, ["depth", "bucket"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return cells.select("cell").join(least, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", size: Column | None = None) -> DataFrame:
    """``docs`` with a ``shard``, which replaces a column of that name: the bits of its hash prefix, "" if all fit into one.

    ``size`` gives a row's bytes; by default those of ``text`` in UTF-8, null
    counting as empty. Rows with equal keys, null included, stay together, so
    a shard exceeds the limit only where a single key does.
    """
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long")
    code = F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)
    rows = docs.select(code.alias("code"), size.alias("bytes"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    middle = math.ceil(math.log2(max(total / max_bytes, 1)))
    high = min(middle + 4, HASH_BITS - 1)
    cells = rows.groupBy(prefix(F.col("code"), high).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    depths = saved(fitting_depths(cells, 0, high, max_bytes), "shard_depths")
    coded = docs.withColumns({"_code": code, "_cell": prefix(code, high)})
    placed = lookup_join(coded, depths.withColumnsRenamed({"cell": "_cell", "depth": "_depth"}), "_cell")
    crowded = depths.where("depth is null").select("cell")
    if not crowded.isEmpty():
        # Few documents share such a cell, but they are large: look at each one's own bits.
        single = rows.join(crowded, prefix(F.col("code"), high) == F.col("cell"), "left_semi").groupBy(F.col("code").alias("cell")).agg(F.sum("bytes").alias("bytes"))
        deeper = fitting_depths(single, high + 1, HASH_BITS, max_bytes).select(F.col("cell").alias("_code"), F.coalesce("depth", F.lit(HASH_BITS)).alias("_deeper"))
        placed = lookup_join(placed, saved(deeper, "shard_depths"), "_code", "left").withColumn("_depth", F.coalesce("_depth", "_deeper"))
    bits = F.lpad(F.conv(prefix(F.col("_code"), F.col("_depth")).cast("string"), 10, 2), F.col("_depth"), F.lit("0"))
    return placed.withColumn("shard", F.when(F.col("_depth") == 0, "").otherwise(bits)).select(*dict.fromkeys([*docs.columns, "shard"]))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``, which must not exist; each shard is one task's work."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """The shard of every document, with its bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign_shards(docs, max_bytes, size=F.col("n_bytes"))
