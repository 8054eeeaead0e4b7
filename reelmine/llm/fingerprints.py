"""Document fingerprints: SimHash over weighted terms, and search within a Hamming radius.

Every pair of neighbouring words is a term. A term's 128-bit hash votes on each
bit of the fingerprint, for it where its own bit is set and against it
elsewhere, with a weight that grows with the words' length, so that frequent
short words count little. Texts that share most terms get fingerprints that
differ in few bits.

Votes are counted in packed form: one 64-bit sum holds the counts of two bits,
so a document needs 64 sums however long it is, and partial sums are combined
before any shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
# One bit in each half of a 64-bit number; a half holds votes up to 2^32.
PAIR = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with its fingerprint as two numbers, ``high`` and ``low``.

    Case and the kind of white space don't count. A null text or one without
    words has the fingerprint 0. Rows that repeat all keys are taken as one text.
    """
    words = texts.select(*keys, F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+").alias("words"))
    terms = words.select(*keys, F.explode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(1))).alias("b"))).alias("t"))
    a, b = F.col("t.a"), F.coalesce(F.col("t.b"), F.lit(""))
    # A text without words has one empty term of weight 0.
    length = F.when(a == "", 0).otherwise(F.least(F.length(a) + F.length(b), F.lit(24)))
    hashed = terms.select(*keys, F.xxhash64(a, b).alias("h0"), F.xxhash64(b, F.lit(1), a).alias("h1"), length.cast("long").alias("weight"))
    sums = [F.sum(F.shiftrightunsigned(f"h{k}", i).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"s{k}_{i}") for k in (0, 1) for i in range(32)]
    votes = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def number(k: int) -> Column:
        out = F.lit(0).cast("long")
        for i in range(32):
            for half, bit in ((F.col(f"s{k}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i), (F.shiftrightunsigned(f"s{k}_{i}", 32), i + 32)):
                out = out.bitwiseOR(F.shiftleft((half * 2 > F.col("total")).cast("long"), bit))
        return out

    return votes.select(*keys, number(0).alias("high"), number(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a_high: Column, a_low: Column, b_high: Column, b_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a_high.bitwiseXOR(b_high)) + F.bit_count(a_low.bitwiseXOR(b_low))


def likeness(a_high: Column, a_low: Column, b_high: Column, b_low: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a_high, a_low, b_high, b_low) / F.lit(float(BITS))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """For each distinct fingerprint of ``queries``, all distinct ones of ``prints`` that differ in at most ``radius`` bits.

    Both tables have columns high and low; the result has query_high,
    query_low, high, low and distance. The 128 bits are cut into
    ``radius`` + 2 blocks. Two fingerprints within the radius agree on at least
    two blocks, so one table per pair of blocks, keyed by the two blocks'
    bits, finds them all. Equal fingerprints of many documents count as one
    row here, so copies never multiply. The tables grow with the input, so
    they are joined by shuffles alone and none passes through the driver.
    """
    n = radius + 2
    edges = [BITS * i // n for i in range(n + 1)]
    digits = F.concat(*(F.lpad(F.conv(F.hex(c), 16, 2), 64, "0") for c in ("high", "low")))
    cuts = [F.substring(digits, a + 1, b - a) for a, b in zip(edges, edges[1:])]

    def tables(df: DataFrame) -> DataFrame:
        keys = F.array(*(F.xxhash64(F.lit(i), cuts[i], F.lit(j), cuts[j]) for i, j in combinations(range(n), 2)))
        return df.select("high", "low").where(F.col("high").isNotNull() & F.col("low").isNotNull()).distinct().select("high", "low", F.explode(keys).alias("key"))

    asked = tables(queries).withColumnsRenamed({"high": "query_high", "low": "query_low"})
    apart = distance(F.col("query_high"), F.col("query_low"), F.col("high"), F.col("low"))
    return asked.join(tables(prints).hint("merge"), "key").withColumn("distance", apart).where(F.col("distance") <= radius).drop("key").distinct()


def with_neighbours(asked: DataFrame, prints: DataFrame, radius: int = 6, name: str = "n_near") -> DataFrame:
    """``asked`` (with columns high and low) and the number of rows of ``prints`` within ``radius`` of each, as ``name``.

    Rows with equal fingerprints all count. A null fingerprint has no
    neighbours: 0.
    """
    found = within_radius(asked, prints, radius)
    copies = prints.groupBy("high", "low").agg(F.count(F.lit(1)).alias("_copies"))
    near = found.join(copies.hint("merge"), ["high", "low"]).groupBy("query_high", "query_low").agg(F.sum("_copies").alias("_near"))
    counted = asked.join(near.withColumnsRenamed({"query_high": "high", "query_low": "low"}).hint("merge"), ["high", "low"], "left")
    return counted.select(*(c for c in asked.columns if c != name), F.coalesce("_near", F.lit(0)).alias(name))
