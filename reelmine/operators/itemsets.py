"""Frequent itemsets: level-wise mining, candidates and containment.

Mining works level by level over baskets cut to their frequent
items and sorted. Level 1 counts items; level 2 counts the pairs that baskets
hold; level 3, if it is the last,
gathers the baskets of each item and counts the pairs they share, all at once
by a matrix product; otherwise it extends each frequent pair found in a basket
by the items after it; from level 4 on,
rows saved with the previous level, ``(set_id, rest)`` for each basket
holding a frequent itemset, are extended by one item of their rest. Each
itemset of a basket is built once, in sorted order, so a count is a count of
baskets, and only extensions of frequent prefixes are ever listed. From
level 2 on, items travel as integer codes (the saved level-1 ids) and are
decoded to text only for the itemsets that reach the threshold.

Every level is written to durable storage under a state folder and then
read back: the lineage of each level is cut, an executor lost during level n
recomputes at most level n, and a stopped job restarts after its last
committed level. A level counts as committed once its commit marker exists;
a half-written attempt has no marker and is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelmine.operators.baskets import ROW, frequent_items, min_support_of, numbered, position_tails
from reelmine.operators.joins import fits_broadcast, lookup_join
from reelmine.operators.pairs import item_pairs
from reelmine.operators.trends import with_period
from reelmine.session import new_run_dir
from reelmine.sources import fs

ITEMSET_COLUMNS = ("size", "itemset", "support")

# Baskets of one item whose shared pairs one task counts; baskets and items of one matrix product.
GROUP_BASKETS = 20_000
BLOCK_BASKETS = 4000
BLOCK_ITEMS = 2000
# Memberships and sets that one task compares; an item in more than one of so many baskets is common.
GROUP_MEMBERSHIPS = 2_000_000
GROUP_SETS = 200_000
COMMON = 128


def _extend(frontier: DataFrame) -> DataFrame:
    """(set_id, item, rest): each frontier row extended by one item of its rest;
    the new rest is what follows that item."""
    return frontier.select("set_id", "rest", F.posexplode("rest").alias("j", "item")).select(
        "set_id",
        "item",
        F.slice("rest", F.col("j") + 2, F.greatest(F.size("rest"), F.lit(1))).alias("rest"),
    )


def _lookup(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if fits_broadcast(keys) else keys


class LevelStore:
    """Committed levels of one mining run below ``state_dir``.

    Level n lives in ``level_<n>/<attempt>/itemsets`` (plus ``frontier`` when
    a further level will extend it). A finished folder ``commit_<n>/<try>``
    names the attempt that counts and the settings it was mined with. Nothing
    is deleted: a new attempt always writes to new folders, so a stop during
    any write leaves nothing in the way.

    Saved itemsets carry a ``set_id`` unique within their level (level 1's
    ids double as the item codes). Frontier rows are ``(set_id, rest)``: a
    basket holding that itemset, with the codes of the basket's frequent
    items after the itemset's last one.
    """

    def __init__(self, spark: SparkSession, state_dir: str, settings: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.settings = settings
        self._attempts: dict[int, str] = {}

    def committed(self, n: int) -> str | None:
        """The attempt folder of committed level ``n``, or None.

        Raises ``ValueError`` if the level was mined with other settings.
        """
        if n not in self._attempts:
            tries = [f"{self.root}/commit_{n}/{t}" for t in fs.list_dirs(self.spark, f"{self.root}/commit_{n}")]
            done = [t for t in tries if fs.completed(self.spark, t)]
            if not done:
                return None
            attempt, settings = self.spark.read.parquet(done[0]).select("attempt", "settings").first()
            if settings != self.settings:
                raise ValueError(f"{self.root} holds levels mined with {settings}, not {self.settings}")
            self._attempts[n] = attempt
        return self._attempts[n]

    def last_committed(self) -> int:
        n = 0
        while self.committed(n + 1):
            n += 1
        return n

    def itemsets(self, n: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.committed(n)}/itemsets")

    def frontier(self, n: int) -> DataFrame | None:
        path = f"{self.committed(n)}/frontier"
        return self.spark.read.parquet(path) if fs.completed(self.spark, path) else None

    def save(self, n: int, itemsets: DataFrame, frontier_of=None) -> None:
        """Write level ``n`` and commit it.

        ``frontier_of(itemsets_read_back)``, if given, builds the rows that
        the next level extends, computed against the written itemsets (and
        so against their final ids).
        """
        attempt = f"{self.root}/level_{n}/{uuid.uuid4().hex}"
        itemsets.write.mode("errorifexists").parquet(f"{attempt}/itemsets")
        if frontier_of is not None:
            saved = self.spark.read.parquet(f"{attempt}/itemsets")
            frontier_of(saved).write.mode("errorifexists").parquet(f"{attempt}/frontier")
        commit = self.spark.createDataFrame([(attempt, self.settings)], "attempt string, settings string")
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/commit_{n}/{uuid.uuid4().hex}")
        self._attempts[n] = attempt


def _codes(singles: DataFrame) -> DataFrame:
    """(item, code) of the frequent items: the saved level-1 ``set_id``s.

    Read from the written level, so every use sees the same codes.
    """
    return singles.select(F.element_at("itemset", 1).alias("item"), F.col("set_id").alias("code"))


def coded_baskets(baskets: DataFrame, codes: DataFrame, small: bool) -> DataFrame:
    """Baskets cut to frequent items, as code arrays in the items' text order.

    Codes (longs) hash and compare faster than the item text in the pair and
    candidate counts; sorting by the text keeps each itemset's canonical
    order. The result has one row per basket, with its number as the only key.
    """
    exploded = numbered(baskets).select(ROW, F.explode(F.array_distinct("items")).alias("item"))
    kept = lookup_join(exploded, codes, "item", checked=small)
    return kept.groupBy(ROW).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("item", "code"))), lambda x: x["code"]).alias("items")
    )


def decode_codes(df: DataFrame, codes: DataFrame, code_col: str, item_col: str, small: bool) -> DataFrame:
    """Add ``item_col``: the item text of ``code_col``."""
    lookup = codes.select(F.col("code").alias(code_col), F.col("item").alias(item_col))
    return lookup_join(df, lookup, code_col, checked=small)


def _pairs_level(baskets: DataFrame, codes: DataFrame, s: int, small: bool) -> DataFrame:
    """Level 2 counted straight from the baskets, with ids and codes for later levels."""
    pairs = frequent_pairs(baskets, s)
    for item, code in (("item_a", "parent"), ("item_b", "item")):
        pairs = lookup_join(pairs, codes.select(F.col("item").alias(item), F.col("code").alias(code)), item, checked=small)
    return pairs.select(
        F.lit(2).cast("int").alias("size"),
        F.array("item_a", "item_b").alias("itemset"),
        "support",
        F.monotonically_increasing_id().alias("set_id"),
        "parent",
        "item",
    )


def _pair_frontier(coded: DataFrame, pairs: DataFrame) -> DataFrame:
    """(set_id, rest) rows of level 2, derived from the baskets when needed.

    For each basket position the later items that form a frequent pair with it
    are gathered; a larger frequent itemset that starts there can hold no
    others. Each of them stands for its pair, and those after it are its rest.
    """
    rows = position_tails(coded, keep=[ROW]).select(ROW, "i", F.col("item_a").alias("parent"), F.posexplode("tail").alias("j", "item"))
    partners = rows.join(_lookup(pairs.select("parent", "item", "set_id")), ["parent", "item"])
    lists = partners.groupBy(ROW, "i").agg(F.sort_array(F.collect_list(F.struct("j", "item", "set_id"))).alias("p"))
    return lists.select(F.posexplode("p").alias("k", "own"), "p").select(
        "own.set_id", F.slice("p.item", F.col("k") + 2, F.size("p")).alias("rest")
    ).filter(F.size("rest") > 0)


def shared_pairs(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(b, c, count): the pairs of items that at least ``least`` of the ``lists`` hold together.

    Each list has distinct items. Membership is a matrix of zeros and ones, and
    the product with itself counts all pairs; wide matrices are multiplied in blocks.
    """
    items, at, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    kept = counts >= least
    column, items, inside = np.cumsum(kept) - 1, items[kept], kept[at]
    row, at = row[inside], column[at[inside]]

    def members(start: int, first: int) -> np.ndarray:
        """Which items from ``start`` on are in the baskets from ``first`` on."""
        block = np.zeros((min(BLOCK_BASKETS, len(lists) - first), min(BLOCK_ITEMS, len(items) - start)), np.float32)
        mine = (at >= start) & (at < start + BLOCK_ITEMS) & (row >= first) & (row < first + BLOCK_BASKETS)
        block[row[mine] - first, at[mine] - start] = 1
        return block

    found = []
    for i in range(0, len(items), BLOCK_ITEMS):
        for j in range(i, len(items), BLOCK_ITEMS):
            together = sum(members(i, k).T @ members(j, k) for k in range(0, len(lists), BLOCK_BASKETS))
            if i == j:
                together = np.triu(together, 1)
            b, c = np.nonzero(together >= least)
            found.append((items[b + i], items[c + j], together[b, c].astype(np.int64)))
    if not found:
        return items, items, items
    return tuple(np.concatenate(x) for x in zip(*found))


def _triples_level(coded: DataFrame, singles: DataFrame, codes: DataFrame, s: int, small: bool) -> DataFrame:
    """Level 3 as a last level: for each item, the pairs shared by the later items of its baskets.

    An item in very many baskets is dealt to several tasks, whose counts are
    added up before the threshold applies.
    """
    tails = position_tails(coded, keep=[ROW]).filter(F.size("tail") > 1).select(ROW, F.col("item_a").alias("a"), "tail")
    parts = singles.select(F.col("set_id").alias("a"), F.ceil(F.col("support") / GROUP_BASKETS).alias("parts"))
    dealt = lookup_join(tails, parts, "a", checked=small).withColumn("part", F.pmod(F.xxhash64(ROW), F.col("parts")))

    def counted(rows: DataFrame, least: int) -> DataFrame:
        def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            b, c, support = shared_pairs(group["tail"].tolist(), least)
            return pd.DataFrame({"a": key[0], "b": b, "c": c, "support": support})

        return rows.groupBy("a", "part").applyInPandas(count, "a bigint, b bigint, c bigint, support bigint")

    split = counted(dealt.filter(F.col("parts") > 1), 1).groupBy("a", "b", "c").agg(F.sum("support").alias("support"))
    triples = counted(dealt.filter(F.col("parts") <= 1), s).unionByName(split.filter(F.col("support") >= s))
    for c in ("a", "b", "c"):
        triples = decode_codes(triples, codes, c, f"text_{c}", small)
    ordered = F.when(F.col("text_b") < F.col("text_c"), F.array("text_a", "text_b", "text_c")).otherwise(F.array("text_a", "text_c", "text_b"))
    return triples.select(F.lit(3).cast("int").alias("size"), ordered.alias("itemset"), "support")


def _next_level(
    frontier: DataFrame, previous: DataFrame, codes: DataFrame, small: bool, size: int, s: int, with_frontier: bool
):
    """Level ``size`` from the previous level's frontier: (itemsets, frontier builder or None).

    Candidates are counted as (parent set_id, item code) pairs; the itemset
    arrays are only built, and codes decoded, for the candidates that reach
    the threshold.
    """
    candidates = _extend(frontier)
    counts = (
        candidates.groupBy("set_id", "item")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= s)
    )
    parents = previous.select(F.col("set_id"), F.col("itemset").alias("prefix"))
    counted = decode_codes(counts.join(parents, "set_id"), codes, "item", "text", small).select(
        F.lit(size).cast("int").alias("size"),
        F.concat("prefix", F.array("text")).alias("itemset"),
        "support",
        F.monotonically_increasing_id().alias("set_id_new"),
        F.col("set_id").alias("parent"),
        "item",
    ).withColumnRenamed("set_id_new", "set_id")
    if not with_frontier:
        return counted, None

    def build(saved: DataFrame) -> DataFrame:
        keys = _lookup(saved.select(F.col("parent").alias("set_id"), "item", F.col("set_id").alias("child")))
        return (
            candidates.filter(F.size("rest") > 0)
            .join(keys, ["set_id", "item"])
            .select(F.col("child").alias("set_id"), "rest")
        )

    return counted, build


def mine_levels(
    baskets: DataFrame,
    min_support: int,
    max_size: int | None,
    state_dir: str,
    count: str = "baskets",
) -> DataFrame:
    """All itemsets of size 1..``max_size`` (unbounded if None) with support >= s.

    ``count="occurrences"`` counts level-1 support by item positions, so an
    item repeated within a basket counts twice; larger itemsets always count
    baskets.

    Level 1 counts items; level 2 counts pairs straight from the baskets; level 3 counts the pairs shared by an item's baskets or,
    if more levels follow, extends the frequent pairs found in the baskets; from
    level 4 on, the rows saved with the previous level are
    extended by one item each. Rows to extend are only saved when another
    level will read them. Mining stops at the first empty level.
    Levels already committed under ``state_dir`` are reused, so calling this
    again with the same arguments after a stop continues where the last run
    ended; levels mined with another support or counting are refused, and
    larger itemsets than asked for are left out. Returns size, itemset (sorted), support.
    """
    s = min_support_of(min_support)
    k = None if max_size is None else max(1, int(max_size))
    if count not in ("baskets", "occurrences"):
        raise ValueError("count must be 'baskets' or 'occurrences'")
    store = LevelStore(baskets.sparkSession, state_dir, f"support {s} by {count}")

    def more_after(n: int) -> bool:
        return k is None or n < k

    n = store.last_committed()
    if n == 0:
        singles = frequent_items(baskets, s, count).select(
            F.lit(1).cast("int").alias("size"),
            F.array("item").alias("itemset"),
            "support",
            F.monotonically_increasing_id().alias("set_id"),
        )
        store.save(1, singles)
        n = 1

    codes = _codes(store.itemsets(1))
    small = None  # whether the codes fit a broadcast; probed once, when first needed

    while more_after(n) and store.itemsets(n).limit(1).count() > 0:
        if small is None:
            small = fits_broadcast(codes)
        if n == 1:
            counted, build = _pairs_level(baskets, codes, s, small), None
        elif n == 2 and not more_after(3):
            counted, build = _triples_level(coded_baskets(baskets, codes, small), store.itemsets(1), codes, s, small), None
        else:
            if n == 2:
                frontier = _pair_frontier(coded_baskets(baskets, codes, small), store.itemsets(2))
            else:
                frontier = store.frontier(n)
            if frontier is None:
                raise ValueError(f"level {n} was saved as a final level; mine again with a new state folder")
            counted, build = _next_level(frontier, store.itemsets(n), codes, small, n + 1, s, more_after(n + 1))
        store.save(n + 1, counted, build)
        n += 1

    out = store.itemsets(1).select(*ITEMSET_COLUMNS)
    for i in range(2, (n if k is None else min(n, k)) + 1):
        out = out.unionByName(store.itemsets(i).select(*ITEMSET_COLUMNS))
    return out


def frequent_itemsets(
    baskets: DataFrame,
    min_support: int = 2,
    max_size: int | None = 2,
    count: str = "baskets",
    state_dir: str | None = None,
) -> DataFrame:
    """Itemsets of 1..``max_size`` items (any size if None) with support >= s.

    Sizes are mined level by level with durable levels under ``state_dir`` (a
    new folder below the shared work folder by default).
    """
    if state_dir is None:
        state_dir = new_run_dir(baskets.sparkSession, "frequent_itemsets_state")
    return mine_levels(baskets, min_support, max_size, state_dir, count)


def frequent_pairs(baskets: DataFrame, min_support: int = 2, frequent: DataFrame | None = None) -> DataFrame:
    """(item_a, item_b, support): unordered pairs (item_a < item_b) held together by >= s baskets.

    ``frequent`` may name the items to look at.
    """
    held = numbered(baskets).select(F.col(ROW).alias("basket"), F.explode(F.array_distinct("items")).alias("item"))
    if frequent is not None:
        held = lookup_join(held, frequent.select("item"), "item", "left_semi")
    return item_pairs(held, min_support_of(min_support)).withColumnRenamed("n", "support")


def leave_one_out(itemset: str = "itemset"):
    """The subsets of a set that miss one of its items."""
    return F.transform(F.col(itemset), lambda x: F.array_remove(F.col(itemset), x))


def candidate_itemsets(given: DataFrame, block: int = 1000) -> DataFrame:
    """Distinct (n+1)-sets formed as the union of two given n-sets.

    Two n-sets have an (n+1)-item union exactly when they share n-1 items,
    so sets are matched on their (n-1)-subsets with an equi-join instead of
    comparing every pair of sets. Sets of a popular subset (for n = 1 all sets
    share the empty one) are dealt to blocks of about ``block`` sets, and each
    pair of blocks is matched on a key of its own, so that many tasks share them.
    """
    sets = given.select(F.sort_array("itemset").alias("itemset")).distinct()
    n_plus_1 = F.size(F.array_union("a", "b"))
    subs = sets.select("itemset", F.explode(leave_one_out()).alias("sub"))
    popular = subs.groupBy("sub").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).filter(F.col("blocks") > 1)
    dealt = lookup_join(subs, popular, "sub", "left").withColumn("own", F.coalesce(F.pmod(F.xxhash64("itemset"), "blocks"), F.lit(0)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other")
    keyed = dealt.select("sub", "itemset", "own", other).select(
        "sub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "itemset"
    )
    a = keyed.withColumnsRenamed({"itemset": "a", "own": "own_a"})
    b = keyed.withColumnsRenamed({"itemset": "b", "own": "own_b"})
    return (
        a.join(b, ["sub", "low", "high"])
        .filter((F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b")))
        .filter(F.col("a") < F.col("b"))
        .filter(n_plus_1 == F.size("a") + 1)
        .select(F.sort_array(F.array_union("a", "b")).alias("itemset"))
        .distinct()
    )


def prune_candidates(candidates: DataFrame, given: DataFrame) -> DataFrame:
    """Candidates all of whose leave-one-out subsets are among ``given``."""
    sets = given.select(F.sort_array("itemset").alias("sub")).distinct()
    subs = candidates.select("itemset", F.explode(leave_one_out()).alias("sub"))
    found = subs.join(sets, "sub", "left_semi")
    return (
        found.groupBy("itemset")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .filter(F.col("n_found") == F.size("itemset"))
        .select("itemset")
    )


def held_together(baskets: np.ndarray, items: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each of the ``sets``, how many baskets hold all its items.

    ``baskets`` and ``items`` are the memberships, both numbered from 0; an item
    of -1 is in no basket. Common items keep their baskets as bits, so that
    sets of them are compared 8 baskets a byte; rare ones keep a list.
    """
    order = np.lexsort((baskets, items))
    baskets, items = baskets[order], items[order]
    n = int(baskets.max()) + 1
    edges = np.searchsorted(items, np.arange(int(items.max()) + 2))
    sizes = np.diff(edges)
    bits = {}
    for x in np.flatnonzero(sizes > n / COMMON):
        inside = np.zeros(n, bool)
        inside[baskets[edges[x] : edges[x + 1]]] = True
        bits[int(x)] = np.packbits(inside, bitorder="little")
    counts = np.zeros(len(sets), np.int64)
    for i, wanted in enumerate(sets):
        if wanted.min() < 0:
            continue
        rarest, *others = sorted(wanted.tolist(), key=sizes.__getitem__)
        if rarest in bits:
            counts[i] = np.bitwise_count(reduce(np.bitwise_and, (bits[x] for x in others), bits[rarest])).sum()
            continue
        left = baskets[edges[rarest] : edges[rarest + 1]]
        for x in others:
            if x in bits:
                left = left[(bits[x][left >> 3] >> (left & 7) & 1).astype(bool)]
            else:
                left = np.intersect1d(left, baskets[edges[x] : edges[x + 1]], assume_unique=True)
        counts[i] = len(left)
    return counts


def containing_baskets(memberships: DataFrame, itemsets: DataFrame, key: str = "set_id", by: str | None = None) -> DataFrame:
    """For each itemset (``key``, ``itemset``), the number of baskets holding all its items.

    ``memberships`` holds distinct (basket key columns..., ``item``) rows, as
    :func:`basket_memberships` gives; ``itemsets`` has ``key`` and an
    ``itemset`` array. Returns key, n_items (distinct non-null items) and
    support (0 when no basket qualifies) for every non-empty itemset. ``by``
    names a basket key with few values, such as a period; the supports are
    then counted for each of its values.

    Baskets are dealt to groups, and each group meets all sets, in blocks if
    they are many. A group counts the baskets of a set without listing them, so
    what is shuffled grows with the memberships and not with the audiences of
    the sets. Equal sets are counted once.
    """
    sets = itemsets.filter(F.col("itemset").isNotNull() & (F.size("itemset") > 0)).select(
        key, F.array_sort(F.array_distinct(F.filter("itemset", lambda x: x.isNotNull()))).alias("s")
    )
    wanted = sets.select("s").filter(F.size("s") > 0).distinct()
    value = by or "_all"
    rows = memberships if by else memberships.withColumn(value, F.lit(0))
    bkey = [c for c in rows.columns if c not in ("item", value)]
    # One row per value of ``by``, with the number of its groups.
    parts = F.ceil(F.count(F.lit(1)) / GROUP_MEMBERSHIPS).cast("int").alias("parts")
    sizes = rows.groupBy(value).agg(parts)
    values = rows.sparkSession.createDataFrame(sizes.collect(), sizes.schema)
    blocks = max(1, -(-wanted.count() // GROUP_SETS))

    def numbers(n: Column | str) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    held = lookup_join(rows.dropna(subset=bkey), wanted.select(F.explode("s").alias("item")).distinct(), "item", "left_semi")
    asked = wanted.withColumn("block", F.pmod(F.xxhash64("s"), F.lit(blocks)).cast("int"))
    if by:
        held = held.join(F.broadcast(values), value)
        asked = asked.crossJoin(F.broadcast(values.select(value, numbers(F.col("parts")).alias("part"))))
    else:  # all baskets together: the number of groups is one constant
        n_parts = F.lit(max([r["parts"] for r in values.collect()], default=1))
        held = held.withColumn("parts", n_parts)
        asked = asked.select("*", F.lit(0).alias(value), numbers(n_parts).alias("part"))
    dealt = held.select(
        value, *bkey, "item", F.pmod(F.xxhash64(*bkey), F.col("parts")).cast("int").alias("part"), numbers(F.lit(blocks)).alias("block")
    )

    def count(group: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        if group.empty or sets.empty:
            return pd.DataFrame({value: [], "s": [], "support": []})
        items, known = pd.factorize(group["item"])
        flat = pd.Index(known).get_indexer(np.concatenate(sets["s"].tolist()))
        members = np.split(flat, np.cumsum(sets["s"].map(len))[:-1])
        support = held_together(group.groupby(bkey, sort=False).ngroup().to_numpy(), items, members)
        return pd.DataFrame({value: group[value].iloc[0], "s": sets["s"], "support": support})[support > 0]

    groups = [value, "part", "block"]
    schema = StructType([rows.schema[value], wanted.schema["s"], StructField("support", LongType())])
    found = dealt.groupBy(*groups).cogroup(asked.groupBy(*groups)).applyInPandas(count, schema)
    support = found.groupBy(value, "s").agg(F.sum("support").alias("support"))
    if by:
        sets = sets.crossJoin(F.broadcast(values.select(by)))
    else:
        support = support.drop(value)
    return sets.join(support, ["s", by] if by else "s", "left").select(
        key, *([by] if by else []), F.size("s").cast("int").alias("n_items"), F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def basket_memberships(baskets: DataFrame, path: str | None = None) -> DataFrame:
    """(basket number, item) rows, one per distinct item of each array basket.

    Baskets are numbered by row, so equal keys don't merge them. The rows are
    written to a new folder and read back: every use sees the same numbers.
    """
    rows = numbered(baskets).select(ROW, F.explode(F.array_distinct("items")).alias("item")).filter(F.col("item").isNotNull())
    path = path or new_run_dir(baskets.sparkSession, "basket_memberships")
    rows.write.mode("errorifexists").parquet(path)
    return baskets.sparkSession.read.parquet(path)


def itemset_support(sets: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each set (bundle_id, movie_ids), the users who rated all its movies.

    A user's basket is the distinct movies they rated; see
    :func:`containing_baskets`.
    """
    memberships = (
        ratings.filter(F.col("movie_id").isNotNull()).select("user_id", F.col("movie_id").alias("item")).distinct()
    )
    return containing_baskets(
        memberships, sets.select("bundle_id", F.col("movie_ids").alias("itemset")), key="bundle_id"
    )


def itemset_support_by_period(sets: DataFrame, ratings: DataFrame, years: int = 3) -> DataFrame:
    """For each set and period, the users who rated all its movies within that period."""
    rated = with_period(ratings.select("user_id", "movie_id", "rated_epoch"), years)
    rated = rated.filter(F.col("movie_id").isNotNull() & F.col("period").isNotNull())
    memberships = rated.select("user_id", "period", F.col("movie_id").alias("item")).distinct()
    sets = sets.filter(F.exists("movie_ids", lambda x: x.isNotNull()))
    return containing_baskets(
        memberships, sets.select("bundle_id", F.col("movie_ids").alias("itemset")), key="bundle_id", by="period"
    )
