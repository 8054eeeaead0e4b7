"""Documents that share nearly all word n-grams, joined by vertical partitioning.

The n-grams of all documents have one global order, that of their hashes. The
order is cut into fragments, more of them than n-grams in which two linked
documents can differ, so at least one fragment of such a pair is the same.
Where so few n-grams fall into a fragment that many are empty, runs of
neighbouring n-grams take their place: the differences of a linked pair part
its common n-grams into runs, and one of these is long.
Documents with a common fragment are candidates; counts of their n-grams along
the order rule out most of those that share it by chance. The rest gather in
families. Within a family the n-gram order is again cut into fragments; the overlap of
every pair is counted fragment by fragment and summed.

Equal n-gram sets count as one from the start. Families, and the documents with
one common fragment, are cut into blocks of bounded size, so neither copies nor
large groups meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmine.llm.components import connected_components
from reelmine.llm.saved import saved
from reelmine.llm.words import blocks, word_hashes
from reelmine.operators.joins import lookup_join

# Texts of a family that one task compares at once, in two blocks of half as many.
BLOCK = 700
# N-grams per fragment when overlaps are counted.
FRAGMENT = 4096
# With so many fragments, linked documents surely share one of more than TINY n-grams.
MANY, TINY = 80, 2
LEAST_CUT = 80
# Stretches of the n-gram order for which a set's n-grams are counted.
STRETCHES = 64
# Sets with a common fragment whose counts one task compares at once, in two blocks of half as many.
COUNTED_GROUP = 8000

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * ODD
    h = (h ^ (h >> np.uint64(29))) * ODD
    return h ^ (h >> np.uint64(32))


def ngram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted distinct hashed n-grams of each text; a shorter text is one n-gram, one without words none."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    grams = mixed(hashes)
    for _ in range(n - 1):
        grams = mixed(grams[:-1] + hashes[len(hashes) - len(grams) + 1 :]) if len(grams) else grams
    out = []
    for end, k in zip(ends.tolist(), counts.tolist()):
        if k >= n:
            out.append(np.unique(grams[end - k : end - n + 1]))
        else:
            whole = np.uint64(k)
            for h in hashes[end - k : end]:
                whole = mixed(np.array([whole]) * ODD + h)[0]
            out.append(np.array([whole] if k else [], np.uint64))
    return out


class Fragments:
    """Cuts n-gram sets so that linked ones share a fragment; ``percent`` is the least similarity.

    Set sizes fall into classes so wide that linked sets lie in the same or
    neighbouring ones. Each class is cut together with the next larger one,
    with the number of fragments that their largest difference asks for. Where
    these would often be empty, ``runs`` has the length of a run of
    neighbouring n-grams that any two linked sets of these classes share.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        sizes = [1]
        while sizes[-1] < largest:
            sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // percent)))
        self.starts = np.array(sizes)
        top = self.starts[1:-1] + self.starts[2:] - 2
        self.numbers = top * (100 - percent) // (100 + percent) + 1
        # Below LEAST_CUT percent, fragments hold few n-grams at every size.
        by_runs = self.numbers[self.numbers < MANY] if percent >= LEAST_CUT else self.numbers
        self.runs = [self.common_run(int(start), int(n) - 1, percent) for start, n in zip(self.starts, by_runs)]

    @staticmethod
    def common_run(least: int, most: int, percent: int) -> int:
        """Length of the longest run that linked sets of ``least`` or more n-grams surely share; ``most`` is their largest difference.

        With d differences the common n-grams lie in at most d + 1 runs. The
        share that the similarity asks of each run grows with d.
        """

        def asked(d: int) -> int:
            return -(-percent * d // ((100 - percent) * (d + 1)))

        runs = [max(asked(d), -(-(least - d // 2) // (d + 1))) for d in range(1, min(most, MANY) + 1)]
        return min(runs + [asked(MANY)] * (most > MANY), default=0)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the set's fragments. Sets too small to differ and be linked have none."""
        at = int(np.searchsorted(self.starts, len(grams), "right")) - 1
        sums = np.r_[np.uint64(0), np.cumsum(mixed(grams))]
        out = []
        levels = [level for level in (at - 1, at) if level >= 0 and self.numbers[level] > 1]
        for run in {self.runs[level] for level in levels if level < len(self.runs)}:
            # Of the parts of each run the one with the least hash is a key, so equal runs have a key in common.
            part = min(run, max(3, (run + 1) // 2))
            parts = mixed((sums[part:] - sums[:-part]) * ODD + np.uint64(run))
            if len(parts):
                out.append(np.unique(sliding_window_view(parts, min(run - part + 1, len(parts))).min(axis=1)))
        for level in levels:
            if level < len(self.runs):
                continue
            n = int(self.numbers[level])
            edges = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
            cuts = np.r_[0, np.searchsorted(grams, edges), len(grams)]
            keys = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) * ODD + np.uint64(level << 40) + np.arange(n, dtype=np.uint64))
            out.append(keys[np.diff(cuts) > TINY])
        return np.concatenate(out) if out else np.empty(0, np.uint64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets, counted fragment by fragment of the n-gram order and summed."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times > 1  # an n-gram of one set adds to no overlap
    place = np.cumsum(shared) - 1
    used = shared[column]
    column, owner = place[column[used]], owner[used]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32 if max(map(len, sets)) < 1 << 24 else np.float64)
    for start in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(column, (start, start + FRAGMENT))
        part = np.zeros((len(sets), FRAGMENT), total.dtype)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links of at least ``percent`` similarity."""
    common = overlaps(sets)
    size = np.array([len(s) for s in sets])
    link = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(link, True)
    root = np.arange(len(sets))
    while True:
        low = np.where(link, root[None, :], len(sets)).min(axis=1)
        if (low == root).all():
            return root
        root = low


def stretch_counts(grams: np.ndarray) -> bytes:
    """How many of the set's n-grams lie in each stretch of the order, up to 255."""
    return np.minimum(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=STRETCHES), 255).astype(np.uint8).tobytes()


def measured_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and the set's number; for one of equal sets in a task also fragment keys and counts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter, seen = Fragments(percent), set()
        for b in batches:
            rows = []
            texts = b["text"].tolist()
            for start, end in blocks(texts):
                for doc_id, grams in zip(b["doc_id"][start:end], ngram_sets(texts[start:end], n)):
                    number = int(mixed(np.array([mixed(grams).sum() + np.uint64(len(grams))]))[0].astype(np.int64)) if len(grams) else None
                    new = number is not None and number not in seen
                    seen.add(number)
                    rows.append((doc_id, len(grams), number, *((cutter.keys(grams).astype(np.int64), stretch_counts(grams)) if new else (None, None))))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "keys", "counts"])
            yield out.astype({"set_id": "Int64"})

    schema = "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>, counts binary"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(measure, schema)


def plausible(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Sets with equal ``key`` whose counts don't rule out the wanted similarity, each linked to one of them.

    Sets differ in at least as many n-grams as their counts do in all. Sets
    that such pairs connect are all linked to the first of them, so there is
    at most one link for each row.
    """
    key, ids, size = (rows[c].to_numpy() for c in ("key", "set_id", "n_shingles"))
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(-1, STRETCHES).astype(np.int16)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    lengths = np.diff(np.r_[starts, len(key)])
    first = np.repeat(starts, lengths)

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.abs(counts[i] - counts[j]).sum(axis=1) * (100 + percent) <= (size[i] + size[j]) * (100 - percent)

    every = np.arange(len(key))
    close = near(every, first)
    links = [np.stack([every[close], first[close]])]
    for i in np.flatnonzero(~close):
        group = np.arange(first[i] + 1, first[i] + lengths[np.searchsorted(starts, first[i])])
        group = group[near(np.full(len(group), i), group)]
        links.append(np.stack([np.full(len(group), i), group]))
    a, b = np.concatenate(links, axis=1)
    root = every
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return pd.DataFrame({"node": ids, "near": ids[root]})[ids != ids[root]].drop_duplicates()
        root = low


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a stream of rows sorted by ``keys``, each complete."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        groups = [g for _, g in b.groupby(keys, sort=False)]
        yield from groups[:-1]
        rest = groups[-1] if groups else None
    if rest is not None:
        yield rest


def in_pairs_of_blocks(rows: DataFrame, member: str) -> DataFrame:
    """``rows`` dealt to pairs of blocks, ``a`` and ``b``, so that any two rows of a group meet in one.

    Column ``blocks`` has the number of blocks of the row's group. Up to two
    stay together; of more, each row goes to all pairs of its block.
    """
    few = F.col("blocks") <= 2
    other = F.explode(F.when(few, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own"))))
    dealt = rows.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")).withColumn("other", other)
    return dealt.withColumns({"a": F.when(few, 0).otherwise(F.least("own", "other")), "b": F.when(few, 0).otherwise(F.greatest("own", "other"))}).drop("own", "other", "blocks")


def similar_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (node, near) between different n-gram sets, enough of them to connect all that are linked."""
    same = Window.partitionBy("key")
    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    blocks_of_key = F.ceil(F.count("*").over(same) / (COUNTED_GROUP // 2)).cast("int")
    held = keyed.withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same), "blocks": blocks_of_key}).where("low != high")
    shared = in_pairs_of_blocks(held, "set_id").select(F.when(F.col("b") == 0, F.col("key")).otherwise(F.xxhash64("key", "a", "b")).alias("key"), "set_id")
    counted = sets.where("counts is not null").select("set_id", "n_shingles", "counts").distinct()

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            if len(b):
                ended = (b["key"] != b["key"].iloc[-1]).to_numpy()
                rest = b[~ended]
                if ended.any():
                    yield plausible(b[ended], percent)
        if rest is not None:
            yield plausible(rest, percent)

    sorted_keys = shared.join(counted, "set_id").repartition("key").sortWithinPartitions("key", "set_id")
    families = connected_components(sorted_keys.mapInPandas(candidates, "node bigint, near bigint"))
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / (BLOCK // 2)).cast("int").alias("blocks"))
    reader = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    # A family of several blocks is compared two blocks at a time.
    members = in_pairs_of_blocks(families.join(sizes, "root").join(reader.withColumnRenamed("set_id", "node"), "node"), "node")
    members = members.select("doc_id", F.col("node").alias("set_id"), "root", "a", "b")
    members = saved(members, "families")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in whole_groups(batches, ["root", "a", "b"]):
            ids = g["set_id"].to_numpy()
            near = ids[linked_to(ngram_sets(g["text"].tolist(), n), percent)]
            yield pd.DataFrame({"node": ids[near != ids], "near": near[near != ids]})

    keys = ["root", "a", "b"]
    texts = lookup_join(docs.select("doc_id", "text"), members, "doc_id")
    return texts.select("set_id", "text", *keys).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "node bigint, near bigint")


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Each document's group of near copies: doc_id, n_shingles and component_id.

    Two documents are linked if the common share of their distinct word
    n-grams is at least ``percent``; component_id is the smallest doc_id that
    links lead to, the document's own if there are none. Null, empty and
    blank texts have no n-grams and no links. Ids must not be null.
    """
    sets = saved(measured_sets(docs, n, percent), "ngram_sets")
    roots = connected_components(saved(similar_sets(docs, sets, n, percent), "ngram_links"))
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    grouped = first.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(least, "root").select("set_id", "component_id")
    return sets.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
