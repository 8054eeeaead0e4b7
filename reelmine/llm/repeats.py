"""Removal of long passages that stand more than once in a corpus.

A passage counts as repeated if it has at least ``least`` words and starts
elsewhere too. What could repeat is gathered in reference shards, each of which
becomes a suffix automaton; texts run through it, and it tells for every word
how long a passage ending there is known from two places. Spans over the
threshold go.

No automaton of a whole corpus fits into memory, and running every text through
every shard would cost the square of the corpus. So each window of ``least``
words is dealt to the shard named by the smallest hash among its word n-grams:
equal windows meet in one shard, and a text only visits shards that know
something of it. Windows with an n-gram that stands nowhere else stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.saved import saved
from reelmine.llm.words import blocks, word_hashes
from reelmine.operators.joins import lookup_join

# Words of the n-grams that deal windows to shards.
GRAM = 12
# Words of one automaton; a shard holds several if its pieces have more.
AUTOMATON_WORDS = 100_000
# Different pieces around one n-gram beyond which they are dealt out window by window.
CROWD = 1000

ODD = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All substrings of the added sequences, each with the number of places where it stands."""

    def __init__(self):
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.places.append(0)
        return len(self.link) - 1

    def _exact(self, p: int, c: int) -> int:
        """The state of ``p``'s longest string followed by ``c``, split off if longer strings share it."""
        q = self.after[p][c]
        if self.length[q] == self.length[p] + 1:
            return q
        new = self._state(self.length[p] + 1, self.link[q], dict(self.after[q]))
        self.link[q] = new
        while p >= 0 and self.after[p].get(c) == q:
            self.after[p][c] = new
            p = self.link[p]
        return new

    def add(self, sequence: list[int], times: int = 1) -> None:
        """Add a sequence that stands in ``times`` places."""
        last = 0
        for c in sequence:
            if c in self.after[last]:
                last = self._exact(last, c)
            else:
                p, last = last, self._state(self.length[last] + 1, 0, {})
                while p >= 0 and c not in self.after[p]:
                    self.after[p][c] = last
                    p = self.link[p]
                if p >= 0:
                    self.link[last] = self._exact(p, c)
            self.places[last] += times

    def finish(self) -> None:
        """Count each string wherever a longer one ends with it. Call once, after the last sequence."""
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[s]] += self.places[s]

    def repeated_spans(self, sequence: list[int], least: int) -> list[tuple[int, int]]:
        """The stretches (start, end) of an added sequence covered by strings of ``least`` or more that stand twice."""
        after, link, length, places = self.after, self.link, self.length, self.places
        spans: list[tuple[int, int]] = []
        state = known = 0
        for i, c in enumerate(sequence, 1):
            state, known = after[state][c], known + 1
            while state and places[state] < 2:
                state = link[state]
                known = length[state]
            if known >= least:
                if spans and i - known <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i)
                else:
                    spans.append((i - known, i))
        return spans


def window_anchors(hashes: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, end) for each stretch of windows that share their smallest n-gram, the first of equal ones.

    ``hashes`` holds the words of several texts with ``counts`` words each; a
    window lies in one text. ``start`` to ``end`` are the words of its windows.
    """
    gram = min(GRAM, least)
    if len(hashes) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * ODD + hashes[i : i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * ODD
    low, at = grams, np.arange(len(grams))

    def merged(step: int) -> tuple[np.ndarray, np.ndarray]:
        if not step:
            return low, at
        later = low[step:] < low[:-step]
        return np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])

    width, wanted = 1, least - gram + 1
    while width * 2 <= wanted:
        low, at = merged(width)
        width *= 2
    low, at = merged(wanted - width)
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.flatnonzero(text[: len(at)] == text[least - 1 :])
    at = at[windows]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return grams[at[first]].view(np.int64), windows[first], windows[last] + least


def anchored(texts: DataFrame, least: int) -> DataFrame:
    """(id, anchor, start, end) lists of each text (id, text) of at least ``least`` words."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, rows = b["id"].tolist(), b["text"].tolist()
            for low, high in blocks(rows):
                hashes, counts = word_hashes(rows[low:high], fold=False)
                anchor, start, end = window_anchors(hashes, counts, least)
                edges = np.concatenate([[0], np.cumsum(counts)])
                cuts = np.searchsorted(start, edges)
                out = [(ids[low + i], anchor[a:z], start[a:z] - edges[i], end[a:z] - edges[i]) for i, (a, z) in enumerate(zip(cuts, cuts[1:])) if a < z]
                yield pd.DataFrame(out, columns=["id", "anchor", "start", "end"])

    return texts.mapInPandas(anchors, "id binary, anchor array<bigint>, start array<bigint>, end array<bigint>")


def cut_pieces(texts: DataFrame) -> DataFrame:
    """(id, start, anchor, words) of each piece that ``texts`` (id, text, anchor, start, end: lists) names; words are hashes."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = b["text"].tolist()
            for low, high in blocks(rows):
                hashes, counts = word_hashes(rows[low:high], fold=False)
                hashes, edges = hashes.view(np.int64), np.concatenate([[0], np.cumsum(counts)]).tolist()
                part = b.iloc[low:high]
                sizes = part["start"].map(len).to_numpy()
                start, end = np.concatenate(part["start"].tolist()), np.concatenate(part["end"].tolist())
                base = np.repeat(edges[:-1], sizes)
                words = [hashes[s:e] for s, e in zip((base + start).tolist(), (base + end).tolist())]
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), sizes), "start": start, "anchor": np.concatenate(part["anchor"].tolist()), "words": words})

    return texts.mapInPandas(pieces, "id binary, start bigint, anchor bigint, words array<bigint>")


def uncrowded(pieces: DataFrame, least: int) -> DataFrame:
    """``pieces`` with those of crowded anchors cut into their single windows, each dealt by its own words.

    A passage in very many texts has as many different surroundings, and all
    pieces at its edges share an anchor.
    """
    different = pieces.select("anchor", "piece").distinct().groupBy("anchor").count()
    crowded = saved(different.where(F.col("count") > CROWD).select("anchor"), "repeats")
    if crowded.isEmpty():
        return pieces
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - least), lambda i: F.struct(i.alias("i"), F.slice("words", i + 1, least).alias("words")))
    single = lookup_join(pieces, crowded, "anchor", "left_semi").select("id", "start", F.explode(windows).alias("w"))
    single = single.select("id", (F.col("start") + F.col("w.i")).alias("start"), F.xxhash64("w.words").alias("anchor"), "w.words").withColumn("piece", F.col("anchor"))
    return lookup_join(pieces, crowded, "anchor", "left_anti").unionByName(single)


def repeats_in_pieces(pieces: DataFrame, least: int) -> DataFrame:
    """(piece, start, end): the repeated spans of each piece, from the automata of all shards."""
    distinct = pieces.groupBy("anchor", "piece", "words").agg(F.count(F.lit(1)).alias("times"))

    def spans(shard: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(np.concatenate(shard["words"].tolist()))[0].tolist()
        ends = np.cumsum(shard["words"].map(len)).tolist()
        rows = [codes[a:z] for a, z in zip([0, *ends], ends)]
        automaton = SuffixAutomaton()
        for row, times in zip(rows, shard["times"].tolist()):
            automaton.add(row, times)
        automaton.finish()
        found = [(p, *span) for p, row in zip(shard["piece"].tolist(), rows) for span in automaton.repeated_spans(row, least)]
        return pd.DataFrame(found, columns=["piece", "start", "end"])

    def automata(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = rows["words"].map(len)
        before = (sizes.cumsum() - sizes).groupby(rows["anchor"]).transform("min")
        for _, shard in rows.groupby(before // AUTOMATON_WORDS):
            yield spans(shard)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; the last anchor of a batch may go on in the next."""
        held = None
        for b in batches:
            if len(b):
                held = pd.concat([held, b], ignore_index=True) if held is not None else b
                last = held["anchor"] == held["anchor"].iloc[-1]
                yield from automata(held[~last])
                held = held[last]
        if held is not None:
            yield from automata(held)

    return distinct.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(shards, "piece bigint, start bigint, end bigint")


def text_id(text: str) -> Column:
    """The MD5 of a text; equal texts have equal repeats."""
    return F.unhex(F.md5(text))


def repeated_passages(docs: DataFrame, text: str = "text", least: int = 35) -> DataFrame:
    """(id, spans): for each text with repeated passages its MD5 and where they lie, as sorted (start, end) words.

    Every row counts as a place of its own, so a text of ``least`` words or
    more that stands in two rows is repeated as a whole.
    """
    texts = docs.select(text_id(text).alias("id"), F.col(text).alias("text")).where("text is not null")
    anchors = saved(anchored(texts, least), "repeats").select("id", F.explode(F.arrays_zip("anchor", "start", "end")).alias("a")).select("id", "a.*")
    shared = saved(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats")
    near = lookup_join(anchors, shared, "anchor", "left_semi").groupBy("id").agg(F.collect_set(F.struct("start", "end", "anchor")).alias("a"))
    near = saved(near.select("id", "a.start", "a.end", "a.anchor"), "repeats")
    # The list of places grows with the texts, so it is never broadcast.
    pieces = saved(cut_pieces(texts.join(near.hint("merge"), "id")).withColumn("piece", F.xxhash64("words")), "repeats")
    pieces = uncrowded(pieces, least)
    spans = saved(repeats_in_pieces(pieces, least).distinct(), "repeats").withColumnsRenamed({"start": "first", "end": "last"})
    found = lookup_join(pieces.select("id", "start", "piece").distinct(), spans, "piece")
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("end"))
    return found.groupBy("id").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", least: int = 35, name: str = "kept") -> DataFrame:
    """``docs`` with what is left of each text in ``name``, a struct that replaces a column of that name.

    Its fields are n_words, n_removed and text, the kept words joined by
    blanks. A word is a run without ASCII white space, compared as written. A
    word goes if it lies in ``least`` consecutive words of its text that also
    start at another place of any text, its own included. Null and empty texts
    have no words.
    """
    spans = saved(repeated_passages(docs, text, least).select("id", "spans.start", "spans.end"), "repeats")
    spans = spans.withColumnsRenamed({"id": "_id", "start": "_start", "end": "_end"})

    @F.pandas_udf("n_words long, n_removed long, text string")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            rows = []
            for t, start, end in zip(texts, starts, ends):
                words = (t or "").encode("utf-8", "replace").split()
                left, at = words, 0
                if start is not None:
                    left = []
                    for a, z in zip(start, end):
                        left += words[at:a]
                        at = max(at, z)
                    left += words[at:]
                rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    found = lookup_join(docs.withColumn("_id", text_id(text)), spans, "_id", "left")
    return found.withColumn(name, kept(text, "_start", "_end")).select(*dict.fromkeys([*docs.columns, name]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, with a checksum of the words that are kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    left = remove_repeats(docs).select("doc_id", "kept.*")
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
