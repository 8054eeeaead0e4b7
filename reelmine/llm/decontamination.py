"""Benchmark passages in documents, found despite small edits.

A benchmark item may differ from its copy in a document by an error budget, a
share of its length. Cut into one piece more than the budget, at least one
piece of any such copy is unchanged. An automaton finds all exact pieces in a
text; around each hit Myers' bit-parallel algorithm measures the edit distance.

Items often share wording, and a shared piece hits for all of them. An edit
changes at most three of an item's three-letter runs, so before any distance is
measured, items that lack too many of their runs around a hit are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelmine.llm.saved import saved
from reelmine.operators.joins import lookup_join

# Shorter items have no error budget: a letter more or less makes another question of them.
LEAST_CHARS = 25
# Items of fewer words occur in ordinary text by chance; they count where they fill a line.
LEAST_WORDS = 3
BLOCK_CHARS = 1_000_000
RUN = 3


def plain(text: str) -> str:
    """Lower case with blanks for other white space, letter for letter at the same places."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        x = eq | down
        diagonal = (((eq & up) + up) ^ up) | eq
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        score += 1 if plus & top else -1 if minus & top else 0
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(x | plus)), plus & x
        if score < best:
            best, end = score, j
    return best, end


def letter_runs(text: str) -> np.ndarray:
    """A 16-bit hash of each run of three letters in ``text``."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(c) < RUN:
        return np.empty(0, np.uint16)
    mixed = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA6B) + c[2:]
    return (mixed * np.uint32(0xC2B2AE35) >> np.uint32(16)).astype(np.uint16)


def stands_alone(text: str, start: int, end: int, line: bool) -> bool:
    """Whether ``text[start:end]`` begins and ends at word boundaries, or fills its ``line`` but for blanks."""
    if line:
        while start and text[start - 1] in " \t":
            start -= 1
        while text[end : end + 1] in (" ", "\t"):
            end += 1
        return text[start - 1 : start] in ("", "\r", "\n") and text[end : end + 1] in ("", "\r", "\n")
    return not (start and text[start - 1].isalnum() and text[start].isalnum()) and not (text[end : end + 1].isalnum() and text[end - 1].isalnum())


def automaton(words: dict[str, tuple]) -> ahocorasick.Automaton:
    """Finds all keys of ``words`` in a text, with their values."""
    made = ahocorasick.Automaton()
    for word, value in words.items():
        made.add_word(word, value)
    if words:
        made.make_automaton()
    return made


class PassageFinder:
    """Finds copies of the given items, (item_id, text), in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        ids: dict[str, list[int]] = {}
        for i, t in items:
            ids.setdefault(plain(t).strip(), []).append(i)
        ids.pop("", None)
        self.short = automaton({t: (same, len(t), len(t.split()) < LEAST_WORDS) for t, same in ids.items() if len(t) < LEAST_CHARS})
        self.items = [(same, t, int(len(t) * error_rate)) for t, same in ids.items() if len(t) >= LEAST_CHARS]
        runs = [letter_runs(t) for _, t, _ in self.items]
        self.runs = np.concatenate(runs) if runs else np.empty(0, np.uint16)
        self.n_runs = np.array([len(r) for r in runs], np.int64)
        self.first_run = np.cumsum(self.n_runs) - self.n_runs
        self.changed_runs = np.array([RUN * budget for _, _, budget in self.items], np.int64)
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, t, budget) in enumerate(self.items):
            cuts = [len(t) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(t[a:b], []).append((n, b))
        hits = {}
        for piece, places in pieces.items():
            n, b = np.array(places, np.int64).T
            budget = np.array([self.items[i][2] for i in n])
            length = np.array([len(self.items[i][1]) for i in n])
            # How far the copies can reach to both sides of the piece's end.
            hits[piece] = (n, b, int((b + budget).max()), int((length - b + budget).max()))
        self.pieces = automaton(hits)

    def likely(self, n: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Which of the items ``n`` have enough of their letter runs in ``around``."""
        counts = self.n_runs[n]
        ends = np.cumsum(counts)
        places = np.repeat(self.first_run[n] - ends + counts, counts) + np.arange(ends[-1])
        present = np.zeros(1 << 16, bool)
        present[around] = True
        lacking = np.concatenate([[0], np.cumsum(~present[self.runs[places]])])
        return lacking[ends] - lacking[ends - counts] <= self.changed_runs[n]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, first character, characters, distance) of the closest copy of each item in ``text``."""
        original, text = text, plain(text)
        found, seen_short = [], set()
        for last, (same, length, line) in self.short.iter(text) if len(self.short) else ():
            start = last + 1 - length
            if same[0] not in seen_short and stands_alone(original, start, last + 1, line):
                seen_short.add(same[0])
                found.extend((item_id, start, length, 0) for item_id in same)
        if not self.items:
            return found
        runs = letter_runs(text)
        starts: dict[int, set[int]] = {}
        for last, (n, b, before, after) in self.pieces.iter(text):
            end = last + 1
            near = self.likely(n, runs[max(end - before, 0) : end + after])
            for i, start in zip(n[near].tolist(), (end - b[near]).tolist()):
                starts.setdefault(i, set()).add(start)
        for n, at in starts.items():
            same, item, budget = self.items[n]
            best, seen = None, -1
            for start in sorted(at):
                if start <= seen:
                    continue
                # One look covers all hits whose copies would start within the next stretch.
                seen = start + len(item)
                left = max(start - budget, 0)
                distance, end = closest(item, text[left : seen + len(item) + budget])
                if distance <= budget and (best is None or distance < best[2]):
                    back, length = closest(item[::-1], text[max(left + end - len(item) - budget, 0) : left + end][::-1])
                    best = (left + end - length, length, distance)
            if best:
                found.extend((item_id, *best) for item_id in same)
        return found


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark items in blocks of bounded size, however many there are."""
    block, size = [], 0
    for r in items.where("item_id is not null and text is not null").distinct().toLocalIterator():
        block.append((r["item_id"], r["text"]))
        size += len(r["text"])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(docs: DataFrame, items: DataFrame, error_rate: float = 0.08, key: str = "doc_id") -> DataFrame:
    """Copies of ``items`` (item_id, text) in ``docs`` (``key``, text), each with up to ``error_rate`` edits per character.

    One row per document and item: key, item_id, first (character, from 0),
    length and distance of the closest copy. Case and the kind of white space
    don't count. Items under 25 characters must occur unchanged between word
    boundaries, and those of one or two words must fill a line. Null or empty
    texts and items hold nothing.
    """
    key_type = dict(docs.dtypes)[key]
    schema = f"`{key}` {key_type}, item_id bigint, first bigint, length bigint, distance int"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(shared.value, error_rate)
            for b in batches:
                rows = [(k, *hit) for k, t in zip(b[key], b["text"]) for hit in finder.find(t)]
                yield pd.DataFrame(rows, columns=[key, "item_id", "first", "length", "distance"])

        return docs.where("text is not null").select(key, "text").mapInPandas(matches, schema)

    parts = [search(block) for block in item_blocks(items)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, items: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows with a null id and a passage stay."""
    found = saved(benchmark_passages(docs, items, error_rate).select("doc_id").distinct(), "passages")
    return lookup_join(docs, found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text"))
