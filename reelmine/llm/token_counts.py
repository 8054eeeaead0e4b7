"""Token counts of documents under a byte-pair vocabulary with word ends.

The vocabulary's merge list ranks symbol pairs. The distinct words of a batch
lie in one ragged array; in each pass every word merges its own lowest-ranked
pair, all words at once, until no pair of any word is in the list. What is
left are the tokens. Python touches each word only to look up its count.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.words import blocks

NO_PAIR = np.int64(1 << 40)
# Counts kept by each Python worker between batches; beyond it the worker starts afresh.
KEPT_WORDS = 400_000


class PairMerger:
    """The merge list of a vocabulary file as sorted arrays, with the rules that split its input."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        end = spec["model"]["end_of_word_suffix"] or ""
        self.size = len(vocab)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], NO_PAIR)
        self.ranks = np.append(order.astype(np.int64), NO_PAIR)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = [t["content"] for t in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word (UTF-8 bytes, none empty)."""
        out = np.zeros(len(words), np.int64)
        if not words:
            return out
        length = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        sym = self.inner[raw]
        ends = np.cumsum(length) - 1
        sym[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), length)
        while len(sym):
            rank = np.full(len(sym), NO_PAIR)
            inside = word[:-1] == word[1:]
            at = np.flatnonzero(inside)
            rank[at] = self.rank(sym[at], sym[at + 1])
            starts = np.flatnonzero(np.r_[True, ~inside])
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(sym)])
            done = least == NO_PAIR
            out[word[starts[done]]] = sizes[done]
            hit = (rank == np.repeat(least, sizes)) & (rank != NO_PAIR)
            pos = np.flatnonzero(hit)
            # In a run such as "aaa" the hits overlap: only every second one, from the left, merges.
            first = np.r_[True, np.diff(pos) > 1] if len(pos) else np.empty(0, bool)
            run = np.maximum.accumulate(np.where(first, np.arange(len(pos)), 0))
            pos = pos[(np.arange(len(pos)) - run) % 2 == 0]
            sym[pos] = self.made[rank[pos]]
            keep = np.repeat(~done, sizes)
            keep[pos + 1] = False
            sym, word = sym[keep], word[keep]
        return out


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def text_counter(merger: PairMerger):
    """A function from a list of texts to their token counts."""
    words_of = regex.compile(merger.pattern).findall
    special = regex.compile("|".join(map(regex.escape, merger.special))) if merger.special else None
    known: dict[str, int] = {"": 0}

    def chunks(text: str) -> list[str]:
        # Lower-casing letter by letter: a capital sigma never takes its word-final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.replace("\n", " ").split(" ")

    def counts(texts: list[str]) -> list[int]:
        specials = [0] * len(texts)
        parts = []
        for i, t in enumerate(texts):
            if special and "<|" in t:
                pieces = special.split(t)
                specials[i] = len(pieces) - 1
                parts.append([c for p in pieces for c in chunks(p)])
            else:
                parts.append(chunks(t))
        if len(known) > KEPT_WORDS:
            known.clear()
        new = list(set().union(*parts) - known.keys())
        words = [words_of(c) for c in new]
        distinct = list({w for ws in words for w in ws})
        tokens = dict(zip(distinct, merger.count([w.encode("utf-8", "replace") for w in distinct]).tolist()))
        known.update((c, sum(map(tokens.__getitem__, ws))) for c, ws in zip(new, words))
        return [s + sum(map(known.__getitem__, p)) for s, p in zip(specials, parts)]

    return counts


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text in column ``name``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read once by the
    driver and broadcast (a vocabulary has a fixed size). No begin or end
    tokens are counted; special strings inside a text count as one token each.
    A null or empty text has 0 tokens.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(PairMerger(json.load(f)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(shared.value)
        for texts in batches:
            rows = texts.tolist()
            yield pd.Series([n for start, end in blocks(rows) for n in count(rows[start:end])], dtype="int64")

    return docs.withColumn(name, tokens(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
