"""Text helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def word_hashes(texts: Iterable[str], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, one after another, and each text's word count.

    Words are runs without ASCII white space; A-Z count as a-z if ``fold``.
    """
    words = [(t or "").encode("utf-8", "replace") for t in texts]
    words = [(w.lower() if fold else w).split() for w in words]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    at = 0
    for w in words:
        flat[at : at + len(w)] = w
        at += len(w)
    if not at:
        return np.empty(0, np.uint64), counts
    return pd.util.hash_array(flat, categorize=False), counts


def blocks(texts: list[str], max_chars: int = 1_000_000) -> Iterable[tuple[int, int]]:
    """Ranges (start, end) of consecutive texts of at most ``max_chars`` and 2,000 texts in all, or one longer text."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and (size + len(t) > max_chars or i - start >= 2000):
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)
