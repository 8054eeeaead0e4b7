import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelmine.llm.components import connected_components
from reelmine.llm.ngram_join import Fragments, plausible, similar_documents, stretch_counts


def groups(texts, n, percent):
    """Smallest linked number of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def made_up_texts():
    random.seed(6)
    vocabulary = ["".join(random.choice("abcdefghij") for _ in range(4)) for _ in range(300)]
    texts = [None, "", "  ", "one", "One", "two words", "a b c", "A\tB\nc"]
    for length in (12, 40, 90, 400):
        for _ in range(3):
            base = random.choices(vocabulary, k=length)
            for edits in (0, 0, 1, 1, 2, 3, 6):
                copy = list(base)
                for _ in range(edits):
                    copy[random.randrange(len(copy))] = random.choice(vocabulary)
                texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(make_docs, n, percent):
    texts = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(texts, extra=True), n, percent).collect()}
    assert got == groups(texts, n, percent)


def test_families_of_several_blocks(make_docs, monkeypatch):
    monkeypatch.setattr("reelmine.llm.ngram_join.BLOCK", 6)
    texts = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(texts), 3, 90).collect()}
    assert got == groups(texts, 3, 90)


def random_set(rng, size):
    return np.unique(rng.integers(0, 1 << 64, size, np.uint64))


@pytest.mark.parametrize("percent", [80, 90])
def test_only_sets_with_common_ngrams_share_keys(percent):
    rng, cutter = np.random.default_rng(4), Fragments(percent)
    held = Counter(k for size in (5, 20, 60, 200, 280) for _ in range(300) for k in set(cutter.keys(random_set(rng, size)).tolist()))
    assert max(held.values()) == 1


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_key(percent):
    rng, cutter = np.random.default_rng(5), Fragments(percent)
    for size in [*range(2, 120), *range(120, 900, 13)] * 4:
        a = random_set(rng, size)
        most = size * (100 - percent) // 100  # so many can go, or half as many be exchanged
        gone = int(rng.integers(0, most + 1))
        new = min((most - gone) * 100 // percent, int(rng.integers(0, 3)))
        b = np.union1d(rng.permutation(a)[gone:], random_set(rng, new))
        common = len(np.intersect1d(a, b))
        if common < size + len(b) - common and 100 * common >= percent * (size + len(b) - common):
            assert np.intersect1d(cutter.keys(a), cutter.keys(b)).size, (size, gone, new)


def test_large_groups_with_a_common_key_are_told_apart():
    rng = np.random.default_rng(6)
    sets = [random_set(rng, 100) for _ in range(2500)]
    sets.append(sets[7][1:])
    rows = pd.DataFrame({"key": 1, "set_id": range(len(sets)), "n_shingles": [len(s) for s in sets], "counts": [stretch_counts(s) for s in sets]})
    assert plausible(rows, 80).values.tolist() == [[2500, 7]]


def test_groups_with_a_common_key_of_several_blocks(make_docs, monkeypatch):
    monkeypatch.setattr("reelmine.llm.ngram_join.COUNTED_GROUP", 4)
    texts = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(texts), 5, 80).collect()}
    assert got == groups(texts, 5, 80)


def test_empty_table(make_docs):
    assert similar_documents(make_docs([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 6), (6, 5), (5, 6)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 140)}, 5: 5, 6: 5}
