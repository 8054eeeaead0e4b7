import random
from collections import Counter

import pytest

from reelmine.llm import repeats
from reelmine.llm.repeats import SuffixAutomaton, remove_repeats


def covered(sequences, least):
    """For each sequence, whether each element lies in a window that stands in two places."""
    windows = Counter(tuple(s[i : i + least]) for s in sequences for i in range(len(s) - least + 1))
    out = []
    for s in sequences:
        mark = [False] * len(s)
        for i in range(len(s) - least + 1):
            if windows[tuple(s[i : i + least])] > 1:
                mark[i : i + least] = [True] * least
        out.append(mark)
    return out


def test_automaton_equals_counted_windows():
    random.seed(4)
    for _ in range(300):
        rows = [[random.randrange(3) for _ in range(random.randint(0, 25))] for _ in range(random.randint(1, 5))]
        least = random.randint(1, 6)
        a = SuffixAutomaton()
        for r in rows:
            a.add(r)
        a.finish()
        for r, want in zip(rows, covered(rows, least)):
            mark = [False] * len(r)
            for start, end in a.repeated_spans(r, least):
                mark[start:end] = [True] * (end - start)
            assert mark == want


def made_texts():
    """Invented texts that share passages of all lengths around the threshold."""
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["Größe", "東京", "W1", "x y"]
    passages = [random.choices(vocabulary, k=k) for k in (34, 35, 36, 60, 200)]
    texts = []
    for i in range(120):
        words = random.choices(vocabulary, k=random.randint(0, 90))
        for _ in range(i % 3):
            at = random.randint(0, len(words))
            words[at:at] = random.choice(passages)
        texts.append(random.choice([" ", "\n", " \t "]).join(words))
    return [*texts, texts[7], texts[8], texts[8], None, "", "  ", "same " * 80, "once " * 35, "long tail " * 9000, " ".join(passages[1])]


@pytest.mark.parametrize("crowd,size", [(1000, 100_000), (3, 500)])
def test_equals_brute_force(make_docs, monkeypatch, crowd, size):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "AUTOMATON_WORDS", size)
    texts = made_texts()
    docs = make_docs(texts, extra=True).selectExpr("*", "1 AS id", "2 AS spans", "3 AS start", "4 AS kept", "5 AS piece")
    got = remove_repeats(docs)
    assert got.columns == docs.columns
    rows = {r.doc_id: r.kept for r in got.collect()}
    words = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    assert len(rows) == len(texts)
    for i, (w, gone) in enumerate(zip(words, covered(words, 35))):
        assert tuple(rows[i]) == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)), i


def test_repeated_ids_and_no_rows(make_docs):
    text = " ".join(f"n{i}" for i in range(50))
    docs = make_docs([(1, text), (1, text), (1, "other"), (None, text + " end")])
    assert sorted((r.kept.n_words, r.kept.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (50, 50), (50, 50), (51, 50)]
    assert remove_repeats(make_docs([])).count() == 0
    assert remove_repeats(make_docs(["short", None])).count() == 2
