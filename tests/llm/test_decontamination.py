import random
import time

from reelmine.llm.decontamination import PassageFinder, benchmark_passages, closest, without_passages


def levenshtein_in(item, text):
    """Least distance of ``item`` to a part of ``text``, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != c)))
        row = new
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_full_table():
    random.seed(1)
    for _ in range(500):
        a, b = ("".join(random.choice("abc") for _ in range(random.randint(1, n))) for n in (14, 30))
        assert closest(a, b)[0] == levenshtein_in(a, b)


def test_finds_copies_within_the_budget(spark, make_docs):
    item = "Which of the seven rivers named in the treaty crosses the old border twice before it meets the sea?"
    near = item.replace("seven", "sevn").replace("treaty", "treaties").upper()
    far = item[:50] + " something else entirely"
    texts = [f"before {item} after", f"before\n{near} after", far, None, "", item, "filler text " * 20000 + item, item[:20]]
    items = spark.createDataFrame([(1, item), (2, None), (3, "the"), (4, ""), (1, item)], "item_id bigint, text string")
    docs = make_docs(texts, extra=True)
    got = {r.doc_id: r for r in benchmark_passages(docs, items).collect()}
    assert set(got) == {0, 1, 5, 6} and {r.item_id for r in got.values()} == {1}
    assert (got[0].first, got[0].length, got[0].distance) == (7, len(item), 0)
    assert got[1].distance == levenshtein_in(item.lower(), near.lower())
    kept = without_passages(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 7}
    assert benchmark_passages(docs, items.limit(0)).count() == 0 == benchmark_passages(docs.limit(0), items).count()


def test_equals_measuring_every_item_in_every_text():
    random.seed(6)
    words = ["".join(random.choice("abcde") for _ in range(random.randint(1, 7))) for _ in range(40)]
    phrase = lambda n: " ".join(random.choice(words) for _ in range(n))
    opening = phrase(6)
    items = [(i, (opening + " " if i % 3 else "") + phrase(random.randint(5, 20))) for i in range(60)]
    items = [(i, t) for i, t in items if len(t) >= 25]
    finder = PassageFinder(items, 0.08)
    n_found = 0
    for _ in range(60):
        copy = list(random.choice(items)[1])
        for _ in range(random.randint(0, 9)):
            at = random.randrange(len(copy))
            copy[at : at + random.randint(0, 1)] = random.choice(["", "x", "a"])
        text = phrase(random.randint(0, 20)) + " " + "".join(copy) + " " + phrase(random.randint(0, 20))
        distances = {i: levenshtein_in(t, text) for i, t in items}
        expected = {i: distances[i] for i, t in items if distances[i] <= int(len(t) * 0.08)}
        assert {i: d for i, _, _, d in finder.find(text)} == expected
        n_found += len(expected)
    assert n_found > 20


def test_short_items_stand_between_word_boundaries_or_fill_a_line():
    finder = PassageFinder([(1, "Who wrote Hamlet?"), (2, "is it so"), (3, "Hamlet"), (4, "Who wrote hamlet?"), (5, "a")], 0.08)
    found = lambda text: sorted(i for i, *_ in finder.find(text))
    assert found("Q: who\nwrote HAMLET? A: him") == [1, 4]
    assert found("who wrote Hamlets?") == [] == found("this it so") == found("is it some") == found("by Hamlet, a prince")
    assert found("(is it so)") == [2] and found("one\n  hamlet \ntwo") == [3] and found("A") == [5] and found("") == []


def test_items_with_the_same_opening_cost_little():
    random.seed(2)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(5))
    opening = "Read the passage below and choose the answer that fits it best. "
    items = [(i, opening + " ".join(word() for _ in range(15))) for i in range(2000)]
    finder = PassageFinder(items, 0.08)
    text = " ".join(word() for _ in range(150)) + " " + items[77][1] + " " + opening + " ".join(word() for _ in range(150))
    begun = time.process_time()
    assert [(i, d) for i, _, _, d in finder.find(text)] == [(77, 0)]
    assert time.process_time() - begun < 1
