import re

from reelmine.llm.licenses import NOTICES, PHRASES, document_licenses, license_spans

GRANT = next(n for n, label in NOTICES.items() if label == "mit")


def test_labels_and_places(make_docs):
    edited = GRANT.replace("free of charge", "free of any charge").replace("obtaining", "getting")
    texts = [
        "Released UNDER the MIT License. And again under-the-mit-license!",
        f"intro words here {edited}",
        "cc by-nc cc by nc",
        "license under mit the",
        None,
        "",
        "mit",
        "under the mit liceKse",  # a look-alike letter is another word
        "plain words only " * 3000,
    ]
    got = {}
    for r in license_spans(make_docs(texts, extra=True)).collect():
        got.setdefault(r.doc_id, []).append((r.first, r.label, r.phrase))
    assert sorted(got[0]) == [(1, "mit", True), (7, "mit", True)]
    assert [r[1:] for r in got[1]] == [("mit", False)] and abs(got[1][0][0] - 3) <= 1
    assert sorted(got[2]) == [(0, "cc-by-nc", True), (3, "cc-by-nc", True)]
    assert set(got) == {0, 1, 2}
    assert license_spans(make_docs([])).count() == 0


def test_phrases_equal_a_plain_search(spark, small_dir):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_licenses(spark, small_dir).collect():
        w = word.findall(texts[r.doc_id].translate(lower))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = sorted(i for i, _ in places)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), *((starts[0], starts[-1]) if starts else (None, None)))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
