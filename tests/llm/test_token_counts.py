import os

import pytest
from tokenizers import Tokenizer

from reelmine.llm.token_counts import count_tokens, document_token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")

TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello, world! It's 2024; we'll see.",
    "aaaaaaa aaab baaa",
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "ΟΔΟΣ İstanbul Ⅷ ² 中文字 🎉👩‍👩‍👧 ...!!!",
    "tab\tand\x1cseparator\x85end",
    "word " * 5000,
    "x" * 3000,
    "Hello, world! It's 2024; we'll see.",
]


def test_counts_equal_the_tokenizer_library(make_docs):
    library = Tokenizer.from_file(PATH)
    got = {r.doc_id: r.n_tokens for r in count_tokens(make_docs(TEXTS, extra=True), PATH).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_whole_table(spark, small_dir):
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_token_counts(spark, small_dir, PATH, limit=500).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 500)


def test_empty_table(make_docs):
    assert count_tokens(make_docs([]), PATH).count() == 0
