"""Texts rearranged for fill-in-the-middle training, and put back in order.

A text is cut twice. Each part gets a mark in front, inserted into the text's
own bytes, and neighbouring parts change places by rotation: both are reversed,
then the two together. The same rotation with the parts' new lengths restores
the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Order of the parts: as they were, prefix-suffix-middle, or suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def rotate(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``text[start:middle]`` and ``text[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def unit_starts(text: bytes | bytearray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin, and where characters do: a unit is a run of letters A-Z and a-z, or one other character."""
    codes = np.frombuffer(bytes(text), np.uint8)
    letters = ((codes | 32) - np.uint8(97)) < 26
    characters = (codes & 0xC0) != 0x80
    units = characters.copy()
    units[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(units), characters


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the document's key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def rearranged(text: str, key: object, seed: int, percent: int, spm_percent: int) -> tuple:
    """The fields of ``RESULT`` for one text."""
    buffer = bytearray(text, "utf-8", "replace")
    starts, characters = unit_starts(buffer)
    n = len(starts)
    if not n or key is None or any(mark in buffer for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    one, two, chance, order = draws(key, seed)
    if chance % 100 >= percent:
        return n, PLAIN, None, None, text
    cuts = np.append(starts, len(buffer))
    a, b = sorted((int(cuts[one % (n + 1)]), int(cuts[two % (n + 1)])))
    sizes = int(characters[:a].sum()), int(characters[a:b].sum())
    for at, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    a, b = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    form = SPM if order % 100 < spm_percent else PSM
    rotate(buffer, a, b, len(buffer))
    if form == SPM:
        # The suffix now follows the prefix; those two change places as well.
        rotate(buffer, 0, a, len(buffer) - (b - a))
    return n, form, *sizes, buffer.decode("utf-8")


def restored(output: str, form: str) -> str:
    """The text that was rearranged to ``output``."""
    if form == PLAIN:
        return output
    buffer = bytearray(output, "utf-8", "replace")
    middle = buffer.index(MIDDLE)
    if form == SPM:
        rotate(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    rotate(buffer, suffix, middle, len(buffer))
    b = suffix + len(buffer) - middle
    for at, mark in ((b, SUFFIX), (suffix, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return buffer.decode("utf-8")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "infill", percent: int = 90, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with the rearranged text in ``name``, a struct that replaces a column of that name.

    Its fields are n (units of the text), form, prefix_chars, middle_chars and
    output. About ``percent`` of the texts are rearranged, and ``spm_percent`` of
    those start with the suffix. The choice and the cuts depend on key and seed
    alone, so repeated rows get equal results. Null texts count as empty. Texts
    that are empty, hold one of the marks or have no key stay plain.
    """

    @F.pandas_udf(RESULT)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = [rearranged(t, k, seed, percent, spm_percent) for k, t in zip(keys, texts)]
            yield pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(name, cut(F.col(key).cast("string"), F.coalesce(text, F.lit(""))))


def original_text(output: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""

    @F.pandas_udf("string")
    def back(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series(list(map(restored, outputs, forms)), dtype=object)

    return back(output, form)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with checksums of the rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = fill_in_middle(docs).select("doc_id", "infill.*")
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
