"""Infilling: a plain Python version of the rearrangement, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from lapidary.llm import fill_in_middle


def arranged(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by slicing the text."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    n = len(text)
    if not text or h3 % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(params=["odd_docs", "sample_docs", "marked"])
def docs(request, spark):
    if request.param != "marked":
        return request.getfixturevalue(request.param)
    texts = ["a<P>b", "<M>", "<", "<P", "S><S", "ä€😀" * 50, "é", "\n", "<<S", "x" * 3_000_000 + "ü"]
    rows = [(i if i % 7 else None, text, "mine") for i, text in enumerate(texts * 12)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(2)


def test_texts_are_rearranged_and_restored(docs):
    expected = sorted((repr(row.doc_id), *map(repr, arranged(row.doc_id, row.text))) for row in docs.collect())
    filled = fill_in_middle.fill_in_middle(docs)
    assert sorted(tuple(map(repr, row)) for row in filled.collect()) == expected
    restored = fill_in_middle.restore_texts(filled)
    assert restored.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    assert (sorted(repr((row.doc_id, row.text)) for row in restored.collect())
            == sorted(repr((row.doc_id, row.text or "")) for row in docs.collect()))


def test_query_returns_hashes_of_output_and_text(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = []
    for row in docs.select("doc_id", "text").collect():
        *facts, output = arranged(*row)
        hashes = [hashlib.sha256(text.encode()).hexdigest() for text in (output, row.text or "")]
        expected.append((row.doc_id, *facts, *hashes))
    found = [tuple(row) for row in fill_in_middle.infilling_documents(spark, odd).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_no_documents(no_docs):
    filled = fill_in_middle.fill_in_middle(no_docs)
    assert filled.collect() == [] and fill_in_middle.restore_texts(filled).collect() == []


def test_marks_that_could_run_into_a_text_are_refused(no_docs):
    with pytest.raises(ValueError, match="first characters"):
        fill_in_middle.fill_in_middle(no_docs, marks=("<P>", "<S>", "aa"))


def test_text_without_its_marks_is_not_restored():
    with pytest.raises(ValueError, match="lacks"):
        fill_in_middle.restore(pa.array(["<P>a<S>b", "<M>"]), np.array(["psm", "plain"]))
