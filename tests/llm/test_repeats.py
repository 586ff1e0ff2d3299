"""Removal of repeated passages against brute force over every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapidary.llm import anchors, repeated_bytes, repeated_windows


def cover(n: int, starts: list[int], width: int) -> np.ndarray:
    gone = np.zeros(n, dtype=bool)
    for i in starts:
        gone[i:i + width] = True
    return gone


@pytest.fixture(params=["odd_docs", "sample_docs"])
def docs(request):
    found = request.getfixturevalue(request.param)
    return found if request.param == "odd_docs" else found.where("doc_id < 400")


def test_repeated_passages(docs):
    last = (1 << 63) - 1
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.text) for r in docs.collect()]
    owner: dict[tuple, int] = {}
    for doc_id, words, _ in rows:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            owner[key] = min(owner.get(key, last), last if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, words, text in rows:
        own = last if doc_id is None else doc_id
        gone = cover(len(words), [i for i in range(len(words) - 49) if owner[tuple(words[i:i + 50])] < own], 50)
        left = [word for word, cut in zip(words, gone, strict=True) if not cut]
        expected[doc_id, len(words), int(gone.sum()), " ".join(left), text is None] += 1
    found = repeated_windows.remove_repeated_passages(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")),
                    r.text is None) for r in found) == expected
    whole = {(r[0], r[2]) for r in rows}
    assert all((r.doc_id, r.text) in whole for r in found if not r.n_removed)


def test_repeated_strings(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    places = Counter(text[i:i + 200] for _, text in rows for i in range(len(text) - 199))
    expected = Counter()
    for doc_id, text in rows:
        gone = cover(len(text), [i for i in range(len(text) - 199) if places[text[i:i + 200]] > 1], 200)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        left = bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()] += 1
    found = repeated_bytes.remove_repeated_strings(docs.withColumn("kept", F.lit(1))).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest())
                   for r in found) == expected


def test_repeats_around_crowded_anchors(odd_docs, monkeypatch):
    monkeypatch.setattr(anchors, "BUCKET_UNITS", 400)
    test_repeated_passages(odd_docs)
    test_repeated_strings(odd_docs)


def test_a_quoted_line_does_not_fill_a_bucket(spark):
    # Made-up texts: one line of 100 bytes amid different letters in each.
    rng = np.random.default_rng(8)
    line = "All rights reserved; this made-up line stands in every text and is a hundred bytes long, no more.   "
    letters = ["".join(map(chr, row)) for row in rng.integers(97, 123, (6000, 400))]
    rows = [(i, text[:200] + line + text[200:]) for i, text in enumerate(letters)]
    rows += [(6000, rows[5][1][100:400]), (6001, rows[6][1][:150])]

    def compare(batches):
        for batch in batches:
            if sum(map(len, batch.column("string").to_pylist())) > 1.5 * anchors.BUCKET_UNITS:
                raise ValueError("too many strings in one bucket")
            yield from repeated_bytes._shared_strings(unit)(iter([batch]))

    unit = anchors.Unit(False, 200, 64)
    docs = spark.createDataFrame(rows, "id long, text string")
    found = anchors.repeated_ranges(docs, unit, compare).collect()
    gone = {i: set() for i in (5, 6000)}
    for row in found:
        gone[row.id].update(range(row["first"], row["last"]))
    assert gone == {5: set(range(100, 400)), 6000: set(range(300))}


def test_buckets_hold_every_string():
    batches = [pa.RecordBatch.from_arrays([pa.array([1, 1]), pa.array([b"a", b"b"])], names=["anchor", "string"])] * 3
    found = list(anchors.whole_groups(iter(batches), "anchor", "string"))
    assert [batch.num_rows for batch in found] == [6]
    assert found[0].schema.field("string").type == pa.large_binary()  # a column with 32-bit offsets splits at 2 GiB


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(0, 60))
        assert repeated_bytes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    wide = rng.integers(1, 1 << 40, 50)
    assert repeated_bytes.suffix_array(wide).tolist() == sorted(range(50), key=lambda i: wide[i:].tolist())


def test_no_documents(no_docs):
    assert repeated_windows.remove_repeated_passages(no_docs).count() == 0
    assert repeated_bytes.remove_repeated_strings(no_docs).count() == 0
