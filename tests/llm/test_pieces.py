"""Piece ids against the SentencePiece library, and round trips."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from lapidary.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("name", ["odd_docs", "sample_docs"])
def test_documents(request, name, model_file, library):
    docs = request.getfixturevalue(name)
    expected = Counter((r.doc_id, tuple(library.encode(r.text or "")), r.text or "")
                       for r in docs.select("doc_id", "text").collect())
    found = pieces.decode_documents(pieces.encode_documents(docs, model_file), model_file).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == expected


def test_streams_without_borders(model_file, library):
    model, rng = pieces.PieceModel(model_file), random.Random(8)
    texts = ["a" * 5000, "ab" * 3000, "".join(rng.choices("etaoinshrdlu", k=6000)), "日本語テキスト" * 300,
             "".join(rng.choices("aàé日🙂 \n\t▁<s>", k=3000)), "international" * 200]
    for text in texts:
        normal = model.processor.normalize(text)
        assert list(model.stream(normal)) == library.encode(text)
    assert model.encode(texts) == library.encode(texts)


def test_encodes_words_together_as_one_by_one(model_file, library):
    model, rng = pieces.PieceModel(model_file), random.Random(9)
    texts = ["".join(rng.choices("etaoinsré日🙂\n", k=rng.randint(0, 70))) for _ in range(2000)]
    assert model.encode(texts) == library.encode(texts)
    words = [pieces.SPACE + text for text in texts]
    assert model.encode_words(words) == [tuple(model.stream(word)) for word in words]


def test_no_documents(no_docs, model_file):
    assert pieces.encode_documents(no_docs, model_file).count() == 0


def test_decodes_null_ids(spark, model_file):
    encoded = spark.createDataFrame([(1, None), (2, []), (3, [0xE2 + 3, 0x82 + 3])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, model_file).collect()} == {1: "", 2: "", 3: "\ufffd"}
