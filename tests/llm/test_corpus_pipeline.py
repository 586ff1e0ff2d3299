"""The corpus pipeline from end to end on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7))) for _ in range(2000)]
    clean = [rng.choices(vocabulary, k=200) for _ in range(6)]
    near = [*clean[0][:100], "changed", *clean[0][101:]]
    quoting = [*clean[1][20:90], *rng.choices(vocabulary, k=150)]
    texts = [*map(" ".join, clean), " ".join(clean[2]), " ".join(near), " ".join(quoting), "too short",
             "### *** " * 100, None]
    rows = [(i, text, "en", "s", len(text or ""), "mine", f"row {i}", i) for i, text in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_removed string, "
              "n_words long")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        found = docs.collect()
        assert all((r.kept, r.n_removed, r.n_words) == ("mine", f"row {r.doc_id}", r.doc_id) for r in found)
        left.append(sorted(r.doc_id for r in found))
    assert left == [[0, 1, 2, 3, 4, 5, 6, 7, 8], [0, 1, 3, 4, 5, 6, 7, 8], [0, 1, 3, 4, 5, 6, 8], [0, 1, 3, 4, 5, 6, 8]]
    assert docs.where("doc_id = 8").first().text.split() == quoting[70:]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 3, 4, 5, 6, 8}


def test_near_copies_with_repeated_and_missing_ids(spark, tmp_path):
    rng = random.Random(10)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(2000)]
    one, two, three = ([*rng.choices(vocabulary, k=150)] for _ in range(3))
    rows = [(1, " ".join(one)), (1, " ".join([*one, "end"])), (1, " ".join(two)), (None, " ".join([*two, "end"])),
            (None, " ".join(three)), (None, " ".join([*three, "end"])), (None, None), (None, ""), (5, " ".join(one)),
            (1, " ".join(one)), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()]
    assert sum((text or "").startswith(" ".join(one)) for _, text in kept) == 1
    assert (1, " ".join(two)) in kept and (None, " ".join([*two, "end"])) not in kept
    assert sum((text or "").startswith(" ".join(three)) for _, text in kept) == 1
    assert len(kept) == 6 and {(None, None), (None, ""), (6, "")} <= set(kept)


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
