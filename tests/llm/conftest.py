from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: nulls, empty and one-word texts, repeated rows and ids, copies, near copies."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage = prose(70)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "word"), (None, "word"), (None, "alone"),
        (None, None), (6, "a b c"), (7, "a b c d"), (8, "A b C d"), (9, "Line one\nLine one\nLine one\n\n#*$ | <x>"),
    ]
    long_text = prose(3000)
    rows += [(10, " ".join(long_text)), (11, " ".join(long_text)), (10, " ".join(long_text))]
    for i in range(12, 40):
        body = prose(rng.randint(60, 220))
        if i % 3 == 0:
            at = rng.randint(0, len(body))
            body[at:at] = passage
        rows.append((i, " ".join(body)))
    base = prose(150)
    for i in range(40, 60):
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        rows.append((i, "  ".join(near)))
    rows += [(60, "x" * 700), (61, "ab" * 400), (62, ("tick tock " * 60).strip())]
    for i in range(63, 75):
        small = prose(12 + i % 3)
        rows += [(i, " ".join(small)), (i + 100, " ".join(small[:-1])), (i + 200, " ".join([*small, "end"]))]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    rows = [(doc_id, text, "en", "src", len(text or "")) for doc_id, text in odd_texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")
