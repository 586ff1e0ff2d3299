"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lapidary.llm import similar_texts
from lapidary.llm.components import connected_components


def groups_by_brute_force(rows: list[tuple], length: int, percent: int) -> Counter:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= percent * (len(one) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    lowest: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[root(i)] = min(lowest.get(root(i), doc_id), doc_id)
    return Counter((doc_id, len(sets[i]), lowest.get(root(i)) if sets[i] else doc_id)
                   for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize(("name", "length", "percent"), [("odd_docs", 4, 85), ("odd_docs", 5, 80), ("sample_docs", 4, 85)])
def test_groups(request, name, length, percent):
    docs = request.getfixturevalue(name)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = similar_texts.group_similar(docs, length, percent).collect()
    assert Counter(map(tuple, found)) == groups_by_brute_force(rows, length, percent)


@pytest.mark.parametrize("longest", [2, 12])
def test_groups_within_long_lists(spark, monkeypatch, longest):
    # Made-up texts: most of each is one template; some are near copies of one another or of the template.
    monkeypatch.setattr(similar_texts, "LONG_LIST", longest)
    monkeypatch.setattr(similar_texts, "SAMPLE_SETS", 4)
    rng = random.Random(12)
    template = [f"t{i}" for i in range(200)]
    texts = [[*template, *(f"w{rng.random()}" for _ in range(rng.randint(0, 70)))] for _ in range(60)]
    texts += [[*text[:-3], "end"] for text in texts[:20]] + [template[:n] for n in (170, 180, 199)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = similar_texts.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == groups_by_brute_force(rows, 4, 85)


def test_rare_shingles_of_similar_sets_meet():
    rng = np.random.default_rng(14)
    template = np.unique(rng.integers(1, 1 << 63, 300, dtype=np.uint64))
    for percent in (80, 85):
        for _ in range(300):
            n = rng.integers(1, 300)
            one, two = (np.unique(np.append(template[:n - rng.integers(0, n // 9 + 1)],
                                            rng.integers(1, 1 << 63, rng.integers(0, n // 9 + 1), dtype=np.uint64)))
                        for _ in range(2))
            small, large = sorted((one, two), key=len)
            common = len(np.intersect1d(one, two))
            if common and 100 * common >= percent * (len(one) + len(two) - common):
                leading, first = similar_texts.rare_shingles(small, np.isin(small, template), percent)
                met, _ = similar_texts.rare_shingles(large, np.isin(large, template), percent)
                assert len(np.intersect1d(leading[:first], met))
    # Texts that are a template and a fifth of their own don't meet in the template.
    own = np.unique(np.append(template[:240], rng.integers(1, 1 << 63, 60, dtype=np.uint64)))
    leading, first = similar_texts.rare_shingles(own, np.isin(own, template), 85)
    assert first > 0 and not np.isin(leading[:first], template).any()


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    for percent in (80, 85):
        keys = similar_texts.SizeAwareKeys(percent)
        for n in [*range(1, 60), 200, 1000]:
            for _ in range(20):
                common = rng.integers(1, 1 << 63, n, dtype=np.uint64)
                room = (100 - percent) * n // percent
                split = rng.integers(0, room + 1)
                extra = rng.integers(1, 1 << 63, room, dtype=np.uint64)
                one, two = np.unique([*common, *extra[:split]]), np.unique([*common, *extra[split:]])
                assert len(np.intersect1d(keys.of_set(one.astype(np.uint64)), keys.of_set(two.astype(np.uint64))))


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for n in (3, 70, 400):
        one = np.unique(rng.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        two = np.unique(np.append(one[n // 5:], rng.integers(1, 1 << 63, n // 2, dtype=np.uint64)))
        for percent in (10, 50):
            pairs = dict(similar_texts._close_members(np.array([1, 2]), np.array([len(one), len(two)]),
                                                      [similar_texts.sketch(one), similar_texts.sketch(two)], percent))
            common = len(np.intersect1d(one, two))
            if 100 * common >= percent * (len(one) + len(two) - common):
                assert pairs[0].tolist() == [1]


def test_no_documents(no_docs):
    assert similar_texts.group_similar(no_docs).count() == 0


def test_components(spark):
    rng = random.Random(6)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    loose = [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(50)]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in chain + star + loose:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(chain + star + loose, "a long, b long")).collect()
    expected = {x: root(x) for a, b in chain + star + loose if a != b for x in (a, b)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
