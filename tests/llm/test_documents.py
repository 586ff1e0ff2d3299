"""Per-document operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapidary.llm import exact_dedup, packing, quality, sharding


@pytest.fixture(params=["odd_docs", "sample_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def texts_of(docs) -> list[tuple]:
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    expected = Counter()
    for doc_id, text in texts_of(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected[doc_id, np.array(ids, dtype="<u4").tobytes()] += 1
    windows, documents = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, file).collect():
        assert row.length * 4 == len(row.ids) and 0 < row.length <= 2048
        windows[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id, row.doc_tokens, row.start].append(bytes(row.ids))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    found = Counter()
    for (doc_id, tokens), count in Counter((d, t) for d, t, s in documents for _ in documents[d, t, s] if s == 0).items():
        whole = [sorted(documents[doc_id, tokens, start]) for start in range(0, tokens, 2048)]
        assert all(len(pieces) == count for pieces in whole)
        if count == 1 or len(whole) == 1:
            for pieces in zip(*whole, strict=True):
                found[doc_id, b"".join(pieces)] += 1
        else:  # repeated ids of one length: equal texts here
            found[doc_id, b"".join(pieces[0] for pieces in whole)] += count
    assert found == expected
    used = sum(length for pieces in windows.values() for _, length in pieces)
    assert len(windows) <= 1.02 * used / 2048 + docs.rdd.getNumPartitions()


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    where, offsets = packing.best_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for size in sorted(lengths.tolist(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(100 - size)
    assert where.max() + 1 == len(rooms)
    loads = np.bincount(where, weights=lengths)
    assert sorted(100 - loads) == sorted(rooms) and (offsets + lengths <= 100).all()


def test_shards_are_even_whole_and_numbered(docs):
    rows = sharding.shard_documents(docs).collect()
    expected = Counter((d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in texts_of(docs))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    slots, sums, shard_of = defaultdict(list), Counter(), {}
    for r in rows:
        slots[r.shard].append(r.slot)
        sums[r.shard] += r["size"]
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    groups = Counter()
    for r in rows:
        groups[r.text_crc32] += r["size"]
    assert max(sums.values()) <= sum(sums.values()) / 8 + max(groups.values())


def test_minimax_cuts_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(50):
        sizes = rng.integers(0, 30, 12).tolist()
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(13) for b in range(a, 13))
        bounds = [0, *sharding.minimax_cuts(sizes, 3), 12]
        assert len(bounds) <= 4
        assert max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)) == best


@pytest.mark.parametrize("share", [0.2, 0.33, 0.9])
def test_shards_share_what_a_common_text_leaves(spark, share):
    # Made-up documents of about 100 bytes, of which one text makes up the given share.
    rest = [(i, f"{i:04} " + "w" * 95) for i in range(4000)]
    copies = round(share / (1 - share) * len(rest))
    docs = spark.createDataFrame([*rest, *((i, "c" * 100) for i in range(4000, 4000 + copies))], "doc_id long, text string")
    sums = Counter()
    for r in sharding.shard_documents(docs).groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
        sums[r.shard] = r.bytes
    largest, *others = sorted(sums.values(), reverse=True)
    assert set(sums) == set(range(8)) and copies * 101 <= largest <= copies * 101 + 505
    assert max(others) - min(others) < 0.03 * max(others)


def test_shards_of_a_few_groups():
    assert sharding.shard_of_groups([5, 0, 5, 9], 8) == ([3, 0, 2], [])
    assert sharding.shard_of_groups([0, 0], 3) == ([], [])
    assert sharding.shard_of_groups([1, 1, 20, 1, 1], 3) == ([2], [3])


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in texts_of(docs):
        groups[hashlib.sha256(text.encode()).hexdigest()].append(doc_id)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = exact_dedup.text_copies(docs.withColumn("mark", digest), carry=["mark"]).collect()
    assert Counter((r.mark, r.doc_id) for r in rows) == Counter((d, i) for d, ids in groups.items() for i in ids)
    kept = Counter()
    for r in rows:
        ids = groups[r.mark]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
        if r.kept:
            kept[r.mark] += 1
            assert r.doc_id == r.keep_id
    assert kept == Counter(dict.fromkeys(groups, 1))


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def test_quality_statistics_and_verdict(docs):
    expected = Counter((d, *plain_statistics(t)) for d, t in texts_of(docs))
    rows = quality.judge_documents(docs.withColumn("kept", F.lit("clash"))).collect()
    assert Counter((r.doc_id, *(r[name] for name in quality.STATISTICS)) for r in rows) == expected
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rule_order_does_not_change_the_verdict(odd_docs):
    verdicts = []
    for rules in (quality.RULES, quality.RULES[::-1]):
        rows = quality.judge_documents(odd_docs, rules).select("doc_id", "text", "kept").collect()
        verdicts.append(Counter(map(tuple, rows)))
    assert verdicts[0] == verdicts[1]


def test_quality_agrees_with_labels(sample_docs, sf01, spark):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = quality.judge_documents(sample_docs).where("n_words >= 20").join(labels, "doc_id")
    good = judged.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good >= 0.99 and bad <= 0.1


def test_empty_tables(no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    for result in (packing.pack_documents(no_docs, file), sharding.shard_documents(no_docs),
                   exact_dedup.text_copies(no_docs), quality.judge_documents(no_docs)):
        assert result.count() == 0
