"""Remove strings of 200 bytes or more that occur more than once, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.anchors import LAST_ID, Unit, covered, ranges_of, repeated_ranges, with_ranges
from lapidary.llm.hashing import blocks, byte_values, run_hashes, text_bytes
from lapidary.sources.tables import read_table

STRING_BYTES = 200
ANCHOR_BYTES = 64


def _keys(*columns: np.ndarray) -> np.ndarray:
    """One number for each row that sorts like its columns do, compared from left to right."""
    key, room = columns[0].astype(np.uint64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if room * size >= 1 << 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
            room = len(key)
        key = key * np.uint64(size) + column.astype(np.uint64)
        room *= size
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of ``text`` (positive integers) in sorted order, by difference cover.

    The suffixes that start at places not divisible by three are named by their first three letters;
    while names repeat, the string of names is sorted the same way. The other suffixes are ordered by
    their first letter and the rank of what follows, and both orders are merged.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    letters = np.concatenate([text, np.zeros(3, dtype=text.dtype)]).astype(np.int64)
    # Place n joins the first part if needed, so that no name there runs on into the second part.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _keys(letters[sample], letters[sample + 1], letters[sample + 2])
    order = np.argsort(triples, kind="stable")
    new = np.append(True, triples[order][1:] != triples[order][:-1])
    if not new.all():
        names = np.empty(len(sample), dtype=np.int64)
        names[order] = np.cumsum(new)
        order = suffix_array(names)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    thirds = np.arange(0, n, 3)
    thirds = thirds[np.argsort(_keys(letters[thirds], rank[thirds + 1]), kind="stable")]
    # How many sampled suffixes stand before each of the others: the rank one letter on decides against
    # those at places 3k + 1, two letters on against those at 3k + 2.
    before = np.zeros(len(thirds), dtype=np.int64)
    for step in (1, 2):
        others = sampled[sampled % 3 == step]
        both = np.concatenate([others, thirds])
        keys = _keys(*(letters[both + i] for i in range(step)), rank[both + step])
        before += np.searchsorted(keys[:len(others)], keys[len(others):])
    merged = np.empty(n, dtype=np.int64)
    places = before + np.arange(len(thirds))
    rest = np.ones(n, dtype=bool)
    rest[places] = False
    merged[places], merged[rest] = thirds, sampled
    return merged


def _shared_strings(unit: Unit):
    """Sort the suffixes of each bucket's strings; report the windows that equal a neighbour's."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("string"))
            # Letters are the bytes plus two; a one closes each string.
            text = np.insert(data.astype(np.int64) + 2, offsets[1:], 1)
            first = offsets[:-1] + np.arange(len(offsets) - 1)
            windows = np.diff(offsets) - unit.width + 1
            string = np.repeat(np.arange(len(windows)), windows)
            begins = np.cumsum(windows) - windows
            at = np.arange(len(string)) - begins[string]
            window = np.full(len(text), -1)
            window[at + first[string]] = np.arange(len(string))
            order = window[suffix_array(text)]
            order = order[order >= 0]
            place = at + offsets[string]
            prefixes = run_hashes(byte_values(data), place, place + unit.width)[order]
            group = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
            copies = batch.column("copies").to_numpy()[string]
            total = np.repeat(np.add.reduceat(copies[order], group), np.diff(np.append(group, len(order))))
            repeated = np.zeros(len(string), dtype=bool)
            repeated[order] = total > 1
            begin, end = ranges_of(repeated, repeated, begins)
            of = pa.array(string[begin])
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(of), batch.column("content").take(of), pa.array(at[begin]),
                 pa.array(at[end - 1] + 1), pa.array(np.zeros(len(begin), dtype=np.int64))],
                names=["anchor", "content", "first", "last", "owner"])
    return compare


def remove_repeated_strings(docs: DataFrame, width: int = STRING_BYTES) -> DataFrame:
    """Cut from each text of ``docs`` (doc_id, text) every string of ``width`` bytes that stands elsewhere too.

    Texts are UTF-8 bytes (a null text has none) and strings lie within one text; each byte covered by
    a string that starts at any other place, in the same text or another, goes, judged on the texts
    as they came. Returns doc_id, kept (the remaining bytes, which may end inside a character),
    n_bytes, n_removed and n_spans (the removed runs), one row per input row; other columns are
    ignored, and repeated rows count as different places.
    """
    unit = Unit(False, width, min(ANCHOR_BYTES, width))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text", "doc_id")
    ranges = repeated_ranges(rows.select("id", "text"), unit, _shared_strings(unit))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            gone = covered(block, offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) for flags in (gone, begins))
            left = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(left) - 1,
                                         [None, pa.py_buffer(left), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), kept, pa.array(np.diff(offsets)),
                                              pa.array(removed), pa.array(spans)],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = rows.select("doc_id").schema.add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return with_ranges(rows, ranges.select("id", "text_key", "first", "last")).drop("id").mapInArrow(remove, schema)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, and a digest of what is left."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
