"""Find what texts share, by cutting them where they agree on it themselves.

A window is a run of ``width`` units (bytes or words). Its anchor is the smallest hash among the
shorter grams inside it, so equal windows have equal anchors wherever they lie. Consecutive windows
with one anchor are handled as one string: the units that they span. Strings whose anchor occurs only
once hold no repeated window and never leave the task that reads them; the others travel to the
bucket of their anchor, where the windows in them are compared exactly. A short line that very many
texts quote would fill its bucket with their different surroundings: the windows of such an anchor
are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks, byte_values, run_hashes, text_bytes, window_minimum, words
from lapidary.session import scratch_path

FILTER_BITS = 26
CHUNK_BYTES = 1 << 20
BUCKET_UNITS = 1 << 20  # an anchor with longer strings in total has its windows counted one by one
LAST_ID = (1 << 63) - 1


class Unit(NamedTuple):
    """What windows are made of: ``width`` words or bytes each, anchored by grams of ``gram`` of them."""
    of_words: bool
    width: int
    gram: int

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(hash value, first byte, end byte) of every unit, and the index of each text's first unit."""
        values = byte_values(data)
        if not self.of_words:
            at = np.arange(len(data) + 1)
            return values, at[:-1], at[1:], offsets
        starts, ends, first = words(data, offsets)
        return run_hashes(values, starts, ends), starts, ends, first


def anchored_runs(values: np.ndarray, first: np.ndarray, unit: Unit,
                  join: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor) of each run of windows that share an anchor in one text.

    With ``join`` false, a run ends where the anchor's place changes, even if an equal gram follows: a
    text that repeats itself then gives the same anchor more than once.
    """
    at = np.arange(max(0, len(values) - unit.gram + 1))
    hashes = run_hashes(values, at, at + unit.gram)
    windows = np.maximum(np.diff(first) - unit.width + 1, 0)
    begins = first[:-1][windows > 0]
    ends = begins + windows[windows > 0]
    if not len(begins):
        return begins, begins, hashes[:0]
    # The place takes the low bits, so that the minimum tells where it stands and the first of equals wins.
    place = np.uint64((1 << len(values).bit_length()) - 1)
    where = window_minimum((hashes & ~place) | at.astype(np.uint64), unit.width - unit.gram + 1) & place
    cut = np.zeros(len(where) + 1, dtype=bool)
    cut[1:-1] = where[1:] != where[:-1]
    cut[begins] = True
    cut[ends] = True
    starts = np.flatnonzero(cut[:-1])
    text = np.searchsorted(begins, starts, side="right") - 1
    inside = (text >= 0) & (starts < ends[text])
    starts, text = starts[inside], text[inside]
    anchors = hashes[where[starts].astype(np.int64)]
    if join:
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        starts, text, anchors = starts[new], text[new], anchors[new]
    return starts, np.minimum(np.append(starts[1:], ends[-1]), ends[text]) - starts, anchors


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def repeated_filter(keys: DataFrame) -> np.ndarray:
    """A ``key_filter`` of the keys that occur more than once."""
    return key_filter(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of 8 MB, whatever the input, with the bit of every key.

    Other keys may share a bit, so what passes is a superset.
    """
    return key_filters(keys, F.lit(True))[0]


def key_filters(keys: DataFrame, *conditions: Column) -> list[np.ndarray]:
    """For each condition a ``key_filter`` of the keys that meet it, all from one pass."""
    bit = F.pmod("key", F.lit(1 << FILTER_BITS)) + 1
    names = [f"bits{i}" for i in range(len(conditions))]
    parts = (keys.select(bit.alias("bit"), *(wanted.alias(name) for wanted, name in zip(conditions, names, strict=True)))
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(*(F.bitmap_construct_agg(F.when(F.col(name), F.bitmap_bit_position("bit"))).alias(name)
                    for name in names)).collect())
    bitmaps = [np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8) for _ in names]
    for row in parts:
        for bitmap, name in zip(bitmaps, names, strict=True):
            bits = np.frombuffer(bytes(row[name]), dtype=np.uint8)
            bitmap[(row.part - 1) * len(bits):row.part * len(bits)] = bits
    return bitmaps


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (unsigned) may be one that the bitmap was made of."""
    bit = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_ranges(docs: DataFrame, unit: Unit,
                    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Windows of ``docs`` (id, text) that ``compare`` found repeated: id, text_key, first, last, owner.

    ``compare`` gets batches of distinct strings (anchor, content, string, copies, lowest id that has
    it), all strings of an anchor in one batch, and returns ranges of windows in them (anchor, content,
    first, last, owner). Anchors whose strings exceed ``BUCKET_UNITS`` don't reach it: Spark counts their
    windows, and the lowest id that has one is its owner. Ranges are stated as units of the text, and the
    table is written, so that Spark knows its size in later joins.
    """
    spark = docs.sparkSession

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, _, _, first = unit.read(*text_bytes(block.column(0)))
            starts, counts, anchors = anchored_runs(values, first, unit, join=False)
            new = np.ones(len(starts), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + counts[:-1])
            yield pa.RecordBatch.from_arrays([_signed(anchors), pa.array(counts + new * (unit.width - 1))],
                                             names=["key", "units"])

    counts = (docs.select("text").mapInArrow(keys, "key long, units long").groupBy("key")
              .agg(F.count("*").alias("n"), F.sum("units").alias("units")))
    repeated, frequent = key_filters(counts.where("n > 1"), F.lit(True), F.col("units") > BUCKET_UNITS)
    shared, often = spark.sparkContext.broadcast(repeated), spark.sparkContext.broadcast(frequent)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, _, _, first = unit.read(*text_bytes(block.column(0)))
            starts, counts, anchors = anchored_runs(values, first, unit)
            left = may_hold(often.value, anchors)
            starts, units = starts[left], counts[left] + unit.width - 1
            yield pa.RecordBatch.from_arrays([_signed(anchors[left]), _signed(run_hashes(values, starts, starts + units)),
                                              pa.array(units)], names=["key", "content", "units"])

    crowded = frequent
    if frequent.any():
        strings_of = docs.select("text").mapInArrow(lengths, "key long, content long, units long").distinct()
        crowded = key_filter(strings_of.groupBy("key").agg(F.sum("units").alias("units"))
                             .where(F.col("units") > BUCKET_UNITS))
    apart = spark.sparkContext.broadcast(crowded)

    def single_windows(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return at, run_hashes(values, at, at + unit.width)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, _, _, first = unit.read(*text_bytes(block.column("text")))
            starts, counts, anchors = anchored_runs(values, first, unit)
            left = may_hold(apart.value, anchors)
            at, hashes = single_windows(values, starts[left], counts[left])
            text = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([_signed(hashes), block.column("id").take(pa.array(text))],
                                             names=["key", "id"])

    counted = None
    if crowded.any():
        path = scratch_path(spark, "windows")
        (docs.select("id", "text").mapInArrow(windows, "key long, id long").groupBy("key")
         .agg(F.count("*").alias("n"), F.min("id").alias("owner")).where("n > 1").select("key", "owner")
         .write.parquet(path))
        counted = spark.read.schema("key long, owner long").parquet(path)
    again = None if counted is None else spark.sparkContext.broadcast(key_filter(counted))

    def repeated_runs(values: np.ndarray, starts: np.ndarray,
                      counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first window, number of windows) of each run of counted windows, and the hashes of all these windows."""
        at, hashes = single_windows(values, starts, counts)
        found = may_hold(again.value, hashes)
        at, hashes = at[found], hashes[found]
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        return at[begins], np.diff(np.append(begins, len(at))), hashes

    def run_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, _, _, first = unit.read(*text_bytes(block.column(0)))
            starts, counts, anchors = anchored_runs(values, first, unit)
            left = may_hold(apart.value, anchors)
            starts, counts, hashes = repeated_runs(values, starts[left], counts[left])
            contents, one = np.unique(run_hashes(values, starts, starts + counts + unit.width - 1), return_index=True)
            cuts = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), _signed(hashes))
            yield pa.RecordBatch.from_arrays([_signed(contents), lists.take(pa.array(one))], names=["content", "keys"])

    def strings(with_text: bool) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                data, offsets = text_bytes(block.column("text"))
                values, begin, end, first = unit.read(data, offsets)
                starts, counts, anchors = anchored_runs(values, first, unit)
                left = may_hold(shared.value, anchors)
                if again is not None:
                    alone = may_hold(apart.value, anchors)
                    left &= ~alone
                    more, lengths, _ = repeated_runs(values, starts[alone], counts[alone])
                starts, counts, anchors = starts[left], counts[left], anchors[left]
                if again is not None and not with_text:  # runs of counted windows are their own anchors
                    starts, counts = np.append(starts, more), np.append(counts, lengths)
                    anchors = np.append(anchors, run_hashes(values, more, more + lengths + unit.width - 1))
                ends = starts + counts + unit.width - 1
                text = np.searchsorted(first, starts, side="right") - 1
                columns = [_signed(anchors), _signed(run_hashes(values, starts, ends)),
                           block.column("id").take(pa.array(text))]
                if with_text:
                    raw = data.tobytes()
                    spans = zip(begin[starts].tolist(), end[ends - 1].tolist(), strict=True)
                    columns.append(pa.array([raw[a:b] for a, b in spans], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "id", "string"])
                else:
                    columns += [block.column("text_key").take(pa.array(text)), pa.array(starts - first[text])]
                    yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "id", "text_key", "start"])

        if with_text:
            return docs.select("id", "text").mapInArrow(cut, "anchor long, content long, id long, string binary")
        return (docs.select("id", text_key(F.col("text")).alias("text_key"), "text")
                .mapInArrow(cut, "anchor long, content long, id long, text_key long, start long"))

    # Copies of a string are counted before the strings of an anchor meet, so a passage in very many
    # documents reaches its bucket once for each different string around it.
    distinct = (strings(True).groupBy("anchor", "content", "string")
                .agg(F.count("*").alias("copies"), F.min("id").alias("lowest")))
    found = (distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: compare(whole_groups(batches, "anchor", "string")),
        "anchor long, content long, first long, last long, owner long"))
    if counted is not None:
        # A passage gives the same run in every text, so its windows are looked up once, and joined to ranges again.
        looked_up = (docs.select("text").mapInArrow(run_windows, "content long, keys array<long>")
                     .groupBy("content").agg(F.first("keys").alias("keys"))
                     .select("content", F.posexplode("keys").alias("at", "key")).join(counted, "key"))
        before = F.row_number().over(Window.partitionBy("content", "owner").orderBy("at"))
        found = found.union(looked_up.withColumn("range", F.col("at") - before).groupBy("content", "owner", "range")
                            .agg(F.min("at").cast("long").alias("first"), (F.max("at") + 1).cast("long").alias("last"))
                            .select("content", "content", "first", "last", "owner"))
    path = scratch_path(spark, "repeated")
    (strings(False).join(found, ["anchor", "content"])
     .select("id", "text_key", (F.col("start") + F.col("first")).alias("first"),
             (F.col("start") + F.col("last") + unit.width - 1).alias("last"), "owner").write.parquet(path))
    return spark.read.schema("id long, text_key long, first long, last long, owner long").parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, payload: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that each holds about ``CHUNK_BYTES`` of payload and whole keys only."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def joined() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        at = table.schema.get_field_index(payload)
        # With 64-bit offsets the column stays in one piece, whatever its size.
        table = table.set_column(at, payload, table.column(at).cast(pa.large_binary())).combine_chunks()
        return pa.RecordBatch.from_arrays([column.chunk(0) for column in table.columns], names=table.column_names)

    for batch in blocks(batches, payload, CHUNK_BYTES // 4):
        keys = batch.column(key).to_numpy()
        if size >= CHUNK_BYTES:
            last = waiting[-1].column(key)[-1].as_py()
            rest = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            waiting.append(batch.slice(0, rest))
            if rest == len(keys):
                continue
            yield joined()
            waiting, size, batch = [], 0, batch.slice(rest)
        waiting.append(batch)
        size += text_bytes(batch.column(payload))[1][-1]
    if waiting:
        yield joined()


def ranges_of(marks: np.ndarray, wanted: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of runs of equal ``marks`` among wanted places, never across the starts in ``first``."""
    cut = np.ones(len(marks), dtype=bool)
    cut[1:] = (marks[1:] != marks[:-1]) | (wanted[1:] != wanted[:-1])
    cut[first[first < len(marks)]] = True
    begins = np.flatnonzero(cut)
    ends = np.append(begins[1:], len(marks))
    return begins[wanted[begins]], ends[wanted[begins]]


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` (id, text, ...) its removed ranges of units, as arrays firsts and lasts."""
    merged = (ranges.distinct().groupBy("id", "text_key")
              .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
              .select("id", "text_key", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts")))
    return (docs.withColumn("text_key", text_key(F.col("text"))).join(merged, ["id", "text_key"], "left")
            .drop("text_key"))


def covered(batch: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
    """Which units of a block of texts lie in the ranges that ``with_ranges`` gave their rows."""
    change = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    for name, step in (("firsts", 1), ("lasts", -1)):
        lists = batch.column(name)
        places = lists.flatten().to_numpy(zero_copy_only=False)
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        np.add.at(change, places + np.repeat(first[:-1], counts), step)
    return np.cumsum(change)[:-1] > 0
