"""Remove passages of fifty words or more that an earlier document has too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.anchors import LAST_ID, Unit, covered, ranges_of, repeated_ranges, with_ranges
from lapidary.llm.hashing import blocks, run_hashes, text_bytes
from lapidary.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _earliest_owners(unit: Unit):
    """Sort the windows of each bucket; report those that a string with a lower id, or a copy, has too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, _, _, first = unit.read(*text_bytes(batch.column("string")))
            windows = np.diff(first) - unit.width + 1
            string = np.repeat(np.arange(len(windows)), windows)
            begins = np.cumsum(windows) - windows
            at = np.arange(len(string)) - begins[string]
            place = at + first[string]
            anchors = batch.column("anchor").to_numpy().view(np.uint64)
            keys = run_hashes(values, place, place + unit.width) ^ anchors[string]
            order = np.argsort(keys, kind="stable")
            group = np.append(True, keys[order][1:] != keys[order][:-1])
            lowest = batch.column("lowest").to_numpy()
            owner = np.empty(len(keys), dtype=np.int64)
            owner[order] = np.minimum.reduceat(lowest[string[order]], np.flatnonzero(group))[np.cumsum(group) - 1]
            wanted = (owner < lowest[string]) | (batch.column("copies").to_numpy()[string] > 1)
            begin, end = ranges_of(owner, wanted, begins)
            of = pa.array(string[begin])
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(of), batch.column("content").take(of), pa.array(at[begin]),
                 pa.array(at[end - 1] + 1), pa.array(owner[begin])],
                names=["anchor", "content", "first", "last", "owner"])
    return compare


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut from each text of ``docs`` (doc_id, text) the words that an earlier document has in a window.

    A window is ``window`` consecutive words; every word of a window that also stands in a document
    with a smaller doc_id goes, judged on the texts as they came. Returns ``docs`` with the remaining
    text, words and the white space after them unchanged, and n_words and n_removed added (columns of
    these names are replaced). A null text stays null. Rows with equal ids never remove each other's
    words; a null id counts as larger than any other.
    """
    unit = Unit(True, window, min(ANCHOR_WORDS, window))
    rows = docs.drop("n_words", "n_removed").select(
        F.struct(*[name for name in docs.columns if name not in ("text", "n_words", "n_removed")]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text")
    ranges = repeated_ranges(rows.select("id", "text"), unit, _earliest_owners(unit)).where("owner < id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            _, starts, _, first = unit.read(data, offsets)
            gone = covered(block, first)
            counts = np.concatenate([[0], np.cumsum(gone)])
            removed = counts[first[1:]] - counts[first[:-1]]
            texts = block.column("text").to_pylist()
            for i in np.flatnonzero(removed).tolist():
                own = slice(first[i], first[i + 1])
                cuts = np.append(starts[own], offsets[i + 1])
                keep = np.repeat(np.append(True, ~gone[own]), np.diff(np.append(offsets[i], cuts)))
                texts[i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode()
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(texts, pa.string()),
                                              pa.array(np.diff(first)), pa.array(removed)],
                                             names=["row", "text", "n_words", "n_removed"])

    schema = rows.select("row", "text").schema.add("n_words", "long").add("n_removed", "long")
    cleaned = with_ranges(rows, ranges.select("id", "text_key", "first", "last")).mapInArrow(remove, schema)
    return cleaned.select(*[f"row.{name}" if name != "text" else name for name in docs.columns
                            if name not in ("n_words", "n_removed")], "n_words", "n_removed")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
