"""Pack tokenized documents into fixed-size training windows by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.tokens import WordCachedEncoder
from lapidary.sources.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that finds the tightest one that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = np.zeros(2 * self.leaves, dtype=bool).tolist()
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window_id: int, room: int) -> None:
        if not room:
            return
        self.by_room[room].append(window_id)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (window_id, room) of a window with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window_id = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled[node] = False
            while node > 1:
                node >>= 1
                self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]
        return window_id, room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(window index, offset in it) of pieces no longer than ``window``, longest placed first."""
    where, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_windows, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = open_windows.take(size) if size < window else None
        if found is None:
            found = opened, window
            opened += 1
        where[i], offsets[i] = found[0], window - found[1]
        open_windows.put(found[0], found[1] - size)
    return where, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every token in a window of ``window`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    Documents longer than a window are first cut into full windows; what remains of each is placed,
    longest first, in the open window with the least room that still takes it. Returns one row per
    piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (its place in the window; pieces leave no gaps, padding is at
    the end). Repeated rows are packed each on its own; a null doc_id stays null; other columns are
    ignored.

    Each input partition is packed by its own task, without a shuffle, so at most a few windows per
    partition stay part-filled, and a task holds the ids of one partition (2 bytes a token while
    they fit). Sequence ids are unique, not consecutive, across partitions.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = WordCachedEncoder(tokenizer_file)
        small = np.uint16 if max(encoder.vocabulary_size, end_id) < 1 << 16 else np.uint32
        doc_ids, sizes, stored = [], [], []
        for batch in batches:
            doc_ids.append(batch.column(0).cast(pa.int64()))
            for ids, counts in encoder.encode(batch.column(1), end_id):
                stored.append(ids.astype(small))
                sizes.append(counts)
        if not sizes:
            return
        ids, doc_tokens = np.concatenate(stored), np.concatenate(sizes)
        del stored
        doc_id = pa.chunked_array(doc_ids)
        pieces = -(-doc_tokens // window)
        doc = np.repeat(np.arange(len(doc_tokens)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(doc_tokens[doc] - start, window)
        begin = (np.cumsum(doc_tokens) - doc_tokens)[doc] + start
        sequence, offset = best_fit_decreasing(length, window)
        sequence += TaskContext.get().partitionId() << 33
        for i in range(0, len(doc), 2048):
            part = slice(i, i + 2048)
            cuts = np.concatenate([[0], np.cumsum(length[part])]) * 4
            data = ids[begin[i]:begin[i] + cuts[-1] // 4].astype("<u4")
            yield pa.RecordBatch.from_arrays([
                doc_id.take(pa.array(doc[part])).combine_chunks(), pa.array(start[part]), pa.array(length[part]),
                pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]),
                pa.array(doc_tokens[doc[part]]), pa.array(sequence[part]), pa.array(offset[part]),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_pieces(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training windows."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_pieces(pack_documents(read_table(spark, tables_dir, "documents"), tokenizer))
