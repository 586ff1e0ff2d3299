"""Rearrange documents for infilling training: the middle goes last, marked, so a model learns to write it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks, text_bytes
from lapidary.sources.tables import read_table

MARKS = ("<P>", "<S>", "<M>")  # what precedes the prefix, the suffix and the middle
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PAGE = 64  # characters are counted by pages of so many bytes
SLICE = 1 << 20  # bytes moved at once
# For each form, the parts (0 prefix, 1 middle, 2 suffix) in the order in which the output holds them.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_PART_MARK = (0, 2, 1)


class CharacterPlaces:
    """Finds the byte at which a block's n-th character begins, from one count for every page of bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.full(-(-(len(data) + 1) // PAGE) * PAGE, 0x80, dtype=np.uint8)
        padded[:len(data)] = data
        padded[len(data)] = 0  # the end counts as the start of one more character
        self.begins = ((padded & 0xC0) != 0x80).reshape(-1, PAGE)
        self.before = np.append(0, np.cumsum(self.begins.sum(axis=1)))

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte."""
        page, within = places // PAGE, places % PAGE
        return self.before[page] + (self.begins[page] & (np.arange(PAGE) < within[:, None])).sum(axis=1)

    def byte(self, characters: np.ndarray) -> np.ndarray:
        page = np.searchsorted(self.before, characters, side="right") - 1
        seen = np.cumsum(self.begins[page], axis=1, dtype=np.int8)
        return page * PAGE + np.argmax(seen > (characters - self.before[page])[:, None], axis=1)


def shifts(cuts: np.ndarray, targets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, their shifted places) for ``size`` bytes, slice by slice.

    The bytes from one of ``cuts`` (ascending) to the next move together, the first of them to its target.
    """
    steps = np.diff(targets - cuts, prepend=0)
    moved = 0
    for begin in range(0, size, SLICE):
        end = min(begin + SLICE, size)
        first, last = np.searchsorted(cuts, [begin, end])
        change = np.zeros(end - begin, dtype=np.int64)
        np.add.at(change, cuts[first:last] - begin, steps[first:last])
        change[0] += moved
        shift = np.cumsum(change)
        moved = shift[-1]
        places = np.arange(begin, end)
        yield places, places + shift


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _layout(lengths: np.ndarray, forms: np.ndarray, marks: list[np.ndarray],
            offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's three parts and their marks begin in the outputs, given the parts' lengths."""
    parts, places = np.zeros_like(lengths), np.zeros_like(lengths)
    parts[:] = offsets[:, None] + np.cumsum(lengths, axis=1) - lengths  # as they are, for plain texts
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        at = offsets[rows]
        for part in order:
            places[rows, part] = at
            at = at + len(marks[_PART_MARK[part]])
            parts[rows, part] = at
            at = at + lengths[rows, part]
    return parts, places


def rearrange(texts: pa.Array, prefixes: np.ndarray, middles: np.ndarray, forms: np.ndarray,
              marks: Sequence[str] = MARKS) -> pa.Array:
    """Each text with its parts in the order of its form; ``prefixes`` and ``middles`` are lengths in bytes."""
    data, offsets = text_bytes(texts)
    signs = [np.frombuffer(mark.encode(), dtype=np.uint8) for mark in marks]
    lengths = np.stack([prefixes, middles, np.diff(offsets) - prefixes - middles], axis=1)
    sizes = np.diff(offsets) + (forms != "plain") * sum(map(len, signs))
    outputs = np.append(0, np.cumsum(sizes))
    parts, places = _layout(lengths, forms, signs, outputs[:-1])
    out = np.zeros(outputs[-1], dtype=np.uint8)
    begins = offsets[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    filled = lengths.ravel() > 0
    for source, target in shifts(begins.ravel()[filled], parts.ravel()[filled], len(data)):
        out[target] = data[source]
    marked = np.flatnonzero(forms != "plain")
    for part in range(3):
        sign = signs[_PART_MARK[part]]
        out[places[marked, part][:, None] + np.arange(len(sign))] = sign
    return _texts(out, outputs)


def restore(outputs: pa.Array, forms: np.ndarray, marks: Sequence[str] = MARKS) -> pa.Array:
    """The texts that ``rearrange`` was given, from its outputs and their forms alone."""
    data, offsets = text_bytes(outputs)
    signs = [np.frombuffer(mark.encode(), dtype=np.uint8) for mark in marks]
    marked = np.flatnonzero(forms != "plain")
    found = []
    for sign in signs:
        hit = np.ones(max(0, len(data) - len(sign) + 1), dtype=bool)
        for i, byte in enumerate(sign):
            hit &= data[i:len(hit) + i] == byte
        hits = np.flatnonzero(hit)
        found.append(np.append(hits, len(data))[np.searchsorted(hits, offsets[marked])])
    lengths = np.zeros((len(forms), 3), dtype=np.int64)
    lengths[:, 0] = np.diff(offsets)
    begins = np.repeat(offsets[:-1, None], 3, axis=1)
    for form, order in ORDERS.items():
        of = forms[marked] == form
        rows = marked[of]
        starts = [found[_PART_MARK[part]][of] for part in order]
        if any((after <= before).any() for before, after in zip(starts, [*starts[1:], offsets[rows + 1]], strict=True)):
            raise ValueError(f"a text of form {form} lacks one of the marks {', '.join(marks)}")
        for part, start, end in zip(order, starts, [*starts[1:], offsets[rows + 1]], strict=True):
            begins[rows, part] = start + len(signs[_PART_MARK[part]])
            lengths[rows, part] = end - begins[rows, part]
    restored = np.append(0, np.cumsum(lengths.sum(axis=1)))
    targets = restored[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    out = np.zeros(restored[-1], dtype=np.uint8)
    filled = lengths.ravel() > 0
    for target, source in shifts(targets.ravel()[filled], begins.ravel()[filled], len(out)):
        out[target] = data[source]
    return _texts(out, restored)


def fill_in_middle(docs: DataFrame, seed: int = 1, marks: Sequence[str] = MARKS, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Cut each of ``docs`` (doc_id, text) at two characters and put the part between them last.

    Returns doc_id, n (characters), form, prefix_chars, middle_chars and output, one row per input row.
    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, which leaves the text
    as it is and has no cuts: ``plain_percent`` of the texts, empty and null ones, and all that hold one of
    ``marks``. Cuts and form follow from the seed and the doc_id, so a rerun gives the same; a null doc_id
    counts as an empty one, and repeated rows get equal results. Other columns are ignored.

    A mark must begin with a character that no mark has elsewhere, so that text and mark never run into one.
    """
    if len(marks) != 3 or any(not mark or first[0] in mark[1:] for first in marks for mark in marks):
        raise ValueError("three marks are needed, whose first characters occur nowhere else in them")
    marks = tuple(marks)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            data, offsets = text_bytes(texts)
            characters = CharacterPlaces(data)
            first = characters.count(offsets)
            n = np.diff(first)
            draws = [batch.column(name).to_numpy() for name in ("h1", "h2", "h3", "h4")]
            low, high = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)
            plain = (n == 0) | (draws[2] % 100 >= 100 - plain_percent)
            for mark in marks:
                plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            forms = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))
            cuts = [np.where(plain, offsets[:-1], characters.byte(first[:-1] + part)) for part in (low, high)]
            output = rearrange(texts, cuts[0] - offsets[:-1], cuts[1] - cuts[0], forms, marks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(forms, pa.string()), pa.array(low, mask=plain),
                 pa.array(high - low, mask=plain), output.cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return docs.select(doc_id.alias("doc_id"), "text", *draws).mapInArrow(
        arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(filled: DataFrame, marks: Sequence[str] = MARKS) -> DataFrame:
    """Replace the column output of ``filled``, as ``fill_in_middle`` returns it, by the original text."""
    marks = tuple(marks)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "output"):
            forms = batch.column("form").to_numpy(zero_copy_only=False).astype(str)
            at = batch.schema.get_field_index("output")
            yield batch.set_column(at, "text", restore(batch.column(at), forms, marks).cast(pa.string()))

    names = {"output": "text"}
    return filled.mapInArrow(rebuild, filled.withColumnsRenamed(names).schema)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with hashes of the output and of the text restored from it."""
    filled = fill_in_middle(read_table(spark, tables_dir, "documents"))
    hashed = filled.withColumn("output_sha256", F.sha2("output", 256))
    return (restore_texts(hashed).withColumn("restored_sha256", F.sha2("text", 256))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))
