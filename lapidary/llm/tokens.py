"""Fast tokenization of large texts with a word-level tokenizer."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lapidary.llm.hashing import blocks, byte_values, run_hashes, text_bytes, words

SLOT_BITS = 21
CACHE_IDS = 1 << 23
SEPARATOR = "<|startoftext|>"
# Kinds of bytes: a tokenizer that splits letters from punctuation always cuts between kinds 1 and 2. Other
# bytes are of kind 0, as are the apostrophe, which may begin a token like 's, and the marks of special tokens.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[*string.ascii_letters.encode()]] = 1
_KINDS[[*b"!\"#$%&()*+,-./:;=?@[]^_`{}~"]] = 2
_encoders: dict[str, WordCachedEncoder] = {}


def split_punctuation(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut words further, between plain letters and plain punctuation."""
    kinds = _KINDS[data]
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[1:-1] = kinds[1:] + kinds[:-1] == 3
    begins = cuts.copy()
    begins[starts] = cuts[ends] = True
    return np.flatnonzero(begins), np.flatnonzero(cuts)


class WordCachedEncoder:
    """Token ids of texts under a tokenizer that drops white space and never joins words across it.

    It must also keep letters and punctuation apart. Such a tokenizer gives a text the ids of its words
    one after the other, so a word is tokenized when first seen and then found by its 64-bit hash, a
    block of text at a time. The cache has a fixed size and lives as long as the Python worker, which
    Spark uses for many tasks.
    """

    def __new__(cls, file: str):
        if file not in _encoders:
            from tokenizers import Tokenizer
            self = _encoders[file] = super().__new__(cls)
            self.tokenizer = Tokenizer.from_file(file)
            self.vocabulary_size = self.tokenizer.get_vocab_size()
            self.separator = self.tokenizer.token_to_id(SEPARATOR)
            self._clear()
        return _encoders[file]

    def _clear(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.begins = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.counts = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.ids = np.zeros(CACHE_IDS, dtype=np.uint32)
        self.used = 0

    def _tokenize(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and how many each has: one call, with a special token between words."""
        special = [i for i, word in enumerate(new) if SEPARATOR in word]
        plain = "".join(f"{SEPARATOR} {'' if SEPARATOR in word else word} " for word in new)
        ids = np.array(self.tokenizer.encode_batch_fast([plain], add_special_tokens=False)[0].ids, dtype=np.uint32)
        marks = np.flatnonzero(ids == self.separator)
        sizes = np.diff(np.append(marks, len(ids))) - 1
        ids = np.delete(ids, marks)
        for i in reversed(special):
            own = self.tokenizer.encode(new[i], add_special_tokens=False).ids
            ids = np.insert(ids, sizes[:i].sum(), own)
            sizes[i] = len(own)
        return ids, sizes

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The two places where a word may be."""
        mask = np.uint64((1 << SLOT_BITS) - 1)
        return [((hashes >> np.uint64(shift)) & mask).astype(np.int64) for shift in (0, SLOT_BITS)]

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        begins = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        first, second = self._slots(hashes)
        slots = np.where(self.hashes[first] == 0, first, second)
        slots, one = np.unique(slots, return_index=True)  # one word for each slot
        self.hashes[slots], self.begins[slots], self.counts[slots] = hashes[one], begins[one], sizes[one]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids of a block of texts, each closed by ``end_id``, and the number of ids of each text)."""
        for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            yield self._encode_block(*text_bytes(block.column(0)), end_id)

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, _ = words(data, offsets)
        starts, ends = split_punctuation(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        hashes = run_hashes(byte_values(data), starts, ends)
        slots, second = self._slots(hashes)
        elsewhere = self.hashes[slots] != hashes
        slots[elsewhere] = second[elsewhere]
        begins, counts = self.begins[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        missed = np.flatnonzero(self.hashes[slots] != hashes)
        source = self.ids
        if len(missed):
            new, example, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            raw = data.tobytes()
            spans = zip(starts[missed[example]].tolist(), ends[missed[example]].tolist(), strict=True)
            ids, sizes = self._tokenize([raw[a:b].decode() for a, b in spans])
            source = np.concatenate([source[:self.used], ids])
            begins[missed], counts[missed] = (self.used + np.cumsum(sizes) - sizes)[which], sizes[which]
            if self.used + len(ids) > CACHE_IDS:
                self._clear()
            if len(ids) <= CACHE_IDS:
                self._keep(new, ids, sizes)

        # Each text's words, then the closing id: where it goes is where the next text's words would begin.
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(total[-1]) + np.repeat(begins - total[:-1], counts)
        return np.insert(source[at], total[first[1:]], end_id), np.diff(total[first]) + 1
