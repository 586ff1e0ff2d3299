"""Encode texts into the pieces of a SentencePiece BPE model, and back, in bounded memory."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks, mix, run_hasher
from lapidary.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
CACHE_WORDS = 150_000
CACHE_PAIRS = 400_000
PAIR_BITS = 21
PIECE_BITS = 20
LAST = 1 << 60
UNKNOWN, UNREACHED = -1, -2  # in place of a piece's id: a character without a piece; no path ends here
_models: dict[str, PieceModel] = {}
Hasher = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text, and a random-looking value for each, to hash runs of them."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return codes, mix(codes.astype(np.uint64) + np.uint64(1))


class PieceModel:
    """The pieces of a model, and which of them may stand next to each other.

    Merging always joins the best-ranked neighbours first, so a way to cut a text is the model's own
    exactly if no two neighbouring pieces would have been joined across their border. For each prefix
    of a text one last piece meets that; it is the only back pointer that survives there.
    """

    def __new__(cls, file: str):
        if file not in _models:
            self = _models[file] = super().__new__(cls)
            self._load(file)
        return _models[file]

    def _load(self, file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.processor = processor = SentencePieceProcessor(model_file=file)
        ids = range(processor.get_piece_size())
        self.texts = [processor.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                                        or processor.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.rank = {self.texts[i]: -processor.get_score(i) for i in plain if len(self.texts[i]) > 1}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids) if processor.is_byte(i)}
        self.unknown = processor.unk_id()
        self.longest = max(map(len, self.ids))
        # Where no piece goes on past a space, every path has a border before the space.
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        self.crosses = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.starts = {piece: self._spine(piece, 0) for piece in self.ids}
        self.ends = {piece: self._spine(piece, 1) for piece in self.ids}
        # How long the pieces are that end in the same three letters.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in lengths.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self._index()

    def _index(self) -> None:
        """Tables that look up many pieces, or pairs of them, at once."""
        sizes = np.array([len(piece) for piece in self.ids])
        ends = np.cumsum(sizes)
        hashes = run_hasher(_characters("".join(self.ids))[1])(ends - sizes, ends)
        order = np.argsort(hashes)
        self.piece_hashes, self.hashed_ids = hashes[order], np.array([*self.ids.values()])[order]
        # Pieces whose hashes begin alike follow each other from this place on.
        slots, first, counts = np.unique(self.piece_hashes >> np.uint64(64 - PIECE_BITS), return_index=True,
                                         return_counts=True)
        self.piece_slots = np.full(1 << PIECE_BITS, -1, dtype=np.int32)
        self.piece_slots[slots] = first
        self.most_alike = int(counts.max())
        self.ranks = np.full(len(self.texts), LAST, dtype=np.float64)
        self.ranks[[self.ids[piece] for piece in self.rank]] = [*self.rank.values()]
        self.end_parts, self.start_parts = self._parts(self.ends), self._parts(self.starts)
        self.pair_slots = np.zeros(1 << PAIR_BITS, dtype=np.uint64)  # the pair's number, and in the last bit: apart

        spelled = [bytes((self.byte_of[i],)) if i in self.byte_of else text.replace(SPACE, " ").encode()
                   for i, text in enumerate(self.texts)]
        self.spelling = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_sizes = np.array([*map(len, spelled)])
        self.spelled_begins = np.cumsum(self.spelled_sizes) - self.spelled_sizes

    def _parts(self, spines: dict[str, list[tuple[str, float]]]) -> tuple[np.ndarray, ...]:
        """All spines end to end: where that of each id begins, how long it is, and its lengths and ranks."""
        counts = np.zeros(len(self.texts), dtype=np.int64)
        counts[[*self.ids.values()]] = [*map(len, spines.values())]
        in_order = [part for _, piece in sorted(zip(self.ids.values(), self.ids, strict=True)) for part in spines[piece]]
        return (np.cumsum(counts) - counts, counts, np.array([len(part) for part, _ in in_order]),
                np.array([until for _, until in in_order], dtype=np.float64))

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts that merging joins last to make the piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, LAST) for a, b in zip(parts, parts[1:], strict=False)]
            at = ranks.index(min(ranks))
            if ranks[at] == LAST:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[-1]

    def _spine(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of the piece while it is merged, each with the rank that ends it."""
        found, until = [(piece, LAST)], piece
        while len(until) > 1:
            part = self._halves(until)[side]
            found.append((part, self.rank[until]))
            until = part
        return found

    def apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= CACHE_PAIRS:
                self.pairs.clear()
            found = self.pairs[left, right] = self._merges_apart(left, right)
        return found

    def _merges_apart(self, left: str, right: str) -> bool:
        rank = self.rank
        for a, a_until in self.ends.get(left, ()):
            for b, b_until in self.starts.get(right, ()):
                joined = rank.get(a + b)
                if joined is not None and joined < a_until and joined <= b_until:
                    return False
        return True

    def _find_pieces(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of the hashes are those of pieces, the ids of these)."""
        at = self.piece_slots[hashes >> np.uint64(64 - PIECE_BITS)]
        maybe = np.flatnonzero(at >= 0)
        at, hashes = at[maybe], hashes[maybe]
        for _ in range(self.most_alike - 1):
            at = np.minimum(at + (self.piece_hashes[at] < hashes), len(self.piece_hashes) - 1)
        same = self.piece_hashes[at] == hashes
        return maybe[same], self.hashed_ids[at[same]]

    def _all_apart(self, hashed: Hasher, borders: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for many pairs of ids, which meet at these borders of a text."""
        pairs = (left * len(self.texts) + right).astype(np.uint64)
        slots = (mix(pairs) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found = self.pair_slots[slots]
        new = np.flatnonzero(found >> np.uint64(1) != pairs)
        if len(new):
            _, example, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            example = new[example]
            apart = self._all_merge_apart(hashed, borders[example], left[example], right[example])
            values = pairs[example] * np.uint64(2) + apart.astype(np.uint64)
            self.pair_slots[slots[example]] = values
            found[new] = values[which]
        return (found & np.uint64(1)).astype(bool)

    def _all_merge_apart(self, hashed: Hasher, borders: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_merges_apart`` for many pairs: one row for each two parts that may meet at a border."""
        (a_begins, a_counts, a_sizes, a_until), (b_begins, b_counts, b_sizes, b_until) = self.end_parts, self.start_parts
        rows = a_counts[left] * b_counts[right]
        pair = np.repeat(np.arange(len(left)), rows)
        row = np.arange(len(pair)) - np.repeat(np.cumsum(rows) - rows, rows)
        a = a_begins[left][pair] + row // b_counts[right][pair]
        b = b_begins[right][pair] + row % b_counts[right][pair]
        which, joined = self._find_pieces(hashed(borders[pair] - a_sizes[a], borders[pair] + b_sizes[b]))
        rank = self.ranks[joined]
        apart = np.ones(len(left), dtype=bool)
        apart[pair[which[(rank < a_until[a[which]]) & (rank <= b_until[b[which]])]]] = False
        return apart

    def _ids_of(self, piece: str) -> tuple[int, ...]:
        found = self.ids.get(piece)
        if found is not None:
            return (found,)
        return tuple(self.byte_ids[b] for b in piece.encode()) if self.byte_of else (self.unknown,)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text, given out as soon as no later character can change them.

        Back pointers are kept for the places that a path can still start from, one longest piece back,
        and for their paths down to the last border that all of these share; what lies before it is final.
        """
        ids, longest, ends, lengths = self.ids, self.longest, self.ends, self.lengths
        last: dict[int, str] = {0: ""}
        done, check = 0, 8 * longest
        for end in range(1, len(text) + 1):
            for length in lengths.get(text[max(0, end - 3):end], (2, 1)):
                start = end - length
                if start not in last:
                    continue
                piece = text[start:end]
                if piece in ids or length == 1:
                    before = last[start]
                    if not before or before not in ends or piece not in ends or self.apart(before, piece):
                        last[end] = piece
                        break
            if end >= check or end == len(text):
                heads = {end} if end == len(text) else {i for i in range(end - longest + 1, end + 1) if i in last}
                while len(heads) > 1:
                    top = max(heads)
                    heads.discard(top)
                    heads.add(top - len(last[top]))
                border = at = heads.pop()
                path = []
                while at > done:
                    path.append(last[at])
                    at -= len(last[at])
                for piece in reversed(path):
                    yield from self._ids_of(piece)
                last = {i: piece for i, piece in last.items() if i >= border}
                done, check = border, end + 8 * longest

    def _pieces_within(self, hashed: Hasher, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, id) of every piece that occurs in words, short ones first.

        ``left`` counts the characters from each one to its word's end. Single characters are always
        given, those without a piece as UNKNOWN.
        """
        single = np.arange(len(left))
        which, ids = self._find_pieces(hashed(single, single + 1))
        found = [(single, np.ones(len(left), dtype=np.int64), np.full(len(left), UNKNOWN))]
        found[0][2][which] = ids
        for length in range(2, self.longest + 1):
            starts = np.flatnonzero(left >= length)
            which, ids = self._find_pieces(hashed(starts, starts + length))
            found.append((starts[which], np.full(len(ids), length), ids))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of many short words: ``stream`` for all of them in step, one character further at a time."""
        codes, values = _characters("".join(words))
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        begins = np.cumsum(sizes) - sizes
        place = np.arange(len(codes)) - np.repeat(begins, sizes)
        hashed = run_hasher(values)
        starts, lengths, ids = self._pieces_within(hashed, np.repeat(sizes, sizes) - place)
        steps = place[starts + lengths - 1]
        order = np.argsort(steps.astype(np.int16), kind="stable")
        starts, lengths, ids = starts[order], lengths[order], ids[order]

        # Back pointers: the piece that ends at each character, and its length.
        last, length_of = np.full(len(codes), UNREACHED), np.zeros(len(codes), dtype=np.int64)
        cuts = np.cumsum(np.bincount(steps)).tolist()
        for step in map(slice, [0, *cuts], cuts):
            start, length, piece = starts[step], lengths[step], ids[step]
            first = place[start] == 0
            before = last[start - 1]
            fits = first | (before == UNKNOWN) | ((piece == UNKNOWN) & (before != UNREACHED))
            check = np.flatnonzero(~fits & (before != UNREACHED))
            fits[check] = self._all_apart(hashed, start[check], before[check], piece[check])
            end = (start + length - 1)[fits]
            last[end], length_of[end] = piece[fits], length[fits]  # the longest comes last

        chosen, at = np.zeros(len(codes), dtype=bool), begins + sizes - 1
        while len(at):
            chosen[at] = True
            at = (at - length_of[at])[place[at] >= length_of[at]]
        at = np.flatnonzero(chosen)
        ids, counts, unknown = last[at], np.ones(len(at), dtype=np.int64), last[at] == UNKNOWN
        if unknown.any():
            characters, which = np.unique(codes[at[unknown]], return_inverse=True)
            spelled = [self._ids_of(chr(c)) for c in characters.tolist()]
            counts[unknown] = np.array([*map(len, spelled)])[which]
            ids = np.repeat(ids, counts)
            ids[ids == UNKNOWN] = [*chain.from_iterable(map(spelled.__getitem__, which.tolist()))]
        cuts = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(at, np.append(begins, len(codes)))].tolist()
        ids = ids.tolist()
        return [tuple(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Words are encoded when first seen, those of all the texts together."""
        texts = [self.processor.normalize(text) for text in texts]
        if self.crosses:
            return [[*self.stream(text)] for text in texts]
        words, known = [self.words.findall(text) for text in texts], self.known
        if len(known) > CACHE_WORDS:
            known.clear()
        new = [word for word in set(chain.from_iterable(words)) if word not in known]
        short = [word for word in new if len(word) <= 4 * self.longest]
        if short:
            known.update(zip(short, self.encode_words(short), strict=True))
        long = {word: (*self.stream(word),) for word in new if len(word) > 4 * self.longest}
        found = known | long if long else known
        return [[*chain.from_iterable(map(found.__getitem__, text))] for text in words]

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> list[str]:
        """The texts of ids[cuts[0]:cuts[1]] and so on; the space put before every text is dropped."""
        sizes = self.spelled_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.spelling[np.arange(ends[-1]) + np.repeat(self.spelled_begins[ids] - ends[:-1], sizes)].tobytes()
        ends = ends[cuts].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:], strict=False)]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of each row's ``text``, to the doc_id of ``docs``.

    The ids are those of the model's own merging. A null or empty text has none. Repeated rows are
    encoded alike; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for block in blocks(batches, "text"):
            found = model.encode([text or "" for text in block.column("text").to_pylist()])
            cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=cuts[-1])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids))],
                names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the rows of ``encoded`` (doc_id, ids). Null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                cuts = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                texts = model.decode(ids.flatten().to_numpy(), cuts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and the SHA-256 of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), model)
    return decode_documents(encoded, model).select("doc_id", "ids", F.size("ids").alias("n_ids"),
                                                   F.sha2("text", 256).alias("decoded_sha256"))
