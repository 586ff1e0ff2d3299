"""Find credentials in texts: by their form, and by how many guesses a value next to a credential's name would take."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks
from lapidary.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
MIN_BITS = 34.0  # some 10 billion guesses: more than an attack on a login can make
MOST_BITS = 128.0  # nothing is gained by telling larger numbers of guesses apart
KINDS = ("assign", "access", "hex", "value")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = (r"pass(?:word|wd|phrase|code|key)?|pwd|secret|token|credentials?|auth(?:orization)?"
          r"|(?:api|access|private|client|signing|encryption)[ _-]?key")
CONTEXT = re.compile(rf"""(?:{_NAMES})["'\]]*\s*(?::|=>?)\s*["']?(?:(?:bearer|basic)\s+)?([^\s"'<>,;]{{6,}})""",
                     re.ASCII | re.IGNORECASE)
# Any text with a finding matches this; the others are never turned into Python strings.
_ANY = rf"""(?i)(?:passwd|api_?key|{_NAMES})["'\]]*\s*[:=]|akia[a-z0-9]{{16}}|[0-9a-f]{{24}}"""

_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_ON_KEYBOARD = {key: (x, y) for y, row in enumerate(_KEY_ROWS) for x, key in enumerate(row)}
_IN_ORDER = {chr(code): (code, 0) for first, last in ("09", "az") for code in range(ord(first), ord(last) + 1)}
_LOOKALIKES = str.maketrans("013457@$", "oleastas")
_DATES = (
    (re.compile(r"(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])))"), math.log2(366 * 200)),
    (re.compile(r"(?=((?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d))"), math.log2(366 * 200)),
    (re.compile(r"(?=((?:19|20)\d\d))"), math.log2(200)),
)
LONGEST_PERIOD = 16  # a repeat copies what stands up to so many characters before it
REPEAT_BITS = math.log2(LONGEST_PERIOD) + 3
TURN_BITS = 3.0  # which of about eight neighbouring keys comes next


@lru_cache(maxsize=4)
def common_words(vocabulary_file: str) -> dict[str, int]:
    """The whole words of three letters or more in a tokenizer's vocabulary, ranked: frequent ones come first."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (piece[:-4] for piece in sorted(vocabulary, key=vocabulary.get) if piece.endswith("</w>"))
    return {word: rank for rank, word in enumerate((word for word in words if len(word) > 2 and word.isalpha()), 1)}


def _brute_force_bits(character: str) -> float:
    if character.isdigit():
        return math.log2(10)
    if character.isalpha():
        return math.log2(26) + character.isupper()
    return math.log2(33)


def guess_bits(value: str, words: dict[str, int]) -> float:
    """The logarithm (base 2) of the guesses that an attacker who knows people's habits needs for ``value``.

    The value is cut where that costs least into common words (in any case, with lookalike digits), dates,
    repeats of what came before, walks over neighbouring keys or along the alphabet, and single characters
    that must be tried out. The result is at most ``MOST_BITS``.
    """
    longest = max(map(len, words), default=0)
    lower = value.lower()
    if len(lower) != len(value):  # a few letters grow when lowered
        lower = "".join(c.lower()[0] for c in value)
    plain = lower.translate(_LOOKALIKES)
    dates: dict[int, list[tuple[int, float]]] = {}
    for pattern, bits in _DATES:
        for found in pattern.finditer(value):
            dates.setdefault(found.end(1), []).append((found.start(1), bits))
    best = [0.0]
    repeats = [math.inf] * (LONGEST_PERIOD + 1)
    walks: list[tuple[float, tuple[int, int] | None]] = [(math.inf, None)] * 2
    for end in range(1, len(value) + 1):
        last = end - 1
        cost = best[last] + _brute_force_bits(value[last])
        for start in range(max(0, end - longest), end - 2):
            rank = words.get(plain[start:end])
            if rank:
                swapped = sum(a != b for a, b in zip(plain[start:end], lower[start:end], strict=True))
                capitals = sum(map(str.isupper, value[start:end]))
                usual = capitals in (0, end - start) or capitals == 1 and value[start].isupper()
                bits = math.log2(rank + 1) + swapped + (capitals > 0 if usual else capitals + 1)
                cost = min(cost, best[start] + bits)
        for start, bits in dates.get(end, ()):
            cost = min(cost, best[start] + bits)
        for period in range(1, min(LONGEST_PERIOD, last) + 1):
            same = value[last] == value[last - period]
            repeats[period] = min(repeats[period], best[last] + REPEAT_BITS) if same else math.inf
        for i, places in enumerate((_ON_KEYBOARD, _IN_ORDER)):
            here, before = places.get(lower[last]), places.get(lower[last - 1]) if last else None
            step = (here[0] - before[0], here[1] - before[1]) if here and before else (9, 9)
            if step == (0, 0) or max(map(abs, step)) > 1:
                walks[i] = math.inf, None
                continue
            begun = best[last - 1] + math.log2(len(places)) + TURN_BITS
            going = walks[i][0] + (0 if step == walks[i][1] else TURN_BITS)
            walks[i] = min(begun, going), step
        cost = min(cost, *repeats, walks[0][0], walks[1][0])
        best.append(cost)
        # Every later cut continues one of these.
        if cost >= MOST_BITS and min(best[-longest - 11:]) >= MOST_BITS and min(*repeats, walks[0][0], walks[1][0]) >= MOST_BITS:
            return MOST_BITS
    return min(best[-1], MOST_BITS)


def secrets_in(text: str, words: dict[str, int], min_bits: float = MIN_BITS) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guess bits) of each finding, by start and then by kind as in ``KINDS``."""
    cached = lru_cache(maxsize=1024)(lambda value: guess_bits(value, words))
    found = [("assign", m.start(), m.end(), cached(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = reach = 0
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start and cached(m[1]) >= min_bits:
            found.append(("value", start, end, cached(m[1])))
    return sorted(found, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def find_secrets(docs: DataFrame, vocabulary_file: str, min_bits: float = MIN_BITS) -> DataFrame:
    """The credentials in each of ``docs`` (doc_id, text): doc_id and secrets, one row per input row.

    A secret has kind, start and end (characters, end exclusive) and guess_bits. Found by form are
    assignments to a password, secret, token or API key of six characters or more (assign), cloud access
    keys (access) and runs of 24 or more hexadecimal digits (hex). In a wider range of credential
    contexts, a value that none of them touches is a finding (value) if it takes 2**min_bits guesses or
    more, so placeholders, names and dates pass. ``vocabulary_file`` is a tokenizer file whose words count
    as common; every machine must have it. A null or empty text has no secrets; repeated rows are each
    reported; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = common_words(vocabulary_file)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guess_bits", pa.float64())])
        names = [field.name for field in kind]
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for row in pc.indices_nonzero(pc.match_substring_regex(texts, _ANY)).to_pylist():
                found[row] = [dict(zip(names, finding, strict=True))
                              for finding in secrets_in(texts[row].as_py(), words, min_bits)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))],
                                             names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long, guess_bits: double>>")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials of each form every document holds, and where all of them lie."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    found = find_secrets(read_table(spark, tables_dir, "documents"), vocabulary)
    by_form = F.filter("secrets", lambda s: s["kind"] != "value")
    return found.select("doc_id", *map(_count, KINDS[:3]), F.sha2(_listed(by_form), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
