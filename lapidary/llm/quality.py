"""Drop documents of low quality with a cascade of rules, cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.hashing import blocks, byte_values, mix, run_hashes, text_bytes, words
from lapidary.sources.tables import read_table

SAMPLE_ROWS = 500
REPEAT_WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

Rule = Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _seen_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs more than once, occurs earlier) for each key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    more, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, earlier


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; a null text counts as empty.

    n_words; word_chars, the code points in words; n_symbols, the characters ``#*$%&|<>``;
    n_dup_lines, the lines with a word that equal an earlier line; n_repeat_words, the words inside
    runs of eight words that occur more than once in the text.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    n_words = np.diff(first)
    if not len(data):
        return {name: np.zeros(len(texts), dtype=np.int64) for name in STATISTICS}
    space = np.isin(data, np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8))
    values = byte_values(data)

    line_starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= (data[line_ends - 1] == 10) & (line_ends > line_starts)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = run_hashes(values, line_starts, line_ends) ^ mix(line_text.astype(np.uint64))

    text_of = np.repeat(np.arange(len(texts)), n_words)
    at = np.arange(max(0, len(starts) - REPEAT_WINDOW + 1))
    at = at[text_of[at] == text_of[at + REPEAT_WINDOW - 1]]
    windows = run_hashes(run_hashes(values, starts, ends), at, at + REPEAT_WINDOW)
    repeated = at[_seen_again(windows ^ mix(text_of[at].astype(np.uint64)))[0]]
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + REPEAT_WINDOW] -= 1
    return {
        "n_words": n_words,
        "word_chars": _sums(~space & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[_seen_again(lines)[1]], minlength=len(texts)),
        "n_repeat_words": _sums(np.cumsum(change)[:-1] > 0, first),
    }


def too_short_or_repetitive(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Fewer than 20 words, or more than 30 % of the words in repeated runs."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def many_symbols(texts: pa.Array, stats: dict[str, np.ndarray]) -> np.ndarray:
    """More than one symbol in ten words: markup, tables, mangled text."""
    return 10 * stats["n_symbols"] > stats["n_words"]


def odd_word_length(texts: pa.Array, stats: dict[str, np.ndarray]) -> np.ndarray:
    """Words of fewer than 2 or more than 12 characters on average."""
    return (stats["word_chars"] < 2 * stats["n_words"]) | (stats["word_chars"] > 12 * stats["n_words"])


def many_repeated_lines(texts: pa.Array, stats: dict[str, np.ndarray]) -> np.ndarray:
    """More than 30 % of the lines repeat an earlier one."""
    lines = pc.add(pc.count_substring(texts, "\n"), 1).to_numpy(zero_copy_only=False)
    return 10 * stats["n_dup_lines"] > 3 * lines


def shouting(texts: pa.Array, stats: dict[str, np.ndarray]) -> np.ndarray:
    """More than half of the letters A to Z are capitals."""
    data, offsets = text_bytes(texts)
    capitals = _sums((data >= 65) & (data <= 90), offsets)
    return capitals > _sums((data >= 97) & (data <= 122), offsets)


def few_real_words(texts: pa.Array, stats: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 70 % of the words hold a letter."""
    lettered = pc.count_substring_regex(texts, r"[^\t-\r ]*\pL[^\t-\r ]*").to_numpy(zero_copy_only=False)
    return 10 * lettered < 7 * stats["n_words"]


RULES: tuple[Rule, ...] = (few_real_words, many_repeated_lines, many_symbols, odd_word_length, shouting)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort the rules by how many documents they reject per second, measured on ``sample`` rows.

    The order changes how long the cascade takes, never its verdict.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            stats = text_statistics(texts)
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule(texts, stats).sum())
                yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected],
                                                  "seconds": [time.perf_counter() - began]})

    measured = (docs.select("text").limit(sample).mapInArrow(measure, "rule long, rejected long, seconds double")
                .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    gain = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in measured}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0), i))]


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add to ``docs`` (which holds text) its statistics, base_failed and kept.

    base_failed marks texts of fewer than 20 words or with more than 30 % repeated words. The other
    documents pass through the rules one by one, in the order found by ``order_rules``; a rule sees
    only what the ones before it let through. Columns of the same names are replaced. A null or
    empty text fails; each repeated row gets the same verdict; an empty table stays empty.
    """
    ordered = order_rules(docs, rules)
    added = [*STATISTICS, "base_failed", "kept"]
    docs = docs.drop(*added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            stats = text_statistics(texts)
            failed = too_short_or_repetitive(stats["n_words"], stats["n_repeat_words"])
            left = np.flatnonzero(~failed)
            for rule in ordered:
                if not len(left):
                    break
                left = left[~rule(texts.take(pa.array(left)), {name: x[left] for name, x in stats.items()})]
            kept = np.zeros(len(texts), dtype=bool)
            kept[left] = True
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(stats[name].astype(np.int64)) for name in STATISTICS),
                 pa.array(failed), pa.array(kept)], names=[*batch.schema.names, *added])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in STATISTICS),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    return docs.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether it passes the quality rules."""
    return judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
