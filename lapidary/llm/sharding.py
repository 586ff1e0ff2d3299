"""Assign documents to shards of nearly equal bytes, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.sources.tables import read_table

SHARDS = 8
GROUPS = 1 << 16
SLOT_GROUPS = 512


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered group sizes into at most ``shards`` contiguous runs whose largest sum is smallest.

    Returns the index at which each run after the first begins. The smallest feasible capacity is
    found by binary search; a capacity is feasible if filling runs greedily needs no more than
    ``shards`` of them.
    """
    sums = [0, *accumulate(sizes)]

    def greedy(capacity: int) -> list[int]:
        cuts, at = [], 0
        while (at := bisect_right(sums, sums[at] + capacity) - 1) < len(sizes):
            cuts.append(at)
            if len(cuts) >= shards:
                break
        return cuts

    low, high = max([-(-sums[-1] // shards), *sizes]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(greedy(middle)) < shards else (middle + 1, high)
    return greedy(low)


def shard_of_groups(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """The groups that get a shard alone, as they hold more than an even share, and the cuts among the rest.

    Whatever such a group is surrounded by, the shards left over then share the rest evenly.
    """
    alone, rest = [], sum(sizes)
    for group in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)[:shards]:
        if sizes[group] * (shards - len(alone)) <= rest:
            break
        alone.append(group)
        rest -= sizes[group]
    if not rest:
        return alone, []
    others = [0 if group in alone else size for group, size in enumerate(sizes)]
    return alone, minimax_cuts(others, shards - len(alone))


def _group(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS)).cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) a shard, and a slot numbered from 0 without gaps in it.

    Shards hold nearly equal bytes (a text's UTF-8 length plus one; a null text counts as empty).
    The atomic groups are the 65,536 classes of the text's hash, in order, so equal texts always share
    a shard, and the driver sees 65,536 sums whatever the size of the input. A group with more than a
    shard's share (a very common text) fills a shard alone, and the others share the rest. Returns doc_id, size, text_crc32, shard and slot, one row per
    input row, repeated rows and null ids included; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       _group(F.col("text")).alias("group"))
    sums = dict(rows.groupBy("group").agg(F.sum("size")).collect())
    alone, cuts = shard_of_groups([sums.get(group, 0) for group in range(GROUPS)], shards)
    shard = sum((F.when(F.col("group") >= cut, 1).otherwise(0) for cut in cuts), F.lit(len(alone)))
    for number, group in enumerate(alone):
        shard = F.when(F.col("group") == group, number).otherwise(shard)

    # Slots: rows are numbered inside many small parts of each shard, and each part begins where the
    # parts before it end, so no task handles a whole shard.
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_GROUPS)).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), part.alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(begins), ["shard", "part"])  # at most shards * SLOT_GROUPS rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight, balanced by bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
