"""Clean a corpus for training: quality, exact copies, near copies, repeated passages, then packing."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import exact_dedup, packing, quality, repeated_windows, similar_texts
from lapidary.session import scratch_path
from lapidary.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def _set_aside(docs: DataFrame, taken: list[str]) -> DataFrame:
    """The documents with those columns renamed whose names an operator needs for its own."""
    return docs.toDF(*(f"own {name}" if name.lower() in taken else name for name in docs.columns))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    own = _set_aside(docs, [*quality.STATISTICS, "base_failed", "kept"])
    return quality.judge_documents(own).where("kept").select(own.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    whole = docs.withColumn("document", F.struct(*docs.columns))
    return exact_dedup.text_copies(whole, carry=["document"]).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Documents are told apart by text and id, so ids may repeat or be missing. Those without a word are all kept.
    """
    def stored(found: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        found.write.parquet(path)  # written, so that Spark knows its size when it joins the documents
        return spark.read.schema(found.schema).parquet(path)

    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("doc_id"), "text")
    groups = stored(similar_texts.group_similar(texts, SHINGLE_WORDS, SIMILAR_PERCENT).where("n_shingles > 0"), "near-copies")
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    members = stored(groups.join(several, "component_id").select(F.col("doc_id").alias("key"), "component_id").distinct(),
                     "near-copy-groups")
    doc_id = F.col("document.doc_id")
    first = (rows.select("key", F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "key").alias("place"))
             .join(members, "key").groupBy("component_id").agg(F.min("place").alias("place")))
    first = stored(first.select("place.key", F.col("place.doc_id").alias("first_id"), "component_id"), "near-copies-kept")
    kept = (rows.join(first, "key").where(doc_id.eqNullSafe(F.col("first_id")))
            .dropDuplicates(["component_id"]).select("document.*"))
    return rows.join(members, "key", "left_anti").select("document.*").union(kept)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document has; drop documents left without a word."""
    own = _set_aside(docs, ["n_words", "n_removed"])
    cleaned = repeated_windows.remove_repeated_passages(own).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(own.columns).toDF(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", pass_quality_rules),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result but the last is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
