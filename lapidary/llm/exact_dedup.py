"""Find documents with exactly equal texts, hashing whole texts only where a cheaper test can't tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.session import scratch_path
from lapidary.sources.tables import read_table

PREFIX = 64


def text_copies(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by equal text; a null text equals an empty one.

    Refined step by step: rows that share their text's length, of those the ones that share a hash of
    its first 64 characters, of those the ones that share the SHA-256 of the whole text. A text that
    is alone after a step is not looked at again. Returns doc_id, keep_id (the largest doc_id of the
    group), group_size, kept and the columns named in ``carry``, one row per input row. Exactly one
    row of a group is kept, also where rows repeat; a null id is kept only if the group has no other.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    prefix = F.xxhash64(F.substring(text, 1, PREFIX))
    rows = docs.select(F.struct("doc_id", *(carry or [])).alias("row"), text.alias("text"),
                       F.octet_length(text).alias("bytes"), prefix.alias("prefix"))
    same_length = rows.groupBy("bytes").agg(F.count("*").alias("n")).where("n > 1").select("bytes")
    same_prefix = (rows.select("bytes", "prefix").join(same_length, "bytes", "left_semi")
                   .groupBy("bytes", "prefix").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written, so that Spark knows its size when it plans the join with the texts.
    path = scratch_path(spark, "same-prefix")
    same_prefix.write.parquet(path)
    shared = spark.read.schema("bytes int, prefix long").parquet(path).withColumn("shared", F.lit(True))
    rows = rows.join(shared, ["bytes", "prefix"], "left")

    hashed = rows.where("shared").select("row", F.sha2("text", 256).alias("digest"))
    groups = hashed.groupBy("digest").agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeats = Window.partitionBy("digest", "row.doc_id").orderBy("row.doc_id")
    grouped = hashed.join(groups, "digest").select(
        "row.*", "keep_id", "group_size",
        (F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"))
    alone = rows.where("shared is null").select(
        "row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    return alone.unionByName(grouped)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return text_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), carry=["text_sha256"])
