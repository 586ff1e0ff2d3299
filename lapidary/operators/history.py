"""Stored event history: cursor-based extraction, paging, export and publishing.

The cursor is a (time_stamp, oid) pair: rows strictly after it in that
order are new. Including the storage id means rows that share a timestamp
across a page boundary are never skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary import session

CURSOR_SCHEMA = T.StructType([T.StructField("time_stamp", T.LongType()), T.StructField("oid", T.StringType())])


def after_cursor(events: DataFrame, cursor: tuple[int, str] | None) -> DataFrame:
    """Rows with a time_stamp, after the cursor (all of them without one)."""
    df = events.where(F.col("time_stamp").isNotNull())
    if cursor is None:
        return df
    ts, oid = cursor
    # The plain range test reaches the Parquet scan as a pushed filter; the
    # compound test then settles ties on the storage id.
    df = df.where(F.col("time_stamp") >= F.lit(ts))
    return df.where((F.col("time_stamp") > F.lit(ts)) | (F.col("oid") > F.lit(oid)))


def row_json(df: DataFrame, exclude: tuple[str, ...] = ("oid",)) -> Column:
    """The row as a JSON object without ``exclude``: null top-level fields are left out,
    nested records and arrays keep all their fields."""
    parts = []
    for c in df.columns:
        if c in exclude:
            continue
        one = F.to_json(F.struct(F.col(c).alias(c)), {"ignoreNullFields": "false"})
        # {"c":value} without its braces is the "c":value member.
        parts.append(F.when(F.col(c).isNotNull(), F.substring(one, F.lit(2), F.length(one) - 2)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def rank_in_order(df: DataFrame, order: list[str], rank: str = "rank") -> DataFrame:
    """Number rows 1..n by ``order`` (which must be a total order) without a single-partition sort.

    Rows are range-partitioned and sorted within partitions, checkpointed so the
    partition layout is fixed, and each partition's offset comes from a table with
    one row per partition.
    """
    spark = df.sparkSession
    session.checkpoint_root(spark)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_before", F.coalesce(before, F.lit(0)))
    # One row per partition: a bounded broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(rank, F.col("_before") + (F.col("_mid") - F.col("_first")) + 1)
    return out.drop("_pid", "_mid", "_n", "_first", "_before")


def next_page(events: DataFrame, cursor: tuple[int, str] | None, limit: int = 100) -> DataFrame:
    """The ``limit`` oldest rows after the cursor, with rank 1..limit (a distributed top-k)."""
    top = after_cursor(events, cursor).orderBy("time_stamp", "oid").limit(limit)
    w = Window.orderBy("time_stamp", "oid")
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def read_cursor(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The saved cursor, or None when none was saved yet."""
    try:
        rows = spark.read.schema(CURSOR_SCHEMA).json(path).collect()
    except Exception as e:  # no cursor folder yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    if not rows:
        return None
    r = max(rows, key=lambda r: (r.time_stamp, r.oid))
    return r.time_stamp, r.oid


def save_cursor(spark: SparkSession, path: str, cursor: tuple[int, str]) -> None:
    """Add the new cursor next to the old ones; readers take the largest.

    Appending commits a new file atomically, so a failed save leaves the old cursor.
    """
    spark.createDataFrame([cursor], CURSOR_SCHEMA).coalesce(1).write.mode("append").json(path)


def publish(df: DataFrame, path: str, start: tuple[int, str] | None,
            key: str = "device_id", value: str = "payload") -> str:
    """Publish rows as messages (key, value as UTF-8 bytes) into a folder named by the start cursor.

    A retried run after a failure starts from the same cursor and replaces that
    folder, so nothing is published twice.
    """
    label = "all" if start is None else f"{start[0]}_{start[1] or 'start'}"
    target = f"{path.rstrip('/')}/from={label}"
    out = df.select(F.col(key).alias("key"), F.encode(F.col(value), "UTF-8").alias("value"),
                    "time_stamp", "oid", "rank", "page")
    out.write.mode("overwrite").parquet(target)
    return target
