"""Readers for the shop's stored tables.

Each table is one Parquet dataset under a tables folder. Readers return the
plain scan so that Catalyst can prune columns and push filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("messages", "envelopes", "event_log", "device_profiles", "ip_ranges")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("delivery_ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic deliveries: seq, message_id, ordering_key, publish_ts, delivery_ts, data."""
    return read_table(spark, tables_dir, "messages")


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "envelopes")


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored event history: one typed row per event, keyed by oid."""
    return read_table(spark, tables_dir, "event_log")


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored device profiles: profile_oid, device_id, activities (newest first)."""
    return read_table(spark, tables_dir, "device_profiles")


def read_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table as a stream of files: ``<name>.parquet``, a file or a folder of part files, or ``<name>-*.parquet``.

    Production deployments point the same transformations at a broker source
    (``format("kafka")``) projected to the message schema; a landing folder of
    Parquet files is the source that can be replayed and tested without one.
    A table of which nothing exists yet is an error.
    """
    path = f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}"
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_defaults(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Event defaults from a JSON object file, as (key, value as JSON text) pairs.

    Read on the driver before a job starts, so a missing or malformed file
    fails the job before any data is touched.
    """
    import json
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    obj = json.loads(text)
    if not isinstance(obj, dict):
        raise ValueError(f"defaults file {path} does not hold a JSON object")
    return [(k, json.dumps(v)) for k, v in obj.items()]


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A folder of JSON lines (such as the event archive) with a schema inferred from the data.

    Inference reads the data once more; jobs that know their schema should pass it instead.
    """
    return spark.read.json(path)


def read_written(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows that a job wrote under ``path``; none before its first write."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
