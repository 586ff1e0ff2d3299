"""Jobs over the stored device profiles: key checks, repair and flat export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary import session
from lapidary.functions import json as J
from lapidary.operators import profiles as P
from lapidary.sources import tables
from lapidary.streaming.profile_store import ProfileStore


def duplicate_device_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids stored more than once, and the group of profiles stored without one."""
    df = tables.read_profiles(spark, tables_dir)
    out = df.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.array_sort(F.collect_list("profile_oid")).alias("profile_oids"))
    return out.where((F.col("rows") > 1) | F.col("device_id").isNull())


def compact_duplicate_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profiles again with one row per device, the five newest of all its stored activities.

    The new table goes to ``out_dir``, a fresh folder by default; returns its activities.
    """
    store = ProfileStore(spark, tables.read_profiles(spark, tables_dir), session.scratch_path(spark, "no-log"))
    compacted = store.compact(out_dir or session.scratch_path(spark, "compacted-profiles"))
    return P.unnest(compacted).select("device_id", "pos", "time_stamp", "seq", "country", "payload")


def flatten_stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored activity, with event type and product read from its payload."""
    df = tables.read_profiles(spark, tables_dir)
    flat = df.select("profile_oid", "device_id", F.posexplode("activities").alias("_i", "a"))
    flat = flat.select("profile_oid", (F.col("_i") + 1).cast("int").alias("pos"), "device_id",
                       "a.time_stamp", "a.seq", "a.country", J.parse_object(F.col("a.payload")).alias("_ev"))
    return flat.select("profile_oid", "pos", "device_id", "time_stamp", "seq", "country",
                       J.string_field(F.col("_ev"), "collection").alias("collection"),
                       J.string_field(F.col("_ev"), "product_id").alias("product_id"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over device_profiles registered as a view.

DUPLICATE_DEVICE_PROFILES_SQL = """
SELECT device_id, count(*) AS rows, list_sort(list(profile_oid)) AS profile_oids
FROM device_profiles GROUP BY device_id HAVING count(*) > 1 OR device_id IS NULL"""

COMPACT_DUPLICATE_PROFILES_SQL = """
WITH a AS (SELECT device_id, unnest(activities) AS x FROM device_profiles WHERE device_id IS NOT NULL),
r AS (SELECT device_id, x.time_stamp AS time_stamp, x.seq AS seq, x.country AS country, x.payload AS payload,
             row_number() OVER (PARTITION BY device_id
                                ORDER BY x.time_stamp DESC NULLS LAST, x.seq, x.payload) AS pos
      FROM a)
SELECT device_id, CAST(pos AS INTEGER) AS pos, time_stamp, seq, country, payload FROM r WHERE pos <= 5"""
