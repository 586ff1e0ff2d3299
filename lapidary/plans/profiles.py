"""Jobs over device activity: the newest five events per device and stored-profile upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions import json as J
from lapidary.operators import geo, ingest, profiles
from lapidary.sources import tables


def latest_five_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's five newest parsed events with the country of their IP address.

    Only the events that stay are looked up.
    """
    messages = tables.read_messages(spark, tables_dir).select("seq", "message_id", "data")
    events = ingest.device_events(messages).select(
        "device_id", "seq",
        J.time_stamp_field(F.col("event")).alias("time_stamp"),
        J.string_field(F.col("event"), "ip").alias("ip"),
        J.string_field(F.col("event"), "collection").alias("collection"))
    ranked = geo.enrich_country(profiles.latest_per_key(events), tables.read_ip_ranges(spark, tables_dir), F.col("ip"))
    return ranked.select("device_id", F.col("pos").cast("int").alias("pos"), "seq", "time_stamp",
                         "collection", "country")
