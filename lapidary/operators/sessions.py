"""Sessionisation: split each device's events at idle gaps.

A session is a maximal run of a device's events, in time order, where no
gap between consecutive events exceeds ``gap`` seconds (a gap of exactly
``gap`` continues it).

One device may hold a large share of all events, so its events are never
sorted. They are first summed up per device and time slot of ``gap`` seconds:
events of one slot always share a session. Per device, the slots (at most one
per ``gap``, however many events) are then sorted and chained: a slot continues
the session when its first event comes within ``gap`` of the last one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800


def sessionize(events: DataFrame, flags: dict[str, Column] | None = None, key: str = "device_id",
               ts: str = "ts", gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: key, session_start, session_end (epoch seconds), events, and
    for each name in ``flags`` whether any event of the session satisfies it."""
    flags = flags or {}
    df = events.select(key, F.col(ts).alias("_t"), *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    slots = df.groupBy(key, F.floor(F.col("_t") / gap).alias("_slot")).agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n"),
        *[F.max(F.col(n).cast("int")).alias(n) for n in flags])
    in_order = Window.partitionBy(key).orderBy("_slot")
    starts = F.coalesce(F.col("_s") - F.lag("_e").over(in_order) > gap, F.lit(True))
    slots = slots.withColumn("_starts", starts.cast("int"))
    slots = slots.withColumn("_session", F.sum("_starts").over(in_order))
    sessions = slots.groupBy(key, "_session").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
        F.sum("_n").alias("events"), *[(F.max(n) == 1).alias(n) for n in flags])
    return sessions.drop("_session")
