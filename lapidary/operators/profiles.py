"""Device profiles: the newest events of each device.

A device's activity ranks by time_stamp descending (nulls last), then by
arrival ``seq`` ascending, so the earlier arrival wins a tie. Ranking uses
``row_number() <= n``, which Spark plans with a partial WindowGroupLimit
before the shuffle: each map task forwards at most ``n`` rows per device, so
a device that sends a third of all traffic still shuffles only ``n`` rows per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 5
FIELDS = ["time_stamp", "seq", "country", "payload"]  # of an activity


def latest_per_key(df: DataFrame, key: str | list[str] = "device_id", n: int = PROFILE_SIZE,
                   order: list | None = None, pos: str = "pos") -> DataFrame:
    """Keep each key's ``n`` newest rows, numbered ``pos`` from 1."""
    order = order or [F.col("time_stamp").desc_nulls_last(), F.col("seq").asc()]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


def stored_activities(profiles: DataFrame) -> DataFrame:
    """Stored profiles as one row per activity: device_id, time_stamp, seq, country, payload.

    Rows with a null device_id match no device and are left out.
    """
    return (profiles.where(F.col("device_id").isNotNull())
            .select("device_id", F.inline("activities")))


def pool_and_rank(stored: DataFrame, new: DataFrame, n: int = PROFILE_SIZE) -> DataFrame:
    """Union stored activities with new events of the same shape and keep each device's newest ``n``.

    Duplicates stay: a replayed event counts again, as it would in the store.
    """
    cols = ["device_id", "time_stamp", "seq", "country", "payload"]
    pool = stored.select(*cols).unionByName(new.select(*cols))
    return latest_per_key(pool, n=n)


def nest(ranked: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Ranked activities, with these ``fields``, back into one profile row per device, newest first."""
    return (ranked.groupBy("device_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", *fields))).alias("_a"))
            .select("device_id", F.transform("_a", lambda a: a.dropFields("pos")).alias("activities")))


def unnest(nested: DataFrame) -> DataFrame:
    """Profile rows as one row per activity, numbered ``pos`` from 1."""
    rows = nested.select("device_id", F.posexplode("activities").alias("_i", "_a"))
    return rows.select("device_id", (F.col("_i") + 1).cast("int").alias("pos"), "_a.*")
