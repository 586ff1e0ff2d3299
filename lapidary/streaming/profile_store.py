"""A device profile store on plain files, in buckets of devices.

Every device belongs to one bucket, by a hash of its id. A micro-batch writes the full replacement
profile of every device it touched to ``batch=<id>/bucket=<b>``, marked ``insert`` (device unseen
so far) or ``update``. The stored profile table (the base) is dealt into buckets once, before the second
batch. When a bucket has gathered some batches, its profiles are folded into a snapshot, while the
stream goes on: a batch then reads the newest snapshots and the few batches after them, of its own
devices' buckets only, however long the stream has run.

A batch that runs again after a failure replaces its own folders and reads only what came before it,
so nothing changes. Snapshots lie in ``_snapshots`` and count once their marker in ``_finished`` is written.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.operators import profiles as P
from lapidary.sources.tables import read_written

BUCKETS = 8  # a large store needs more: each should fit one task
FOLD_AFTER = 16  # batches that a bucket gathers before it is folded
BASE = -1  # the batch number of the stored profiles
WORDS = 2**18  # of 64 marks each: a few MB

ACTIVITY = T.StructType([
    T.StructField("time_stamp", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("payload", T.StringType()),
])
LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("activities", T.ArrayType(ACTIVITY)),
    T.StructField("batch", T.LongType()),
])
PROFILE = T.StructType([LOG_SCHEMA["device_id"], LOG_SCHEMA["activities"], LOG_SCHEMA["batch"]])
FINISHED = "bucket int, buckets int, batch long"
COLUMNS = ["device_id", "time_stamp", "seq", "country", "payload"]


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("device_id").agg(F.max_by("activities", "batch").alias("activities"))


def likely_versions(versions: DataFrame, devices: DataFrame) -> DataFrame:
    """The ``versions`` of ``devices`` and of a few others, found without shuffling any activities.

    Each device sets a mark by a hash of its id. However many devices there are, the marks stay small
    enough to be sent to every task.
    """
    hashed = F.xxhash64("device_id")
    word, mark = F.pmod(hashed, F.lit(WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")
    marks = (devices.select(word.alias("_word"), mark.alias("_mark"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _mark)")).alias("_marks")))
    return versions.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_marks", mark) == 1), "left_semi")


class ProfileStore:
    """The profiles of ``base`` and what micro-batches made of them, under ``log_dir``.

    ``buckets`` and ``fold_after`` hold for a new store; an existing one keeps its number of buckets.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, log_dir: str, buckets: int = BUCKETS,
                 fold_after: int = FOLD_AFTER):
        self.spark, self.base, self.fold_after = spark, base, fold_after
        self.log_dir = log_dir.rstrip("/")
        finished = read_written(spark, f"{self.log_dir}/_finished", FINISHED).collect()
        self.buckets = finished[0].buckets if finished else buckets
        self.dealt = bool(finished)  # whether the base lies in buckets yet
        # For each bucket the batches that have a snapshot of it, and those that changed it.
        self.snapshots: dict[int, set[int]] = defaultdict(set)
        self.changed: dict[int, set[int]] = defaultdict(set)
        for row in finished:
            self.snapshots[row.bucket].add(row.batch)
        logged = read_written(spark, self.log_dir, "device_id string, batch long, bucket int")
        for row in logged.select("batch", "bucket").distinct().collect():
            self.changed[row.bucket].add(row.batch)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("device_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def log(self) -> DataFrame:
        """All committed replacement rows (empty before the first batch)."""
        return read_written(self.spark, self.log_dir, LOG_SCHEMA)

    def folders(self, buckets: list[int], before_batch: int | None = None) -> tuple[list[str], list[str]]:
        """The folders of snapshots and of batches that hold the current profiles of ``buckets``."""
        snapshots, batches = [], []
        for bucket in buckets:
            newest = max((n for n in self.snapshots[bucket] if before_batch is None or n < before_batch), default=None)
            if newest is not None:
                snapshots.append(f"{self.log_dir}/_snapshots/batch={newest}/bucket={bucket}")
            batches += [f"{self.log_dir}/batch={n}/bucket={bucket}" for n in sorted(self.changed[bucket])
                        if (newest is None or n > newest) and (before_batch is None or n < before_batch)]
        return snapshots, batches

    def _profiles(self, buckets: list[int], before_batch: int | None = None) -> DataFrame:
        """The versions (device_id, activities, batch) from which the current profiles of ``buckets`` follow."""
        rows = self.spark.createDataFrame([], PROFILE) if self.dealt else self._pooled_base()
        roots = f"{self.log_dir}/_snapshots", self.log_dir
        for root, found in zip(roots, self.folders(buckets, before_batch), strict=True):
            if found:
                read = self.spark.read.schema(PROFILE).option("basePath", root).parquet(*found)
                rows = rows.union(read.select(PROFILE.names))
        return rows

    def _buckets_of(self, devices: DataFrame) -> list[int]:
        return [row.bucket for row in devices.select(self._bucket()).distinct().collect()]

    def _pooled_base(self) -> DataFrame:
        """One row for each stored device with all its activities, also where it was stored more than once."""
        return (self.base.where("device_id is not null").select("device_id", F.col("activities").cast(T.ArrayType(ACTIVITY)))
                .groupBy("device_id").agg(F.flatten(F.collect_list("activities")).alias("activities"))
                .withColumn("batch", F.lit(BASE).cast("long")))

    def _snapshot(self, profiles: DataFrame, batch_id: int) -> None:
        """Write ``profiles``, whole buckets as they are after a batch."""
        path = f"{self.log_dir}/_snapshots/batch={batch_id}"
        (profiles.select("device_id", "activities", self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        written = self._buckets_of(read_written(self.spark, path, "device_id string"))
        if written:
            marks = self.spark.createDataFrame([(bucket, self.buckets) for bucket in written], "bucket int, buckets int")
            marks.coalesce(1).write.mode("overwrite").parquet(f"{self.log_dir}/_finished/batch={batch_id}")
        for bucket in written:
            self.snapshots[bucket].add(batch_id)

    def stored(self) -> DataFrame:
        """The current profile of every device: device_id and activities."""
        return _newest(self._profiles(list(range(self.buckets))))

    def current(self) -> DataFrame:
        """Every device's current activities, one row each."""
        return self.stored().select("device_id", F.inline("activities")).select(COLUMNS)

    def apply(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch of device events (device_id, time_stamp, seq, country, payload).

        Returns the replacement profiles written for the batch. A batch with no
        events touches no device and writes nothing.

        The batch's events and the touched devices' stored profiles are each used
        several times, so both are cached for the length of the write instead of
        re-running the address lookup and the scan per use. Profiles of other
        devices are dropped where they are read, so a batch moves about as much as it touches.
        """
        events = events.persist()
        stored = None
        try:
            if events.isEmpty():
                return self.spark.createDataFrame([], LOG_SCHEMA).drop("batch")
            if not self.dealt and any(batches - {batch_id} for batches in self.changed.values()):
                self._snapshot(self._pooled_base(), BASE)
                self.dealt = True
            devices = events.select("device_id").distinct()
            touched = self._buckets_of(devices)
            near = likely_versions(self._profiles(touched, batch_id), devices)
            stored = _newest(near.join(devices, "device_id", "left_semi")).persist()
            ranked = P.pool_and_rank(stored.select("device_id", F.inline("activities")), events)
            known = stored.select("device_id", F.lit("update").alias("op"))
            out = P.nest(ranked).join(known, "device_id", "left").select(
                "device_id", F.coalesce("op", F.lit("insert")).alias("op"), "activities", self._bucket())
            path = f"{self.log_dir}/batch={batch_id}"
            out.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        finally:
            if stored is not None:
                stored.unpersist()
            events.unpersist()
        for bucket in range(self.buckets):
            (self.changed[bucket].add if bucket in touched else self.changed[bucket].discard)(batch_id)
        full = [bucket for bucket in touched if len(self.folders([bucket])[1]) >= self.fold_after]
        if full and self.dealt:  # before that, the other buckets' stored profiles lie in the base alone
            self._snapshot(_newest(self._profiles(full)), batch_id)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path).drop("batch")

    def changes(self, fields: list[str] = ACTIVITY.names) -> DataFrame:
        """Every logged replacement with ``before``, the activities that it replaced (none for an insert).

        Activities have only the given ``fields``; others, such as long payloads, aren't shuffled.
        """
        activities = T.ArrayType(T.StructType([ACTIVITY[name] for name in fields]))
        schema = T.StructType([LOG_SCHEMA["device_id"], LOG_SCHEMA["op"], T.StructField("activities", activities),
                               LOG_SCHEMA["batch"]])
        log = read_written(self.spark, self.log_dir, schema)
        needed = T.StructType([field for field in ACTIVITY if field.name in {"time_stamp", "seq", *fields}])
        needed_only = F.arrays_zip(*[F.col(f"activities.{name}") for name in needed.names]).cast(T.ArrayType(needed))
        base = self.base.select("device_id", needed_only.alias("activities"))
        stored = P.nest(P.latest_per_key(P.stored_activities(base).join(log, "device_id", "left_semi")), fields)
        previous = F.lag("activities").over(Window.partitionBy("device_id").orderBy("batch"))
        log = log.withColumn("_previous", previous)
        found = log.join(stored.withColumnRenamed("activities", "_stored"), "device_id", "left")
        before = F.coalesce("_previous", "_stored", F.array().cast(activities))
        return found.withColumn("before", before).drop("_previous", "_stored")

    def ranked(self) -> DataFrame:
        """Every device's current five newest activities, one row per device and position."""
        order = [F.col("time_stamp").desc_nulls_last(), F.col("seq").asc(), F.col("payload").asc()]
        return P.latest_per_key(self.current(), order=order)

    def compact(self, out_path: str) -> DataFrame:
        """Write one profile row per device, with what the batches changed, to ``out_path`` and read it back.

        The table has the columns of the stored profiles, so it can be the base of a new store.
        """
        everyone = self.stored().select("device_id")
        current = everyone.join(P.nest(self.ranked()), "device_id", "left")
        current = current.withColumn("activities", F.coalesce("activities", F.array().cast(T.ArrayType(ACTIVITY))))
        table = current.select(F.concat(F.lit("compacted-"), F.sha2(F.col("device_id"), 256).substr(1, 24))
                               .alias("profile_oid"), "device_id", "activities")
        table.write.mode("overwrite").parquet(out_path)
        return self.spark.read.parquet(out_path)
