"""Erasure of customers' events from stored tables.

An event belongs to a customer if it carries the customer's id, or an email address that some event
with such an id carries, in whichever table. Addresses are kept and compared as hashes of their trimmed
lower-case text. Only the files that hold such events are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapidary.functions import json as J
from lapidary.operators.ingest import materialize
from lapidary.sources.file_store import FILE, FileStore


def address_key(address: Column) -> Column:
    """The hash by which spellings of an address compare; null for an empty one."""
    plain = F.lower(F.regexp_replace(address, r"(?U)\A\s+|\s+\z", ""))
    return F.when(plain != "", F.sha2(plain, 256))


def with_owner(rows: DataFrame, payload: str | None = None) -> DataFrame:
    """Add ``_user`` and ``_address`` of each event, from its columns or from the JSON text in ``payload``."""
    if payload is None:
        return rows.withColumns({"_user": F.col("user_id_db"), "_address": address_key(F.col("email_address"))})
    event = materialize(rows.withColumn("_event", J.parse_object(F.col(payload))), ["_event"])
    fields = {"_user": J.string_field(F.col("_event"), "user_id_db"),
              "_address": address_key(J.string_field(F.col("_event"), "email_address"))}
    return event.withColumns(fields).drop("_event")


def addresses_of(events: DataFrame, customers: list[str]) -> DataFrame:
    """Each customer's addresses (_user, _address) on events that ``with_owner`` returned."""
    return events.where(F.col("_user").isin(customers) & F.col("_address").isNotNull()).select("_user", "_address").distinct()


def mark_theirs(events: DataFrame, customers: list[str], addresses: DataFrame) -> DataFrame:
    """Add ``_theirs`` to what ``with_owner`` returns; ``addresses`` holds each address once."""
    known = addresses.select("_address", F.lit(True).alias("_known"))
    theirs = F.coalesce(F.col("_user").isin(customers), F.lit(False)) | F.col("_known").isNotNull()
    return events.join(known, "_address", "left").withColumn("_theirs", theirs).drop("_address", "_user", "_known")


def erase_rows(store: FileStore, key: str, customers: list[str], addresses: DataFrame, log: str,
               payload: str | None = None) -> None:
    """Take the customers' events out of a store of one event a row.

    What goes is first written to ``log``: record_id (the event's ``key``), removed and its file.
    """
    marked = mark_theirs(with_owner(store.read(), payload), customers, addresses)
    marked.where("_theirs").select(F.col(key).alias("record_id"), F.lit(1).cast("long").alias("removed"), FILE).write.parquet(log)
    files = touched_files(store, log)
    store.replace(files, marked.where(F.col(FILE).isin(files) & ~F.col("_theirs")))


def erase_activities(store: FileStore, customers: list[str], addresses: DataFrame, log: str) -> None:
    """Take the customers' events out of stored device profiles; a profile left without any goes too."""
    profiles = store.read()
    events = profiles.select("profile_oid", FILE, F.posexplode("activities").alias("_pos", "_activity"))
    marked = mark_theirs(with_owner(events.withColumn("_payload", F.col("_activity.payload")), "_payload"), customers, addresses)
    gone = marked.where("_theirs").groupBy("profile_oid", FILE).agg(
        F.count("*").alias("removed"), F.collect_set("_pos").alias("positions"))
    gone.withColumnRenamed("profile_oid", "record_id").write.parquet(log)
    files = touched_files(store, log)
    positions = store.spark.read.parquet(log).select(F.col("record_id").alias("profile_oid"), "positions")
    cut = F.filter("activities", lambda activity, at: ~F.array_contains("positions", at))
    left = (profiles.where(F.col(FILE).isin(files)).join(positions, "profile_oid", "left")
            .withColumn("activities", F.when(F.col("positions").isNull(), F.col("activities")).otherwise(cut))
            .where(F.col("positions").isNull() | (F.size("activities") > 0)))
    store.replace(files, left)


def touched_files(store: FileStore, log: str) -> list[str]:
    """The files of ``store`` that hold what ``log`` lists."""
    return [row[0] for row in store.spark.read.parquet(log).select(FILE).distinct().collect()]
