"""Customers' erasure requests, carried out in the event history, the device profiles and the event archive."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary import session
from lapidary.operators import erasure as E
from lapidary.operators import ingest
from lapidary.sources import tables
from lapidary.sources.file_store import FileStore

CUSTOMERS = [str(number) for number in range(10000, 10010)]
ARCHIVE = "message_id string, seq long, payload string, day date"


class CustomerStores:
    """The three stores that hold customers' events, under one folder."""

    def __init__(self, spark: SparkSession, root: str, history_schema: T.StructType, profile_schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.history = FileStore(spark, f"{self.root}/history", history_schema)
        self.profiles = FileStore(spark, f"{self.root}/profiles", profile_schema)
        self.archive = FileStore(spark, f"{self.root}/archive", ARCHIVE, "json", ("day",))

    def erase(self, customers: list[str]) -> DataFrame:
        """Remove the customers' events from all three; returns store, record_id and removed.

        The addresses found are noted (as hashes) before anything goes: if a run stops between two
        stores, the next still knows the events that only an address ties to a customer.
        """
        events = [E.with_owner(self.history.read()), E.with_owner(self.archive.read(), "payload"),
                  E.with_owner(self.profiles.read().select(F.explode("activities.payload").alias("payload")), "payload")]
        noted = f"{self.root}/_erased_addresses"
        for found in events:
            E.addresses_of(found, customers).write.mode("append").parquet(noted)
        addresses = self.spark.read.parquet(noted).where(F.col("_user").isin(customers)).select("_address").distinct()
        log = f"{self.root}/_erasures/{uuid4().hex}"
        E.erase_rows(self.history, "oid", customers, addresses, f"{log}/store=history")
        E.erase_activities(self.profiles, customers, addresses, f"{log}/store=profiles")
        E.erase_rows(self.archive, "message_id", customers, addresses, f"{log}/store=archive", "payload")
        return self.spark.read.schema("store string, record_id string, removed long").parquet(log).select("store", "record_id", "removed")


def load_stores(spark: SparkSession, tables_dir: str, root: str) -> CustomerStores:
    """Fill three new stores under ``root``: history and profiles as they are, and the topic's parsed events."""
    history, profiles = tables.read_event_log(spark, tables_dir), tables.read_profiles(spark, tables_dir)
    stores = CustomerStores(spark, root, history.schema, profiles.schema)
    stores.history.add(history)
    stores.profiles.add(profiles)
    events = ingest.add_defaults(ingest.parsed_events(tables.read_messages(spark, tables_dir)))
    stores.archive.add(events.withColumn("day", F.to_date("publish_ts")))
    return stores


def erase_customer_data(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Carry out an erasure request of ten customers; the records that held their events, and how many.

    The tables themselves stay: the request is carried out in stores made of them under ``root``,
    a fresh folder by default.
    """
    session.configure(spark)
    return load_stores(spark, tables_dir, root or session.scratch_path(spark, "erasure")).erase(CUSTOMERS)
