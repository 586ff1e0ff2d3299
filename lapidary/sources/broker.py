"""Message streams from a Kafka topic, projected to the message schema the jobs read.

Kafka records carry (key, value, topic, partition, offset, timestamp). They map
to messages as follows: ``data`` is the value, ``ordering_key`` the key as
text, ``publish_ts`` the record timestamp, ``message_id`` the record's
topic/partition/offset, and ``seq`` is ``offset * 65536 + partition``, unique
and in arrival order within a partition (a topic keyed by device keeps each
device in one partition). Needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS_PER_OFFSET = 65536


def as_messages(records: DataFrame) -> DataFrame:
    """Kafka records (batch or stream) as messages: seq, message_id, ordering_key, publish_ts, delivery_ts, data."""
    return records.select(
        (F.col("offset") * PARTITIONS_PER_OFFSET + F.col("partition")).cast("bigint").alias("seq"),
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("timestamp").alias("publish_ts"),
        F.current_timestamp().alias("delivery_ts"),
        F.col("value").alias("data"))


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A message stream read from one Kafka topic."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return as_messages(records)
