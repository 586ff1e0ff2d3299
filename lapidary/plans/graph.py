"""Cross-device identity: devices linked by a shared login or e-mail address, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary import session
from lapidary.sources import tables


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct (device_id, identity) pairs: a non-empty user id or a normalised e-mail address."""
    df = events.where(F.col("device_id").isNotNull())
    user = F.when(F.col("user_id_db").isNotNull() & (F.col("user_id_db") != ""),
                  F.concat(F.lit("u:"), F.col("user_id_db")))
    email_norm = F.lower(F.regexp_replace(F.col("email_address"), r"(?U)^\s+|\s+$", ""))
    email = F.when(email_norm != "", F.concat(F.lit("e:"), email_norm))
    ids = df.select("device_id", F.explode(F.array_compact(F.array(user, email))).alias("identity"))
    return ids.distinct()


def connected_devices(edges: DataFrame) -> DataFrame:
    """Label every device with the smallest device id of its connected component.

    Min-label propagation on the bipartite device-identity graph: each round an
    identity takes the smallest label of its devices and a device the smallest
    label of its identities. Both steps are aggregations with partial
    aggregation, so an identity shared by very many devices is no hot spot, and
    no device pairs are ever materialised. Rounds repeat until no label changes;
    each round's labels are checkpointed to keep the plan short.
    """
    session.checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("device_id").distinct().withColumn("label", F.col("device_id")).checkpoint()
    while True:
        ident = (edges.join(labels, "device_id").groupBy("identity").agg(F.min("label").alias("ilabel")))
        proposed = (edges.join(ident, "identity").groupBy("device_id").agg(F.min("ilabel").alias("proposed")))
        new = (labels.join(proposed, "device_id", "left")
               .select("device_id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                       (F.col("proposed") < F.col("label")).alias("changed")))
        new = new.checkpoint()
        if new.where(F.col("changed")).limit(1).count() == 0:
            return new.drop("changed")
        labels = new.drop("changed")


def device_user_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices in groups of two or more linked through shared user ids or e-mail addresses."""
    labels = connected_devices(identity_edges(tables.read_event_log(spark, tables_dir)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes.where(F.col("size") >= 2), "label")
    return out.select("device_id", F.col("label").alias("group_id"), "size")
