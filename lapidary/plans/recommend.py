"""Product recommendations from implicit view feedback.

Each device's newest view is held out; the rest is training data. A device
gets the most viewed training products it has not viewed itself.

Each device draws only as many popular candidates as it needs: ten plus the
number of products it has already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions import text as TX
from lapidary.operators import profiles as P
from lapidary.operators.history import rank_in_order
from lapidary.sources import tables

TOP_N = 10
VIEW = "view_product_detail"
# Largest popularity table that is broadcast to the candidate join.
BROADCAST_PRODUCTS = 5_000_000


def views(events: DataFrame) -> DataFrame:
    df = events.where((F.col("collection") == VIEW) & F.col("device_id").isNotNull())
    df = df.withColumn("product_id", TX.id_bigint(F.col("product_id"))).where(F.col("product_id").isNotNull())
    return df.select("oid", "device_id", "product_id", "time_stamp")


def split_held_out(v: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(held_out, training): each qualifying device's newest view, and every other view.

    Devices qualify with at least two distinct viewed products. Newest means the
    largest time_stamp (a null is older than any time), ties to the largest oid.
    """
    order = F.struct(F.coalesce(F.col("time_stamp").isNotNull(), F.lit(False)).alias("has_ts"),
                     F.col("time_stamp"), F.col("oid"))
    per_device = v.groupBy("device_id").agg(F.countDistinct("product_id").alias("_products"),
                                            F.max_by(F.struct("oid", "product_id"), order).alias("_h"))
    held = per_device.where(F.col("_products") >= 2).select("device_id", "_h.oid", "_h.product_id")
    training = v.join(held.select("oid"), "oid", "left_anti")
    return held, training


def popularity(training: DataFrame) -> DataFrame:
    """Training products ranked by views (descending), ties by smaller id: product_id, pop_rank."""
    counts = training.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = rank_in_order(counts.withColumn("_fewer", -F.col("views")), ["_fewer", "product_id"], "pop_rank")
    return ranked.select("product_id", "pop_rank")


def recommend(held: DataFrame, training: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` unseen products per held-out device: device_id, rank, product_id."""
    seen = training.select("device_id", "product_id").distinct()
    seen_count = seen.groupBy("device_id").agg(F.count(F.lit(1)).alias("_seen"))
    devices = held.select("device_id").join(seen_count, "device_id", "left").fillna(0, ["_seen"])
    pop = popularity(training)
    n_products = pop.count()
    pop_side = F.broadcast(pop) if n_products <= BROADCAST_PRODUCTS else pop
    # Enough popular candidates for each device: n plus everything it has seen.
    wanted = devices.select("device_id", F.explode(F.sequence(F.lit(1), F.col("_seen") + n)).alias("pop_rank"))
    unseen = wanted.join(pop_side, "pop_rank").join(seen, ["device_id", "product_id"], "left_anti")
    ranked = P.latest_per_key(unseen, n=n, order=[F.col("pop_rank").asc()], pos="rank")
    return ranked.select("device_id", F.col("rank").cast("int").alias("rank"), "product_id")


def hit_rate(recs: DataFrame, held: DataFrame) -> float:
    """Share of held-out devices whose held-out product is among their recommendations."""
    hits = recs.join(held.select("device_id", "product_id"), ["device_id", "product_id"], "left_semi")
    total = held.count()
    return hits.select("device_id").distinct().count() / total if total else 0.0


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen products for every device with at least two distinct viewed products."""
    held, training = split_held_out(views(tables.read_event_log(spark, tables_dir)))
    return recommend(held, training)
