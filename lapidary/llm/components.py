"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.session import scratch_path

LINK = "a long, b long"


def connected_components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of each node in ``links`` (a, b): node, component.

    Large-star and small-star steps alternate until every node points at its component's smallest one;
    each step is a minimum per node and a join, and the links are written after every round, so
    neither a hub nor a long chain gathers in one place. Nodes without links don't appear.
    """
    spark = links.sparkSession

    def stored(found: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        found.select("a", "b").where("a > b").distinct().write.parquet(path)
        found = spark.read.schema(LINK).parquet(path)
        return found, tuple(found.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Links to a node's own minimum must stay, or a node with none larger would be lost.
        larger = larger.union(lowest.where("low < a"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        edges, after = stored(smaller)
        if after == state:
            break
        state = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
