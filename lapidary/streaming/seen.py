"""Exact removal of redeliveries, however late, by a ledger of the ids that have passed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.sources.tables import read_written

LEDGER = "key string, at long, part string, batch long"
NO_PART = "none"  # of ids whose copies have no value to part them by
HOUR = 3600
SPANS = 64


def covering_spans(found: list[tuple[int, int]], most: int = SPANS) -> list[tuple[int, int]]:
    """At most ``most`` ranges that cover all ``found`` ones, split where the gaps are widest."""
    if not found:
        return []
    found = sorted(found)
    gaps = sorted(range(1, len(found)), key=lambda i: found[i - 1][1] - found[i][0])[:most - 1]
    begins = [0, *sorted(gaps)]
    return [(found[begin][0], found[end - 1][1]) for begin, end in zip(begins, [*begins[1:], len(found)], strict=True)]


class SeenKeys:
    """Ids that earlier micro-batches passed on, stored by part and batch under ``path``.

    ``part`` is a value that every copy of an id repeats, such as its publish day, so a batch reads
    only the parts that its own rows fall in and no id is ever forgotten. ``at``, if given, is a time in
    seconds that every copy repeats too. The ids lie in its order, so of these parts a batch reads only the
    stretches around its own times: little, though the day's ledger grows. A batch that runs again
    after a failure ignores what its first attempt stored.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: str, part: Column, at: Column | None = None):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self.part = F.coalesce(part.cast("string"), F.lit(NO_PART))
        self.at = (F.lit(None) if at is None else at).cast("long")

    def nearby(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """The stored ids of other batches that have the parts of ``ids`` (part, at) and about their times, or none."""
        hours = (ids.groupBy("part", F.expr(f"at div {HOUR}")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
                 .collect())  # one row an hour or hash part: few
        stored = read_written(self.spark, self.path, LEDGER).where(F.col("batch") != batch_id)
        if not hours:
            return stored.limit(0)
        spans = covering_spans([(row.first, row.last) for row in hours if row.first is not None])
        near = reduce(or_, (F.col("at").between(*span) for span in spans), F.col("at").isNull())
        return stored.where(F.col("part").isin(sorted({row.part for row in hours})) & near)

    def _repeats(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema("order long").parquet(f"{self.path}/_dropped/batch={batch_id}")

    def began(self, batch_id: int) -> bool:
        """Whether ``first_deliveries`` was called for this batch before, as when it runs again after a failure."""
        try:
            self._repeats(batch_id)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ids not seen before, as the copy with the smallest ``order``, and note these ids.

        ``order`` tells all rows of a batch apart. What to drop is found from ids alone and written, so
        Spark knows how little it is and needn't shuffle the rows themselves to drop it.
        """
        nth = F.row_number().over(Window.partitionBy("key").orderBy("order"))
        ids = batch.select(F.col(self.key).alias("key"), F.col(self.order).alias("order"),
                           self.part.alias("part"), self.at.alias("at")).withColumn("nth", nth).persist()
        known = ids.where("nth = 1").join(self.nearby(ids, batch_id).select("key"), "key", "left_semi")
        (ids.where("nth > 1").select("order").union(known.select("order"))
         .write.mode("overwrite").parquet(f"{self.path}/_dropped/batch={batch_id}"))
        repeats = self._repeats(batch_id)
        new = ids.join(repeats, "order", "left_anti")
        (new.select("key", "at", "part", F.lit(batch_id).alias("batch")).hint("rebalance", F.col("part"))
         .sortWithinPartitions("part", "batch", "at")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch").parquet(self.path))
        ids.unpersist()
        return batch.join(repeats, batch[self.order] == repeats["order"], "left_anti")
