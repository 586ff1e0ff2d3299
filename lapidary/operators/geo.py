"""IP range lookups: a left range join of events against the geography table.

Range joins have no native operator in Spark: ``BETWEEN`` alone plans a
nested-loop join. Each range is therefore listed under every 16-bit bucket
it covers, and events join on (family, bucket) equality plus the range test,
which Spark runs as a hash join. Ranges of one family don't overlap, so the
bucketed table has at most (ranges + 2 x 65,536) rows however wide the
ranges are: its size is bounded by the dimension's row count, which is
checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapidary.functions import ip as IP
from lapidary.operators.ingest import materialize
from lapidary.operators.ranges import require_valid_ranges

# Largest bucketed range table that is broadcast; above it the join shuffles on
# (family, bucket) and adaptive execution splits skewed buckets.
BROADCAST_ROW_LIMIT = 2_000_000

GEO_COLUMNS = ["country_code", "country_name", "region", "city", "latitude", "longitude",
               "time_zone", "isp", "asn"]


def range_keys(ranges: DataFrame) -> DataFrame:
    """Ranges with hex ``lo``/``hi`` keys of their family's width."""
    keyed = IP.with_decimal_key(IP.with_decimal_key(ranges, "ip_from", "family", "lo"), "ip_to", "family", "hi")
    # Pinned so that later expressions read the keys instead of repeating the arithmetic.
    return materialize(keyed, ["lo", "hi"])


def bucketed_ranges(ranges: DataFrame, columns: list[str]) -> DataFrame:
    """One row per range and 16-bit bucket it overlaps, carrying ``columns``."""
    keyed = range_keys(ranges.select("family", "ip_from", "ip_to", *columns))
    first = F.conv(IP.bucket_of(F.col("lo")), 16, 10).cast("int")
    last = F.conv(IP.bucket_of(F.col("hi")), 16, 10).cast("int")
    exploded = keyed.select("family", "lo", "hi", F.explode(F.sequence(first, last)).alias("_b"), *columns)
    bucket = F.lpad(F.lower(F.hex(F.col("_b"))), IP.BUCKET_DIGITS, "0")
    return exploded.select("family", "lo", "hi", bucket.alias("bucket"), *columns)


class RangeIndex:
    """Bucketed ranges prepared once for repeated lookups (for instance per micro-batch).

    The range table is read and checked here: an unreadable table, or one with malformed,
    overlapping or missing ranges, fails before a job starts.
    """

    def __init__(self, ranges: DataFrame, columns: list[str], cache: bool = False):
        self.columns = sorted(set(columns) | {"country_code"})
        bucketed = bucketed_ranges(require_valid_ranges(ranges), self.columns)
        # Ranges of one family don't overlap, so the bucketed table holds at most
        # (ranges + 2 x buckets) rows: a bound known from the dimension's row count.
        bound = ranges.count() + 2 * (16 ** IP.BUCKET_DIGITS)
        self.broadcast = bound <= BROADCAST_ROW_LIMIT
        if cache:
            bucketed = bucketed.cache()
            bucketed.count()
        self.table = F.broadcast(bucketed) if self.broadcast else bucketed

    def lookup(self, df: DataFrame, ip: Column, columns: list[str]) -> DataFrame:
        """Left range join: add ``columns`` of the assigned range holding each row's address.

        Rows whose address is missing, invalid, unmatched or in unassigned space
        (country_code '-') get nulls. Every input row comes out exactly once,
        because ranges of one family don't overlap.
        """
        right = self.table.select(
            F.col("family").alias("_r_family"), F.col("bucket").alias("_r_bucket"),
            F.col("lo").alias("_r_lo"), F.col("hi").alias("_r_hi"),
            *[F.col(c).alias("_r_" + c) for c in self.columns])
        left = (df.withColumn("_ip_key", IP.address_key(ip))
                  .withColumn("_ip_family", F.when(F.length("_ip_key") == 32, F.lit(6))
                              .when(F.length("_ip_key") == 8, F.lit(4)))
                  .withColumn("_ip_bucket", IP.bucket_of(F.col("_ip_key"))))
        # Pinned: join conditions let Catalyst infer not-null filters on these keys,
        # which would otherwise re-run the address parsing below the projection.
        left = materialize(left, ["_ip_key", "_ip_family", "_ip_bucket"])
        cond = ((F.col("_ip_family") == F.col("_r_family")) & (F.col("_ip_bucket") == F.col("_r_bucket"))
                & (F.col("_ip_key") >= F.col("_r_lo")) & (F.col("_ip_key") <= F.col("_r_hi")))
        joined = left.join(right, cond, "left")
        assigned = F.col("_r_country_code") != "-"
        return joined.select(*df.columns, *[F.when(assigned, F.col("_r_" + c)).alias(c) for c in columns])


def enrich(df: DataFrame, ranges: DataFrame, ip: Column, columns: list[str]) -> DataFrame:
    """Left range join of ``df`` against the range table (see RangeIndex.lookup)."""
    return RangeIndex(ranges, columns).lookup(df, ip, columns)


def enrich_country(df: DataFrame, ranges: DataFrame | RangeIndex, ip: Column, name: str = "country") -> DataFrame:
    """Add the country name of each row's address as ``name``."""
    index = ranges if isinstance(ranges, RangeIndex) else RangeIndex(ranges, ["country_name"])
    return index.lookup(df, ip, ["country_name"]).withColumnRenamed("country_name", name)
