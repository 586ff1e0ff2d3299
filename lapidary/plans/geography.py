"""Report on the IP range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapidary.operators.ranges import range_problems
from lapidary.sources import tables


def ip_range_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed, reversed, out-of-family, overlapping or gapped rows of the IP range table."""
    return range_problems(tables.read_ip_ranges(spark, tables_dir))
