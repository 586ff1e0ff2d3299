"""Checks of the IP range table before it is used for lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest address of each family, as decimal text.
FAMILY_MAX = {4: str(2 ** 32 - 1), 6: str(2 ** 128 - 1)}

_DIGITS = r"\A[0-9]+\z"
_LOW_DIGITS = 19


def _stripped(text: Column) -> Column:
    s = F.ltrim(text, F.lit("0"))
    return F.when(s == "", F.lit("0")).otherwise(s)


def numeric_order(text: Column) -> Column:
    """Exact numeric order of a digit string of any length: (digit count, digits)."""
    s = _stripped(text)
    return F.struct(F.length(s).alias("n"), s.alias("d"))


def _halves(text: Column) -> tuple[Column, Column]:
    """A digit string as (high, low) decimals with value = high * 10^19 + low."""
    s = F.lpad(_stripped(text), 40, "0")
    return (F.substring(s, 1, 40 - _LOW_DIGITS).cast("decimal(38,0)"),
            F.substring(s, 40 - _LOW_DIGITS + 1, _LOW_DIGITS).cast("decimal(38,0)"))


def _is_successor(a: Column, b: Column) -> Column:
    """b == a + 1 for digit strings of at most 40 digits."""
    ah, al = _halves(a)
    bh, bl = _halves(b)
    carry = al == F.lit("9" * _LOW_DIGITS).cast("decimal(38,0)")
    return F.when(carry, (bh == ah + 1) & (bl == 0)).otherwise((bh == ah) & (bl == al + 1))


def range_problems(ranges: DataFrame) -> DataFrame:
    """One row per range row and problem found: bad_family, not_numeric, reversed,
    out_of_range, overlap or gap. An empty result means the table is usable."""
    fam, lo, hi = F.col("family"), F.col("ip_from"), F.col("ip_to")
    family_max = F.when(fam == 4, F.lit(FAMILY_MAX[4])).when(fam == 6, F.lit(FAMILY_MAX[6]))
    row_reason = (F.when(~fam.isin(4, 6) | fam.isNull(), F.lit("bad_family"))
                  .when(~F.coalesce(lo.rlike(_DIGITS) & hi.rlike(_DIGITS), F.lit(False)), F.lit("not_numeric"))
                  .when(numeric_order(lo) > numeric_order(hi), F.lit("reversed"))
                  .when(numeric_order(hi) > numeric_order(family_max), F.lit("out_of_range")))
    df = ranges.select("family", "ip_from", "ip_to", row_reason.alias("reason"))
    per_row = df.where(F.col("reason").isNotNull())

    valid = df.where(F.col("reason").isNull()).drop("reason")
    # The range table is a small dimension: one ordered pass per family.
    w = Window.partitionBy("family").orderBy(numeric_order(lo))
    prev_hi = F.lag("ip_to").over(w)
    nxt = F.lead("ip_from").over(w)
    ordered = valid.select("family", "ip_from", "ip_to", prev_hi.alias("prev_to"), nxt.alias("next_from"))
    first_gap = F.col("prev_to").isNull() & (_stripped(lo) != "0")
    last_gap = F.col("next_from").isNull() & (_stripped(hi) != _stripped(family_max))
    overlap = F.col("prev_to").isNotNull() & (numeric_order(lo) <= numeric_order(F.col("prev_to")))
    gap_after = (F.col("prev_to").isNotNull() & (numeric_order(lo) > numeric_order(F.col("prev_to")))
                 & ~_is_successor(F.col("prev_to"), lo))
    found = ordered.select("family", "ip_from", "ip_to", F.explode(F.array_compact(F.array(
        F.when(overlap, F.lit("overlap")), F.when(first_gap | gap_after | last_gap, F.lit("gap"))))).alias("reason"))
    return per_row.unionByName(found).distinct()


def require_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Return ``ranges`` when they pass ``range_problems``; raise otherwise (stops a loading job)."""
    bad = range_problems(ranges).limit(5).collect()
    if bad:
        raise ValueError(f"IP range table has problems, for example {[tuple(r) for r in bad]}")
    return ranges
