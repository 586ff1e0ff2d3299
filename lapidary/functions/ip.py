"""IP address keys for range lookups, as column expressions.

Addresses become a ``family`` (4 or 6) and a fixed-width lower-case hex
``key``: 8 digits for IPv4, 32 for IPv6. Keys of one family then compare
correctly as strings, which avoids 128-bit arithmetic (IPv6 overflows
decimal(38,0)). ``bucket`` is the top 16 bits (4 hex digits); range joins use
it as an equality key so that Spark plans a hash join, not a nested loop.

Accepted text, anything else gives a null key:

* IPv4: a dotted quad of decimal parts 0-255 without leading zeros.
* IPv6: eight groups of 1-4 hex digits (either case), optionally with one
  ``::`` standing for one or more zero groups, optionally ending in an
  embedded IPv4 dotted quad. No zone index, no surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits per key, by family.
KEY_WIDTH = {4: 8, 6: 32}
BUCKET_DIGITS = 4

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = r"\A" + _OCTET + r"(\." + _OCTET + r"){3}\z"
_HEXTET = r"\A[0-9a-f]{1,4}\z"


def _ipv4_number(text: Column) -> Column:
    parts = F.split(text, r"\.")
    return (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
            + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))


def _hex(n: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(n)), width, "0")


def ipv4_key(text: Column) -> Column:
    """8 hex digits of a valid IPv4 dotted quad, else null."""
    return F.when(text.rlike(IPV4_PATTERN), _hex(_ipv4_number(text), 8))


def ipv6_key(text: Column) -> Column:
    """32 hex digits of valid IPv6 text, else null."""
    s = F.lower(text)
    tail = F.substring_index(s, ":", -1)
    has_v4_tail = F.instr(tail, ".") > 0
    v4_hex = _hex(_ipv4_number(tail), 8)
    head = F.substring(s, F.lit(1), F.length(s) - F.length(tail))
    # An embedded IPv4 tail becomes the last two groups.
    v4_groups = F.concat(head, F.substring(v4_hex, 1, 4), F.lit(":"), F.substring(v4_hex, 5, 4))
    hex_only = F.when(has_v4_tail, F.when(tail.rlike(IPV4_PATTERN), v4_groups)).otherwise(s)
    halves = F.split(hex_only, "::", -1)
    n_halves = F.size(halves)

    def groups(part: Column) -> Column:
        return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":", -1))

    left = groups(halves[0])
    right = F.when(n_halves == 2, groups(halves[1])).otherwise(F.array().cast("array<string>"))
    n_groups = F.size(left) + F.size(right)
    all_groups = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(8 - n_groups, F.lit(0))), right)
    well_formed = F.forall(all_groups, lambda g: g.rlike(_HEXTET))
    ok = (F.instr(s, ":") > 0) & s.rlike(r"\A[0-9a-f:.]+\z") & hex_only.isNotNull() & (
        ((n_halves == 1) & (F.size(left) == 8)) | ((n_halves == 2) & (n_groups <= 7)))
    key = F.concat_ws("", F.transform(all_groups, lambda g: F.lpad(g, 4, "0")))
    return F.when(ok & well_formed, key)


def address_family(text: Column) -> Column:
    """4 or 6 by the text's shape (a colon means IPv6), or null when the text is not valid."""
    return (F.when(F.instr(text, ":") > 0, F.when(ipv6_key(text).isNotNull(), F.lit(6)))
            .otherwise(F.when(ipv4_key(text).isNotNull(), F.lit(4))))


def address_key(text: Column) -> Column:
    """Fixed-width hex key of a valid address of either family, else null."""
    return F.when(F.instr(text, ":") > 0, ipv6_key(text)).otherwise(ipv4_key(text))


def bucket_of(key: Column) -> Column:
    return F.substring(key, 1, BUCKET_DIGITS)


_LIMB = 4294967296  # 2^32
_TAIL_DIGITS = 20


def with_decimal_key(df: DataFrame, text: str, family: str, out: str) -> DataFrame:
    """Add ``out``: the range bound ``text`` (decimal, up to 39 digits) as the family's hex key.

    IPv6 bounds exceed every Spark numeric type, so the number is held as a
    19-digit head and a 20-digit tail (value = head * 10^20 + tail) and
    long-divided by 2^32 three times. Every intermediate stays below 10^30,
    within decimal(38,0), and remainders are exact, so the four 32-bit limbs
    are exact. Each step is its own column, so the expression stays linear in
    size. Null for text that is not ASCII digits or exceeds the family's range.
    """
    t, f = F.col(text), F.col(family)
    digits = F.ltrim(t, F.lit("0"))
    ok = t.rlike(r"\A[0-9]+\z") & (F.length(digits) <= 39)
    padded = F.lpad(F.when(ok, digits), 39, "0")
    d = F.lit(_LIMB).cast("decimal(38,0)")
    scale = F.lit("1" + "0" * _TAIL_DIGITS).cast("decimal(38,0)")
    df = (df.withColumn("_ok", ok)
            .withColumn("_head", F.substring(padded, 1, 39 - _TAIL_DIGITS).cast("decimal(38,0)"))
            .withColumn("_tail", F.substring(padded, 39 - _TAIL_DIGITS + 1, _TAIL_DIGITS).cast("decimal(38,0)")))
    for i in range(3):
        df = df.withColumn("_cur", (F.col("_head") % d) * scale + F.col("_tail"))
        df = df.withColumn(f"_limb{i}", (F.col("_cur") % d).cast("bigint"))
        # Exact multiples of 2^32 divide without rounding.
        df = (df.withColumn("_head", ((F.col("_head") - F.col("_head") % d) / d).cast("decimal(38,0)"))
                .withColumn("_tail", ((F.col("_cur") - F.col("_cur") % d) / d).cast("decimal(38,0)")))
    df = df.withColumn("_top", F.col("_head") * scale + F.col("_tail"))
    parts = [F.col("_top").cast("bigint")] + [F.col(f"_limb{i}") for i in (2, 1, 0)]
    hex32 = F.concat(*[F.lpad(F.lower(F.hex(x)), 8, "0") for x in parts])
    key = (F.when(f == 6, hex32)
           .when(f == 4, F.when(F.substring(hex32, 1, 24) == F.lit("0" * 24), F.substring(hex32, 25, 8))))
    df = df.withColumn(out, F.when(F.col("_ok") & (F.col("_top") < F.lit(_LIMB)), key))
    return df.drop("_ok", "_head", "_tail", "_cur", "_top", "_limb0", "_limb1", "_limb2")
