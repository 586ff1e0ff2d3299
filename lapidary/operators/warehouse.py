"""Relational model of the stored event history: eleven tables with their keys.

Dimension and bridge tables come from ``select`` / ``inline`` / ``distinct``;
surrogate keys are hashes of the natural key, so every table is built
independently with no global sort and no join back to a dimension. A key is
the 64-bit xxhash of the key columns plus their null flags (so that (a, null)
and (null, a) differ). ``key_violations`` detects the unlikely collision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapidary.functions import text as TX

ALLOY = "alloy"


def surrogate_key(*cols: Column) -> Column:
    """Reproducible bigint key of a natural key; null components are told apart from values."""
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def header_key(device_id: Column, ip: Column, api_version: Column) -> Column:
    return surrogate_key(device_id, ip, api_version)


def cart_key(oid: Column) -> Column:
    return surrogate_key(F.lit("cart"), oid)


def name_key(kind: str, name: Column) -> Column:
    return surrogate_key(F.lit(kind), name)


def log_header(events: DataFrame) -> DataFrame:
    """One row per distinct (device_id, ip, api_version as double), with its key ``id``."""
    df = header_columns(events).distinct()
    return df.select(header_key(F.col("device_id"), F.col("ip"), F.col("api_version")).alias("id"),
                     "device_id", "ip", "api_version")


def header_columns(events: DataFrame) -> DataFrame:
    """What a log header is made of: device_id, ip, and api_version as double, for each event."""
    return events.select("device_id", "ip", TX.api_version_double(F.col("api_version")).alias("api_version"))


def log_detail(events: DataFrame, header_id: Column | None = None, cart_id: Column | None = None,
               row_id: Column | None = None) -> DataFrame:
    """The typed fact: one row per stored event. Keys that aren't given are hashes; ``row_id`` is added as id."""
    if header_id is None:
        header_id = header_key(F.col("device_id"), F.col("ip"), TX.api_version_double(F.col("api_version")))
    carted = F.coalesce(F.size("cart_products") > 0, F.lit(False))
    return events.select(
        "oid",
        header_id.alias("headerid"),
        "collection",
        TX.id_bigint(F.col("product_id")).alias("product_id"),
        TX.price_decimal(F.col("price")).alias("price"),
        "currency",
        TX.id_bigint(F.col("recommendation_product_id")).alias("recommendation_product_id"),
        F.col("time_stamp").alias("timestamp"),
        TX.local_time(F.col("local_time")).alias("local_time"),
        TX.flag_boolean(F.col("is_paypal")).alias("is_paypal"),
        carted.alias("is_added_to_cart"),
        F.when(carted, cart_key(F.col("oid")) if cart_id is None else cart_id).alias("cart_id"),
        *([] if row_id is None else [row_id.alias("id")]))


def products(events: DataFrame) -> DataFrame:
    """Every product id mentioned: viewed, recommended or in a cart."""
    viewed = events.select(TX.id_bigint(F.col("product_id")).alias("product_id"))
    recommended = events.select(TX.id_bigint(F.col("recommendation_product_id")).alias("product_id"))
    carted = events.select(F.explode("cart_products.product_id").alias("product_id"))
    ids = viewed.unionByName(recommended).unionByName(carted)
    return ids.where(F.col("product_id").isNotNull()).distinct()


def option_elements(events: DataFrame, *extra: str) -> DataFrame:
    """One row per element of every option list, with ``option_id`` read as bigint."""
    df = events.select(*extra, F.inline("option"))
    return df.withColumn("option_id_text", F.col("option_id")).withColumn(
        "option_id", TX.id_bigint(F.col("option_id")))


def options(events: DataFrame) -> DataFrame:
    """One row per option id with its smallest label (by code points)."""
    el = option_elements(events).where(F.col("option_id").isNotNull())
    return el.groupBy("option_id").agg(F.min("option_label").alias("option_label"))


def product_options(events: DataFrame) -> DataFrame:
    el = option_elements(events.withColumn("_pid", TX.id_bigint(F.col("product_id"))), "_pid")
    return (el.where(F.col("_pid").isNotNull() & F.col("option_id").isNotNull())
            .select(F.col("_pid").alias("product_id"), "option_id").distinct())


def _diamond_elements(events: DataFrame) -> DataFrame:
    el = option_elements(events)
    return el.where(F.col("option_label").isNotNull() & (F.col("option_label") != ALLOY)
                    & F.col("value_label").isNotNull() & (F.col("value_label") != ""))


def diamonds(events: DataFrame) -> DataFrame:
    names = _diamond_elements(events).select(F.col("value_label").alias("diamond_name")).distinct()
    return names.select(name_key("diamond", F.col("diamond_name")).alias("diamond_id"), "diamond_name")


def option_diamonds(events: DataFrame) -> DataFrame:
    el = _diamond_elements(events).where(F.col("option_id").isNotNull())
    pairs = el.select("option_id", F.col("value_label").alias("diamond_name")).distinct()
    return pairs.withColumn("diamond_id", name_key("diamond", F.col("diamond_name")))


def _alloy_elements(events: DataFrame) -> DataFrame:
    el = option_elements(events).where((F.col("option_label") == ALLOY) & F.col("value_label").isNotNull())
    v = F.col("value_label")
    return el.withColumn("color", F.split_part(v, F.lit("-"), F.lit(1))).withColumn(
        "metal_text", F.split_part(v, F.lit("-"), F.lit(2)))


def colors(events: DataFrame) -> DataFrame:
    el = _alloy_elements(events).where((F.col("value_label") != "") & (F.col("color") != ""))
    c = el.select("color").distinct()
    return c.select(name_key("color", F.col("color")).alias("color_id"), "color")


def metals(events: DataFrame) -> DataFrame:
    m = _alloy_elements(events).where(F.col("metal_text") != "").select("metal_text").distinct()
    return m.select(name_key("metal", F.col("metal_text")).alias("metal_id"), "metal_text")


def option_alloys(events: DataFrame) -> DataFrame:
    el = _alloy_elements(events).where(F.col("option_id").isNotNull() & (F.col("color") != "")
                                       & (F.col("metal_text") != ""))
    rows = el.select("option_id", "color", "metal_text", F.col("value_label").alias("alloy_text")).distinct()
    return (rows.withColumn("color_id", name_key("color", F.col("color")))
            .withColumn("metal_id", name_key("metal", F.col("metal_text"))))


def alloy_bridge(events: DataFrame) -> DataFrame:
    """The option-to-alloy table under its key: of the texts that share option, colour and metal, the smallest."""
    return option_alloys(events).groupBy("option_id", "color_id", "metal_id").agg(
        F.min("color").alias("color"), F.min("metal_text").alias("metal_text"), F.min("alloy_text").alias("alloy_text"))


def cart_lines(events: DataFrame) -> DataFrame:
    """Per cart event and product: summed amount and highest readable price."""
    carts = events.where(F.size("cart_products") > 0).select("oid", F.inline("cart_products"))
    carts = carts.where(F.col("product_id").isNotNull())
    out = carts.groupBy("oid", "product_id").agg(
        F.sum("amount").alias("amount"), F.max(TX.price_decimal(F.col("price"))).alias("price"))
    return out.withColumn("cart_id", cart_key(F.col("oid")))


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


# Primary keys of the eleven tables.
PRIMARY_KEYS = {
    "log_header": ("id",),
    "log_detail": ("id",),
    "product": ("product_id",),
    "option": ("option_id",),
    "product_option": ("product_id", "option_id"),
    "diamond": ("diamond_id",),
    "option_diamond": ("option_id", "diamond_id"),
    "color": ("color_id",),
    "metal": ("metal_id",),
    "option_alloy": ("option_id", "color_id", "metal_id"),
    "cart": ("cart_id", "product_id"),
}

# The twelve declared foreign keys. One targets only part of the cart's composite key.
FOREIGN_KEYS = [
    ForeignKey("log_detail_header", "log_detail", ("headerid",), "log_header", ("id",)),
    ForeignKey("log_detail_product", "log_detail", ("product_id",), "product", ("product_id",)),
    ForeignKey("log_detail_recommended_product", "log_detail", ("recommendation_product_id",), "product", ("product_id",)),
    ForeignKey("log_detail_cart", "log_detail", ("cart_id",), "cart", ("cart_id",)),
    ForeignKey("product_option_product", "product_option", ("product_id",), "product", ("product_id",)),
    ForeignKey("product_option_option", "product_option", ("option_id",), "option", ("option_id",)),
    ForeignKey("cart_product", "cart", ("product_id",), "product", ("product_id",)),
    ForeignKey("option_diamond_option", "option_diamond", ("option_id",), "option", ("option_id",)),
    ForeignKey("option_diamond_diamond", "option_diamond", ("diamond_id",), "diamond", ("diamond_id",)),
    ForeignKey("option_alloy_option", "option_alloy", ("option_id",), "option", ("option_id",)),
    ForeignKey("option_alloy_color", "option_alloy", ("color_id",), "color", ("color_id",)),
    ForeignKey("option_alloy_metal", "option_alloy", ("metal_id",), "metal", ("metal_id",)),
]


def build_model(events: DataFrame) -> dict[str, DataFrame]:
    """All eleven tables. log_detail's key column is its storage id's row key."""
    detail = log_detail(events)
    return {
        "log_header": log_header(events),
        "log_detail": detail.withColumn("id", surrogate_key(F.lit("detail"), F.col("oid"))),
        "product": products(events),
        "option": options(events),
        "product_option": product_options(events),
        "diamond": diamonds(events),
        "option_diamond": option_diamonds(events),
        "color": colors(events),
        "metal": metals(events),
        "option_alloy": alloy_bridge(events),
        "cart": cart_lines(events),
    }


def key_violations(df: DataFrame, key: tuple[str, ...], table: str) -> DataFrame:
    """Primary-key violations: key values held by more than one row, or containing a null."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    bad = counted.where((F.col("rows") > 1) | has_null)
    return bad.select(F.lit(table).alias("table"),
                      F.to_json(F.struct(*[F.col(k) for k in key])).alias("key"), "rows")


def orphans(tables: dict[str, DataFrame], fk: ForeignKey) -> DataFrame:
    """Child key values (non-null) with no parent row."""
    child = tables[fk.child].select(*[F.col(c).alias(p) for c, p in zip(fk.child_cols, fk.parent_cols)])
    for p in fk.parent_cols:
        child = child.where(F.col(p).isNotNull())
    parent = tables[fk.parent].select(*fk.parent_cols).distinct()
    missing = child.join(parent, list(fk.parent_cols), "left_anti")
    out = missing.groupBy(*fk.parent_cols).agg(F.count(F.lit(1)).alias("rows"))
    return out.select(F.lit(fk.name).alias("constraint"), F.lit(fk.child).alias("child_table"),
                      F.lit(fk.parent).alias("parent_table"),
                      F.to_json(F.struct(*[F.col(p) for p in fk.parent_cols])).alias("key"), "rows")


def all_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for fk in FOREIGN_KEYS:
        o = orphans(tables, fk)
        out = o if out is None else out.unionByName(o)
    return out


def all_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, key in PRIMARY_KEYS.items():
        v = key_violations(tables[name], key, name)
        out = v if out is None else out.unionByName(v)
    return out
