"""Jobs over topic deliveries: parsing, routing, defaults, schema checks, geography and monitoring.

All jobs read the ``messages`` table of a tables folder. Unless a job says
otherwise, a redelivered message (same message_id) counts once, as its
delivery with the smallest seq, while a republished copy (new message_id)
is a separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary import session
from lapidary.functions import json as J
from lapidary.functions import text as TX
from lapidary.operators import geo, ingest, profiles
from lapidary.operators.history import rank_in_order
from lapidary.sources import tables
from lapidary.streaming.ingest import newest_activities
from lapidary.streaming.profile_store import ProfileStore


def _distinct_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message, parsed and routed (see ingest.parse_messages).

    Only the columns the jobs use pass through the dedupe shuffle.
    """
    m = tables.read_messages(spark, tables_dir).select("seq", "message_id", "publish_ts", "data")
    return ingest.parse_messages(ingest.first_delivery(m))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_parsed(spark, tables_dir).where(F.col("event").isNotNull())


def _with_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_parsed(spark, tables_dir).where(F.col("route") == ingest.PROFILE)


def _window_start(ts: str, seconds: int):
    return F.window(F.col(ts), f"{seconds} seconds")["start"]


# ---------------------------------------------------------------- routing and defaults

def message_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of every distinct message, as the streaming ingest assigns it."""
    df = _distinct_parsed(spark, tables_dir)
    return df.select("message_id", "seq", "route", F.col("event").isNotNull().alias("archived"),
                     "device_id", _window_start("publish_ts", 60).alias("window_start"))


def fill_event_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events with absent default keys added, and the list of keys added."""
    df = ingest.add_defaults(_parsed(spark, tables_dir))
    return df.select("message_id", "payload", "added")


def event_key_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events whose keys, after defaults, differ from the strict nineteen-field shape."""
    df = ingest.conformance(_parsed(spark, tables_dir))
    return (df.where((F.size("missing") > 0) | (F.size("unknown") > 0))
            .select("message_id", "missing", "unknown"))


def parse_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events read into typed columns of the declared event schema."""
    df = _parsed(spark, tables_dir)
    ev = F.col("event")
    option = J.field(ev, "option")
    kind = J.json_kind(option)
    as_array = F.try_variant_get(option, "$", "array<variant>")

    def category_text(e):
        return J.scalar_text_of(F.variant_get(e, "$.category_id", "variant"))

    single = J.scalar_text_of(F.coalesce(F.variant_get(option, "$['category id']", "variant"),
                                         F.variant_get(option, "$.category_id", "variant")))
    category_ids = (F.when(kind == "array", F.transform(as_array, category_text))
                    .when(kind == "object", F.array(single)))
    option_count = F.when(kind == "array", F.size(as_array)).when(kind == "object", F.lit(1))
    cart = F.try_variant_get(J.field(ev, "cart_products"), "$", "array<variant>")
    amounts = F.transform(cart, lambda e: F.when(F.schema_of_variant(F.variant_get(e, "$.amount", "variant")) == "BIGINT",
                                                 F.variant_get(e, "$.amount", "bigint")))
    integer_amounts = F.filter(amounts, lambda a: a.isNotNull())
    cart_units = F.when(F.size(integer_amounts) > 0,
                        F.aggregate(integer_amounts, F.lit(0).cast("bigint"), lambda acc, a: acc + a))
    return df.select(
        "message_id",
        J.time_stamp_field(ev).alias("time_stamp"),
        J.scalar_text_field(ev, "device_id").alias("device_id"),
        J.scalar_text_field(ev, "collection").alias("collection"),
        J.scalar_text_field(ev, "utm_source").alias("utm_source"),
        J.boolean_field(ev, "recommendation").alias("recommendation"),
        option_count.cast("int").alias("option_count"),
        category_ids.alias("category_ids"),
        cart_units.alias("cart_units"))


def infer_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-level key of the parsed events: how many carry it and which JSON kinds it holds."""
    df = _parsed(spark, tables_dir)
    entries = df.select(F.explode(F.try_variant_get(F.col("event"), "$", "map<string,variant>"))
                        .alias("key", "value"))
    kinds = entries.select("key", J.json_kind(F.col("value")).alias("kind"))
    # Pre-aggregate per (key, kind) so the per-key step sees at most six rows per key.
    per_kind = kinds.groupBy("key", "kind").count()
    return per_kind.groupBy("key").agg(F.sum("count").alias("messages"),
                                       F.array_sort(F.collect_set("kind")).alias("kinds"))


# ---------------------------------------------------------------- geography

def enrich_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code and name of each parsed event's IP address."""
    df = _parsed(spark, tables_dir).select("message_id", J.string_field(F.col("event"), "ip").alias("ip"))
    out = geo.enrich(df, tables.read_ip_ranges(spark, tables_dir), F.col("ip"), ["country_code", "country_name"])
    return out.select("message_id", "ip", "country_code", F.col("country_name").alias("country"))


def enrich_geo_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region, city, coordinates, time zone, ISP and network number of each parsed event's address."""
    cols = ["region", "city", "latitude", "longitude", "time_zone", "isp", "asn"]
    df = _parsed(spark, tables_dir).select("message_id", J.string_field(F.col("event"), "ip").alias("ip"))
    out = geo.enrich(df, tables.read_ip_ranges(spark, tables_dir), F.col("ip"), cols)
    return out.select("message_id", *cols)


def country_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events and distinct devices per publish hour and visitor country."""
    df = _parsed(spark, tables_dir).select(
        F.date_trunc("hour", "publish_ts").alias("hour"), "device_id",
        J.string_field(F.col("event"), "ip").alias("ip"))
    df = geo.enrich_country(df, tables.read_ip_ranges(spark, tables_dir), F.col("ip"))
    return df.groupBy("hour", "country").agg(F.count(F.lit(1)).alias("events"),
                                              F.countDistinct("device_id").alias("devices"))


def multi_country_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose events come from addresses in two or more countries."""
    df = _with_device(spark, tables_dir).select("device_id", J.string_field(F.col("event"), "ip").alias("ip"))
    df = geo.enrich_country(df, tables.read_ip_ranges(spark, tables_dir), F.col("ip")).where("country is not null")
    # Distinct (device, country) first: a busy device shuffles one row per country.
    pairs = df.select("device_id", "country").distinct()
    out = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("countries"),
                                         F.array_sort(F.collect_list("country")).alias("country_list"))
    return out.where(F.col("countries") >= 2)


# ---------------------------------------------------------------- devices and profiles

def classify_new_vs_known_devices(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Send the new events' devices to the profile store, and return how each was written.

    Devices with a stored profile are logged as updates under ``log_dir`` (a fresh folder by
    default), the others as inserts.
    """
    parsed = _distinct_parsed(spark, tables_dir)
    store = ProfileStore(spark, tables.read_profiles(spark, tables_dir),
                         log_dir or session.scratch_path(spark, "routed-profiles"))
    written = store.apply(newest_activities(parsed, tables.read_ip_ranges(spark, tables_dir)), 0)
    counts = (parsed.where(F.col("route") == ingest.PROFILE)
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("events")))
    return written.join(counts, "device_id").select("device_id", (F.col("op") == "update").alias("known"), "events")


def merge_stored_profiles(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Replace the activities of stored devices that sent new events, and return the new lists.

    The replacements are logged under ``log_dir``, a fresh folder by default.
    """
    stored = tables.read_profiles(spark, tables_dir)
    known = _distinct_parsed(spark, tables_dir).join(stored.select("device_id"), "device_id", "left_semi")
    store = ProfileStore(spark, stored, log_dir or session.scratch_path(spark, "merged-profiles"))
    written = store.apply(newest_activities(known, tables.read_ip_ranges(spark, tables_dir)), 0)
    return profiles.unnest(written).select("device_id", "pos", "seq", "time_stamp", "country")


def device_profile_changes(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Feed the profile store one batch per delivery date, and return what each batch changed.

    Per date and device: whether its profile was inserted or updated, and the ``seq`` values that it
    held before and after. The store's log under ``log_dir`` (a fresh folder by default) keeps each
    batch once: a run over the same folder replaces the batches that it repeats.
    """
    m = tables.read_messages(spark, tables_dir).select("seq", "message_id", "delivery_ts", "data")
    parsed = ingest.parse_messages(ingest.first_delivery(m)).withColumn("batch", F.unix_date(F.to_date("delivery_ts")))
    arrived = session.scratch_path(spark, "daily-activities")
    daily = newest_activities(parsed, tables.read_ip_ranges(spark, tables_dir), "batch")
    daily.write.partitionBy("batch").parquet(arrived)
    daily = spark.read.schema(daily.schema).parquet(arrived)
    store = ProfileStore(spark, tables.read_profiles(spark, tables_dir),
                         log_dir or session.scratch_path(spark, "profile-changes"))
    for (day,) in daily.select("batch").distinct().orderBy("batch").collect():
        store.apply(daily.where(F.col("batch") == day).drop("batch"), day)
    return store.changes(["seq"]).select(
        F.date_from_unix_date(F.col("batch").cast("int")).alias("batch_date"), "device_id", F.col("op").alias("change"),
        F.col("before.seq").alias("before"), F.col("activities.seq").alias("after"))


def co_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five products most often in the same device profile."""
    df = _with_device(spark, tables_dir).select(
        "device_id", "seq", J.time_stamp_field(F.col("event")).alias("time_stamp"),
        TX.id_bigint(J.string_field(F.col("event"), "product_id")).alias("product_id"))
    latest = profiles.latest_per_key(df)
    # At most five products per device, so the self-join emits at most twenty pairs per device.
    items = latest.where(F.col("product_id").isNotNull()).select("device_id", "product_id").distinct()
    pairs = (items.alias("a").join(items.alias("b"), "device_id")
             .where(F.col("a.product_id") != F.col("b.product_id"))
             .select(F.col("a.product_id").alias("product_id"), F.col("b.product_id").alias("other_product_id")))
    counted = pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("devices"))
    ranked = profiles.latest_per_key(counted, key="product_id",
                                     order=[F.col("devices").desc(), F.col("other_product_id").asc()],
                                     pos="rank")
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "other_product_id", "devices")


def device_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose median gap between event time_stamp and publish time exceeds one hour."""
    df = _with_device(spark, tables_dir).select(
        "device_id", (J.time_stamp_field(F.col("event")) - F.unix_seconds("publish_ts")).alias("skew"))
    df = df.where(F.col("skew").isNotNull())
    # percentile_disc keeps a value -> count map per group: the lower median, exactly,
    # in memory bounded by the number of distinct skews rather than by the group's size.
    out = df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY skew)").cast("bigint").alias("median_skew"))
    return out.where(F.abs("median_skew") > 3600)


# ---------------------------------------------------------------- delivery monitoring

def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per publish hour, those over a minute late, and the worst delay."""
    m = tables.read_messages(spark, tables_dir)
    delay = (F.unix_micros("delivery_ts") - F.unix_micros("publish_ts")) / F.lit(1_000_000.0)
    df = m.select(F.date_trunc("hour", "publish_ts").alias("hour"), delay.alias("delay"))
    return df.groupBy("hour").agg(F.count(F.lit(1)).alias("deliveries"),
                                  F.count_if(F.col("delay") > 60).alias("late"),
                                  F.max("delay").alias("max_delay_s"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the broker delivered more than once, with first and last delivery."""
    m = tables.read_messages(spark, tables_dir)
    out = m.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("delivery_ts").alias("first_delivery_ts"), F.max("delivery_ts").alias("last_delivery_ts"))
    return out.where(F.col("deliveries") > 1)


def republished_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once under different message ids."""
    m = ingest.first_delivery(tables.read_messages(spark, tables_dir).select(
        "message_id", "seq", "publish_ts", "data"))
    # Grouping on the SHA-256 of the bytes keeps shuffle keys small and fixed in size.
    df = m.where(F.col("data").isNotNull()).select(
        F.sha2(F.col("data"), 256).alias("data_sha256"), "message_id", "seq", "publish_ts")
    out = df.groupBy("data_sha256").agg(
        F.count(F.lit(1)).alias("messages"), F.min_by("message_id", "seq").alias("first_message_id"),
        F.min("publish_ts").alias("first_publish_ts"))
    return out.where(F.col("messages") >= 2)


def parse_failure_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour: messages, unparsed, invalid UTF-8, without device id, and the failure rate."""
    df = _distinct_parsed(spark, tables_dir).select(F.date_trunc("hour", "publish_ts").alias("hour"), "route")
    out = df.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("route") == ingest.UNPARSED).alias("unparsed"),
        F.count_if(F.col("route") == ingest.INVALID_UTF8).alias("invalid_utf8"),
        F.count_if(F.col("route") == ingest.NO_DEVICE_ID).alias("no_device_id"))
    failed = F.col("unparsed") + F.col("invalid_utf8") + F.col("no_device_id")
    return out.withColumn("failure_rate", (failed / F.col("messages")).cast("double"))


def ingest_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour, how long parsed events waited for the batch that archived them, in seconds.

    A batch runs at the end of every minute and archives what was delivered in it. Quantiles are exact:
    events are ranked by hour and lag over range partitions, so no hour has to fit into one task.
    """
    minute = 60_000_000
    m = tables.read_messages(spark, tables_dir).select("seq", "message_id", "publish_ts", "delivery_ts", "data")
    parsed = ingest.parse_messages(ingest.first_delivery(m)).where(F.col("event").isNotNull())
    delivered = F.unix_micros("delivery_ts")
    archived = delivered - F.pmod(delivered, F.lit(minute)) + minute
    lags = parsed.select(F.date_trunc("hour", "publish_ts").alias("hour"),
                         (archived - F.unix_micros("publish_ts")).alias("lag"), "seq")
    ranked = rank_in_order(lags, ["hour", "lag", "seq"])
    hours = ranked.groupBy("hour").agg(F.count(F.lit(1)).alias("events"), F.min("rank").alias("first"))
    nth, n = F.col("rank") - F.col("first") + 1, F.col("events")

    def lag_at(position, name):
        return (F.max(F.when(nth == position, F.col("lag"))) / 1e6).alias(name)

    return ranked.join(hours, "hour").groupBy("hour", "events").agg(
        lag_at(n - F.floor(n / 2), "median_lag_s"), lag_at(n - F.floor(n / 20), "p95_lag_s"),
        lag_at(n, "max_lag_s"))


def window_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events per 60-second publish-time window, as window-start text and count."""
    df = _parsed(spark, tables_dir)
    out = df.groupBy(_window_start("publish_ts", 60).alias("start")).agg(F.count(F.lit(1)).alias("data"))
    return out.select(F.date_format("start", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"), "data")


def bot_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of parsed events sent by self-declared bots."""
    df = _parsed(spark, tables_dir).select(
        F.to_date("publish_ts").alias("day"),
        F.coalesce(F.lower(J.string_field(F.col("event"), "user_agent")).contains("bot"), F.lit(False)).alias("bot"))
    out = df.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.count_if("bot").alias("bot_events"))
    return out.withColumn("bot_share", (F.col("bot_events") / F.col("events")).cast("double"))


# ---------------------------------------------------------------- approximate dashboards

def approx_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per publish day (about 1% relative error)."""
    df = _with_device(spark, tables_dir).select(F.to_date("publish_ts").alias("day"), "device_id")
    return df.groupBy("day").agg(F.approx_count_distinct("device_id", 0.01).cast("double")
                                 .alias("devices_estimate"))


def approx_top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most viewed products, from a bounded-memory frequent-items sketch."""
    df = _parsed(spark, tables_dir)
    views = df.select(
        F.when(J.string_field(F.col("event"), "collection") == "view_product_detail",
               TX.id_bigint(J.string_field(F.col("event"), "product_id"))).alias("product_id"))
    views = views.where(F.col("product_id").isNotNull())
    top = views.agg(F.expr("approx_top_k(product_id, 20, 10000)").alias("top"))
    items = top.select(F.explode("top").alias("item")).select(
        F.col("item.item").alias("product_id"), F.col("item.count").cast("bigint").alias("views"))
    # Twenty rows at most: ranking them in one partition is free.
    order = Window.orderBy(F.col("views").desc(), F.col("product_id").asc())
    return items.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "views")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over messages registered as a view, for the jobs that do
# not parse payloads.

LATE_DELIVERY_REPORT_SQL = """
SELECT date_trunc('hour', publish_ts) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(delivery_ts) - epoch_us(publish_ts) > 60000000) AS late,
       max((epoch_us(delivery_ts) - epoch_us(publish_ts)) / 1e6) AS max_delay_s
FROM messages GROUP BY 1"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       min(delivery_ts) AS first_delivery_ts, max(delivery_ts) AS last_delivery_ts
FROM messages GROUP BY message_id HAVING count(*) > 1"""

REPUBLISHED_DUPLICATES_SQL = """
WITH d AS (SELECT message_id, arg_min(data, seq) AS data, min(seq) AS seq, arg_min(publish_ts, seq) AS publish_ts
           FROM messages GROUP BY message_id)
SELECT sha256(data) AS data_sha256, count(*) AS messages, arg_min(message_id, seq) AS first_message_id,
       min(publish_ts) AS first_publish_ts
FROM d WHERE data IS NOT NULL GROUP BY data HAVING count(*) >= 2"""
