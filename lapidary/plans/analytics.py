"""Analytics over the stored event history: traffic, sessions, funnels, revenue and recommendations.

Event time is ``time_stamp`` in epoch seconds (UTC); rows whose time_stamp
is null or outside 2000-2099 (for instance milliseconds) are left out of
time-based reports. Device ids compare exactly ('' is a device).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions import text as TX
from lapidary.operators import sessions as S
from lapidary.sources import tables

VIEW = "view_product_detail"
ADD_TO_CART = "add_to_cart_action"
CHECKOUT = "checkout"
PURCHASE = "checkout_success"
SEARCH = "search_box_action"
SELECT_OPTION = "select_product_option"
RECOMMENDATION_SHOWN = "product_detail_recommendation_visible"
RECOMMENDATION_CLICKED = "product_detail_recommendation_clicked"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_event_log(spark, tables_dir)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a valid event time, with ``ts`` (seconds) and ``day`` (UTC date)."""
    df = _events(spark, tables_dir).where(TX.valid_epoch(F.col("time_stamp")))
    return df.withColumn("ts", F.col("time_stamp")).withColumn(
        "day", F.to_date(F.timestamp_seconds("time_stamp")))


def _device_timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _timed(spark, tables_dir).where(F.col("device_id").isNotNull())


def _week(seconds: str):
    """Monday of the week that holds a time in epoch seconds."""
    return F.to_date(F.date_trunc("week", F.timestamp_seconds(seconds)))


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


# ---------------------------------------------------------------- traffic

def weekly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct devices per ISO week (Monday start) and event type."""
    df = _timed(spark, tables_dir).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.timestamp_seconds("time_stamp"))))
    return df.groupBy("week_start", "collection").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices"))


def referrer_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and devices per referring host; direct visits (no host) form the null group."""
    df = _events(spark, tables_dir).select(TX.url_host(F.col("referrer_url")).alias("host"), "device_id")
    return df.groupBy("host").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices"))


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: events, first and last valid time, distinct products and latest event type."""
    df = _events(spark, tables_dir).where(F.col("device_id").isNotNull())
    valid = TX.valid_epoch(F.col("time_stamp"))
    vts = F.when(valid, F.col("time_stamp"))
    out = df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(vts).alias("_first"), F.max(vts).alias("_last"),
        F.countDistinct(TX.id_bigint(F.col("product_id"))).alias("products"),
        F.max_by(F.col("collection"), F.when(valid, F.struct(F.col("time_stamp"), F.col("oid")))).alias("last_collection"))
    return out.select("device_id", "events", F.timestamp_seconds("_first").alias("first_seen"),
                      F.timestamp_seconds("_last").alias("last_seen"), "products", "last_collection")


def new_vs_returning_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices split into new (first seen that day) and returning."""
    active = _device_timed(spark, tables_dir).select("device_id", "day").distinct()
    first = active.groupBy("device_id").agg(F.min("day").alias("first_day"))
    df = active.join(first, "device_id")
    out = df.groupBy("day").agg(F.count(F.lit(1)).alias("active"),
                                F.count_if(F.col("day") == F.col("first_day")).alias("new"))
    return out.withColumn("returning", F.col("active") - F.col("new"))


def top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent normalised site-search terms."""
    df = _events(spark, tables_dir).where((F.col("collection") == SEARCH) & F.col("key_search").isNotNull())
    terms = df.select(TX.normalize_term(F.col("key_search")).alias("term")).where(F.col("term").isNotNull())
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    top = counted.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(20)
    w = Window.orderBy(F.col("searches").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "searches")


def option_value_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selections and devices per option label (trimmed, lower-cased) and value."""
    df = _events(spark, tables_dir).where(F.col("collection") == SELECT_OPTION)
    el = df.select("device_id", F.inline("option")).where(
        F.col("value_label").isNotNull() & (F.col("value_label") != ""))
    label = F.lower(F.regexp_replace(F.col("option_label"), r"(?U)^\s+|\s+$", ""))
    el = el.select(label.alias("label"), "value_label", "device_id")
    return el.groupBy("label", "value_label").agg(F.count(F.lit(1)).alias("selections"),
                                                  F.countDistinct("device_id").alias("devices"))


# ---------------------------------------------------------------- recommendations widget

def _ctr(df: DataFrame, key) -> DataFrame:
    shown = F.col("collection") == RECOMMENDATION_SHOWN
    clicked = F.col("collection") == RECOMMENDATION_CLICKED
    out = df.where(shown | clicked).groupBy(key).agg(
        F.count_if(shown).alias("impressions"), F.count_if(clicked).alias("clicks"))
    return out.withColumn("ctr", _rate("clicks", "impressions"))


def recommendation_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per recommended product id."""
    df = _events(spark, tables_dir).where(
        F.col("recommendation_product_id").isNotNull() & (F.col("recommendation_product_id") != ""))
    return _ctr(df, "recommendation_product_id")


def recommendation_position_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per position in the recommendation widget."""
    df = _events(spark, tables_dir).where(F.col("recommendation_product_position").isNotNull())
    df = df.withColumnRenamed("recommendation_product_position", "position")
    return _ctr(df, "position")


# ---------------------------------------------------------------- funnel, revenue, baskets

def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and store: distinct devices reaching view, cart, checkout and purchase."""
    steps = {VIEW: "viewed", ADD_TO_CART: "carted", CHECKOUT: "checked_out", PURCHASE: "purchased"}
    df = _device_timed(spark, tables_dir)
    step = F.lit(None).cast("string")
    for coll, name in steps.items():
        step = F.when(F.col("collection") == coll, F.lit(name)).otherwise(step)
    # One row per (day, store, device, step) first; rows of no step keep the (day, store) group.
    df = df.select("day", "store_id", step.alias("step"),
                   F.when(step.isNotNull(), F.col("device_id")).alias("device_id")).distinct()
    return df.groupBy("day", "store_id").agg(
        *[F.count_if(F.col("step") == name).alias(name) for name in steps.values()])


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and unreadable prices per UTC day, store and currency of completed checkouts."""
    df = _timed(spark, tables_dir).where(F.col("collection") == PURCHASE)
    price = TX.price_decimal(F.col("price"))
    out = df.groupBy("day", "store_id", "currency").agg(
        F.coalesce(F.sum(price), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.count_if(price.isNull()).alias("unread"))
    return out


def cart_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought together in at least two completed checkouts."""
    df = _events(spark, tables_dir).where(F.col("collection") == PURCHASE)
    items = df.select(F.array_sort(F.array_distinct(F.filter("cart_products.product_id", lambda p: p.isNotNull())))
                      .alias("items"))
    # Pairs come from one order's own basket, generated in place without a join:
    # element i (1-based) pairs with every later element of the sorted basket.
    pair_list = F.expr(
        "flatten(transform(sequence(1, size(items) - 1), i -> transform(slice(items, i + 1, size(items) - i),"
        " b -> named_struct('product_a', items[i - 1], 'product_b', b))))")
    pairs = items.where(F.size("items") >= 2).select(F.explode(pair_list).alias("p"))
    out = pairs.groupBy("p.product_a", "p.product_b").agg(F.count(F.lit(1)).alias("orders"))
    return out.where(F.col("orders") >= 2)


def product_view_to_cart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail views, add-to-cart actions and their ratio per product."""
    df = _events(spark, tables_dir).withColumn("product_id", TX.id_bigint(F.col("product_id")))
    df = df.where(F.col("product_id").isNotNull() & F.col("collection").isin(VIEW, ADD_TO_CART))
    out = df.groupBy("product_id").agg(F.count_if(F.col("collection") == VIEW).alias("views"),
                                       F.count_if(F.col("collection") == ADD_TO_CART).alias("carts"))
    return out.withColumn("rate", _rate("carts", "views"))


def weekly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per week (Monday start), product and currency of completed checkouts.

    A checkout stored more than once counts once.
    """
    df = _timed(spark, tables_dir).where(F.col("collection") == PURCHASE).drop("ts", "day")
    content = [c for c in df.columns if c != "oid"]
    orders = df.groupBy(*content).agg(F.min("oid").alias("oid"))
    lines = orders.select("oid", _week("time_stamp").alias("week_start"), F.inline("cart_products"))
    lines = lines.where(F.col("product_id").isNotNull())
    price = F.when(F.col("price").rlike(r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z"), F.col("price").try_cast("decimal(11,2)"))
    group = ["week_start", "product_id", "currency"]
    # An order may list a product twice: one row per order first.
    per_order = lines.groupBy(*group, "oid").agg(
        F.sum("amount").alias("units"), F.sum(F.col("amount").cast("decimal(16,0)") * price).alias("revenue"))
    return per_order.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def recommendation_assisted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recommended product: devices that clicked it, and those that later carted or bought it."""
    df = _device_timed(spark, tables_dir)
    clicks = df.where(F.col("collection") == RECOMMENDATION_CLICKED).select(
        "device_id", TX.id_bigint(F.col("recommendation_product_id")).alias("product_id"), "ts")
    clicks = clicks.where(F.col("product_id").isNotNull())
    clicks = clicks.groupBy("product_id", "device_id").agg(F.min("ts").alias("clicked_at"))
    carts = df.where(F.col("collection").isin(ADD_TO_CART, PURCHASE)).select(
        "device_id", "ts", "collection", F.explode("cart_products.product_id").alias("product_id"))
    last = carts.groupBy("product_id", "device_id").agg(
        F.max(F.when(F.col("collection") == ADD_TO_CART, F.col("ts"))).alias("carted_at"),
        F.max(F.when(F.col("collection") == PURCHASE, F.col("ts"))).alias("bought_at"))
    out = clicks.join(last, ["product_id", "device_id"], "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("clicked"), F.count_if(F.col("carted_at") >= F.col("clicked_at")).alias("carted"),
        F.count_if(F.col("bought_at") >= F.col("clicked_at")).alias("bought"))
    return out.withColumn("rate", _rate("bought", "clicked"))


def device_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the devices first seen in a week, how many came back in each later week."""
    active = _device_timed(spark, tables_dir).select("device_id", _week("ts").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("device_id"))
    counts = (active.withColumn("cohort_week", first).groupBy("cohort_week", "week")
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = counts.where(F.col("week") == F.col("cohort_week")).select(
        "cohort_week", F.col("active").alias("cohort_size"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", later.alias("weeks_later"), "cohort_size", "active",
        _rate("active", "cohort_size").alias("retention"))


def utm_source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic source: devices that arrived through it and how many later purchased."""
    df = _device_timed(spark, tables_dir)
    sourced = df.where(F.col("utm_source").isNotNull() & ~F.col("utm_source").isin("", "false"))
    first = sourced.groupBy("utm_source", "device_id").agg(F.min("ts").alias("first_seen"))
    last_purchase = (df.where(F.col("collection") == PURCHASE)
                     .groupBy("device_id").agg(F.max("ts").alias("last_purchase")))
    joined = first.join(last_purchase, "device_id", "left")
    out = joined.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("last_purchase") >= F.col("first_seen")).alias("converted"))
    return out.withColumn("rate", _rate("converted", "devices"))


# ---------------------------------------------------------------- sessions

def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _device_timed(spark, tables_dir)
    return S.sessionize(df, flags={"purchased": F.col("collection") == PURCHASE,
                                   "carted": F.col("collection") == ADD_TO_CART})


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each device's stored events, split at idle gaps over 30 minutes."""
    s = _sessions(spark, tables_dir)
    return s.select("device_id", F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds("session_end").alias("session_end"), "events", "purchased")


def session_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, those with a completed checkout, and the share."""
    s = _sessions(spark, tables_dir).withColumn("day", F.to_date(F.timestamp_seconds("session_start")))
    out = s.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("purchased").alias("converted"))
    return out.withColumn("rate", _rate("converted", "sessions"))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions with an add-to-cart, those without a purchase, and the share."""
    s = _sessions(spark, tables_dir).where(F.col("carted"))
    s = s.withColumn("day", F.to_date(F.timestamp_seconds("session_start")))
    out = s.groupBy("day").agg(F.count(F.lit(1)).alias("carted"),
                               F.count_if(~F.col("purchased")).alias("abandoned"))
    return out.withColumn("rate", _rate("abandoned", "carted"))


def session_next_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each type of event, what the device does next in the session; null when it leaves.

    Events are ordered within a device's day; the last one of a day is followed by the first one
    of the next day, so a busy device spreads over many tasks.
    """
    df = _device_timed(spark, tables_dir).where(F.col("collection").isNotNull())
    step = F.struct("ts", "oid", "collection")
    follower = F.lead(step).over(Window.partitionBy("device_id", "day").orderBy("ts", "oid"))
    steps = df.select("device_id", "day", "ts", "collection", follower.alias("_same_day"))
    mornings = df.groupBy("device_id", F.date_sub("day", 1).alias("day")).agg(F.min(step).alias("_next_day"))
    steps = steps.join(mornings, ["device_id", "day"], "left")
    after = F.coalesce("_same_day", "_next_day")
    same_session = after["ts"] - F.col("ts") <= S.SESSION_GAP_SECONDS
    counts = steps.groupBy(F.col("collection").alias("step"),
                           F.when(same_session, after["collection"]).alias("next_step")).agg(
        F.count(F.lit(1)).alias("times"))
    # One row per pair of event types is left.
    total = F.sum("times").over(Window.partitionBy("step"))
    return counts.withColumn("share", F.col("times") / total)


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact session count and approximate 50th, 90th and 99th percentile lengths."""
    s = _sessions(spark, tables_dir).select(
        F.to_date(F.timestamp_seconds("session_start")).alias("day"),
        (F.col("session_end") - F.col("session_start")).alias("length"))
    out = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], 10000).alias("q"))
    return out.select("day", "sessions", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own names.
# Each states what its query returns; tests compare the two. Days are computed
# from epoch seconds so that the result doesn't depend on a session time zone.

_VALID_EVENTS_SQL = """
    SELECT *, DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS day
    FROM event_log WHERE time_stamp BETWEEN 946684800 AND 4102444799"""

_SESSIONS_SQL = f"""
    WITH e AS (SELECT device_id, time_stamp AS t, collection FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL),
    g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY device_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS nw
          FROM e),
    s AS (SELECT *, sum(nw) OVER (PARTITION BY device_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
    SELECT device_id, min(t) AS start_s, max(t) AS end_s, count(*) AS events,
           coalesce(bool_or(collection = 'checkout_success'), false) AS purchased,
           coalesce(bool_or(collection = 'add_to_cart_action'), false) AS carted
    FROM s GROUP BY device_id, sid"""

WEEKLY_EVENT_COUNTS_SQL = f"""
SELECT day - CAST(isodow(day) - 1 AS INTEGER) AS week_start, collection,
       count(*) AS events, count(DISTINCT device_id) AS devices
FROM ({_VALID_EVENTS_SQL}) GROUP BY 1, 2"""

REFERRER_HOST_TRAFFIC_SQL = """
WITH h AS (
  SELECT device_id, lower(regexp_extract(substr(referrer_url, strpos(referrer_url, '://') + 3), '^[^/?#:]*')) AS part,
         strpos(referrer_url, '://') > 0 AS has_scheme
  FROM event_log)
SELECT CASE WHEN has_scheme AND part <> '' THEN part END AS host, count(*) AS events,
       count(DISTINCT device_id) AS devices
FROM h GROUP BY 1"""

DEVICE_ACTIVITY_SUMMARY_SQL = """
WITH e AS (SELECT *, time_stamp BETWEEN 946684800 AND 4102444799 AS valid FROM event_log WHERE device_id IS NOT NULL)
SELECT device_id, count(*) AS events,
       to_timestamp(min(time_stamp) FILTER (WHERE valid)) AS first_seen,
       to_timestamp(max(time_stamp) FILTER (WHERE valid)) AS last_seen,
       count(DISTINCT CASE WHEN regexp_full_match(product_id, '[0-9]{1,18}') THEN CAST(product_id AS BIGINT) END)
         AS products,
       arg_max_null(collection, struct_pack(t := time_stamp, o := oid)) FILTER (WHERE valid) AS last_collection
FROM e GROUP BY device_id"""

NEW_VS_RETURNING_DEVICES_SQL = f"""
WITH a AS (SELECT DISTINCT device_id, day FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL),
f AS (SELECT device_id, min(day) AS first_day FROM a GROUP BY device_id)
SELECT day, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS "new",
       count(*) - count(*) FILTER (WHERE day = first_day) AS "returning"
FROM a JOIN f USING (device_id) GROUP BY day"""

TOP_SEARCH_TERMS_SQL = r"""
WITH t AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(key_search)), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))
         AS term
  FROM event_log WHERE collection = 'search_box_action' AND key_search IS NOT NULL),
c AS (SELECT term, count(*) AS searches FROM t WHERE term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM c ORDER BY searches DESC, term LIMIT 20"""

OPTION_VALUE_POPULARITY_SQL = r"""
WITH o AS (SELECT device_id, unnest(option) AS el FROM event_log WHERE collection = 'select_product_option')
SELECT lower(regexp_replace(el.option_label, '^\s+|\s+$', '', 'g')) AS label, el.value_label AS value_label,
       count(*) AS selections, count(DISTINCT device_id) AS devices
FROM o WHERE el.value_label IS NOT NULL AND el.value_label <> '' GROUP BY 1, 2"""

_CTR_SQL = """
SELECT {key} AS {name}, count(*) FILTER (WHERE collection = 'product_detail_recommendation_visible') AS impressions,
       count(*) FILTER (WHERE collection = 'product_detail_recommendation_clicked') AS clicks,
       CASE WHEN count(*) FILTER (WHERE collection = 'product_detail_recommendation_visible') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE collection = 'product_detail_recommendation_clicked') AS DOUBLE)
                 / count(*) FILTER (WHERE collection = 'product_detail_recommendation_visible') END AS ctr
FROM event_log
WHERE {where} AND collection IN ('product_detail_recommendation_visible', 'product_detail_recommendation_clicked')
GROUP BY 1"""

RECOMMENDATION_CLICK_THROUGH_SQL = _CTR_SQL.format(
    key="recommendation_product_id", name="recommendation_product_id",
    where="recommendation_product_id IS NOT NULL AND recommendation_product_id <> ''")

RECOMMENDATION_POSITION_CTR_SQL = _CTR_SQL.format(
    key="recommendation_product_position", name="position", where="recommendation_product_position IS NOT NULL")

DAILY_FUNNEL_SQL = f"""
SELECT day, store_id,
       count(DISTINCT CASE WHEN collection = 'view_product_detail' THEN device_id END) AS viewed,
       count(DISTINCT CASE WHEN collection = 'add_to_cart_action' THEN device_id END) AS carted,
       count(DISTINCT CASE WHEN collection = 'checkout' THEN device_id END) AS checked_out,
       count(DISTINCT CASE WHEN collection = 'checkout_success' THEN device_id END) AS purchased
FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL GROUP BY 1, 2"""

DAILY_STORE_REVENUE_SQL = f"""
WITH e AS (SELECT *, CASE WHEN regexp_full_match(price, '[0-9]+(\\.[0-9]{{1,2}})?')
                          THEN CAST(price AS DECIMAL(18,2)) END AS p
           FROM ({_VALID_EVENTS_SQL}) WHERE collection = 'checkout_success')
SELECT day, store_id, currency, CAST(coalesce(sum(p), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE p IS NULL) AS unread
FROM e GROUP BY 1, 2, 3"""

CART_PRODUCT_PAIRS_SQL = """
WITH o AS (SELECT oid, list_distinct(list_filter([c.product_id FOR c IN cart_products], lambda x: x IS NOT NULL)) AS items
           FROM event_log WHERE collection = 'checkout_success'),
p AS (SELECT oid, unnest(items) AS pid FROM o)
SELECT a.pid AS product_a, b.pid AS product_b, count(*) AS orders
FROM p a JOIN p b ON a.oid = b.oid AND a.pid < b.pid GROUP BY 1, 2 HAVING count(*) >= 2"""

PRODUCT_VIEW_TO_CART_RATE_SQL = """
WITH e AS (SELECT CAST(product_id AS BIGINT) AS product_id, collection FROM event_log
           WHERE regexp_full_match(product_id, '[0-9]{1,18}')
             AND collection IN ('view_product_detail', 'add_to_cart_action'))
SELECT product_id, count(*) FILTER (WHERE collection = 'view_product_detail') AS views,
       count(*) FILTER (WHERE collection = 'add_to_cart_action') AS carts,
       CASE WHEN count(*) FILTER (WHERE collection = 'view_product_detail') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE collection = 'add_to_cart_action') AS DOUBLE)
                 / count(*) FILTER (WHERE collection = 'view_product_detail') END AS rate
FROM e GROUP BY product_id"""

UTM_SOURCE_CONVERSION_SQL = f"""
WITH e AS (SELECT * FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL),
f AS (SELECT utm_source, device_id, min(time_stamp) AS first_seen FROM e
      WHERE utm_source IS NOT NULL AND utm_source NOT IN ('', 'false') GROUP BY 1, 2),
p AS (SELECT device_id, max(time_stamp) AS last_purchase FROM e WHERE collection = 'checkout_success' GROUP BY 1)
SELECT utm_source, count(*) AS devices, count(*) FILTER (WHERE last_purchase >= first_seen) AS converted,
       CAST(count(*) FILTER (WHERE last_purchase >= first_seen) AS DOUBLE) / count(*) AS rate
FROM f LEFT JOIN p USING (device_id) GROUP BY utm_source"""

DEVICE_SESSIONS_SQL = f"""
SELECT device_id, to_timestamp(start_s) AS session_start, to_timestamp(end_s) AS session_end, events, purchased
FROM ({_SESSIONS_SQL})"""

SESSION_CONVERSION_RATE_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(start_s / 86400) AS INTEGER) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE purchased) AS converted,
       CAST(count(*) FILTER (WHERE purchased) AS DOUBLE) / count(*) AS rate
FROM ({_SESSIONS_SQL}) GROUP BY 1"""

CART_ABANDONMENT_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(start_s / 86400) AS INTEGER) AS day, count(*) AS carted,
       count(*) FILTER (WHERE NOT purchased) AS abandoned,
       CAST(count(*) FILTER (WHERE NOT purchased) AS DOUBLE) / count(*) AS rate
FROM ({_SESSIONS_SQL}) WHERE carted GROUP BY 1"""

WEEKLY_PRODUCT_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * EXCLUDE (oid) FROM ({_VALID_EVENTS_SQL}) WHERE collection = 'checkout_success'),
o AS (SELECT row_number() OVER () AS oid, day - CAST(isodow(day) - 1 AS INTEGER) AS week_start, cart_products FROM d),
l AS (SELECT week_start, oid, unnest(cart_products) AS c FROM o)
SELECT week_start, c.product_id AS product_id, c.currency AS currency, count(DISTINCT oid) AS orders,
       CAST(coalesce(sum(c.amount), 0) AS BIGINT) AS units,
       coalesce(sum(CASE WHEN regexp_full_match(c.price, '[0-9]{{1,9}}(\\.[0-9]{{1,2}})?')
                         THEN c.amount * CAST(c.price AS DECIMAL(11,2)) END), 0) AS revenue
FROM l WHERE c.product_id IS NOT NULL GROUP BY ALL"""

RECOMMENDATION_ASSISTED_SALES_SQL = f"""
WITH e AS (SELECT * FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL),
k AS (SELECT CAST(recommendation_product_id AS BIGINT) AS product_id, device_id, min(time_stamp) AS t FROM e
      WHERE collection = 'product_detail_recommendation_clicked'
        AND regexp_full_match(recommendation_product_id, '[0-9]{{1,18}}') GROUP BY ALL),
c AS (SELECT device_id, time_stamp, collection, unnest(cart_products).product_id AS product_id FROM e
      WHERE collection IN ('add_to_cart_action', 'checkout_success')),
f AS (SELECT k.product_id, k.device_id, coalesce(bool_or(c.collection = 'add_to_cart_action'), false) AS carted,
             coalesce(bool_or(c.collection = 'checkout_success'), false) AS bought
      FROM k LEFT JOIN c ON k.product_id = c.product_id AND k.device_id = c.device_id AND c.time_stamp >= k.t
      GROUP BY ALL)
SELECT product_id, count(*) AS clicked, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE bought) AS bought, count(*) FILTER (WHERE bought) / count(*) AS rate
FROM f GROUP BY product_id"""

DEVICE_RETENTION_WEEKLY_SQL = f"""
WITH a AS (SELECT DISTINCT device_id, day - CAST(isodow(day) - 1 AS INTEGER) AS week
           FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL),
c AS (SELECT device_id, min(week) AS cohort_week FROM a GROUP BY device_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
n AS (SELECT cohort_week, week, count(*) AS active FROM a JOIN c USING (device_id) GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, active,
       active / cohort_size AS retention
FROM n JOIN s USING (cohort_week)"""

SESSION_NEXT_STEPS_SQL = f"""
WITH e AS (SELECT collection AS step, time_stamp AS t, lead(time_stamp) OVER w AS next_t, lead(collection) OVER w AS nxt
           FROM ({_VALID_EVENTS_SQL}) WHERE device_id IS NOT NULL AND collection IS NOT NULL
           WINDOW w AS (PARTITION BY device_id ORDER BY time_stamp, oid)),
c AS (SELECT step, CASE WHEN next_t - t <= 1800 THEN nxt END AS next_step, count(*) AS times FROM e GROUP BY ALL)
SELECT step, next_step, times, times / sum(times) OVER (PARTITION BY step) AS share FROM c"""
