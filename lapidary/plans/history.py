"""Jobs over the stored event history: incremental extract, paging, snapshot export and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary import session
from lapidary.operators import history as H
from lapidary.sources import tables

# Cursor the replay extract resumes from in the shipped jobs: 2024-03-09T16:00:00Z.
DEFAULT_CURSOR = (1710000000, "")
PAGE_SIZE = 100
SNAPSHOT_DATE = "2024-03-29"


def extract_after(events: DataFrame, cursor: tuple[int, str] | None, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows after the cursor with rank, page and the row as JSON without its storage id."""
    df = H.after_cursor(events, cursor)
    df = df.withColumn("payload", H.row_json(events))
    ranked = H.rank_in_order(df, ["time_stamp", "oid"])
    page = F.floor((F.col("rank") - 1) / page_size) + 1
    return ranked.select("oid", "rank", page.cast("bigint").alias("page"), "time_stamp", "payload", "device_id")


def run_incremental_extract(spark: SparkSession, tables_dir: str, cursor_path: str, publish_path: str,
                            initial: tuple[int, str] | None = None) -> DataFrame:
    """Extract rows after the saved cursor, publish them, then save the new cursor.

    The cursor is saved only after the published folder is committed; a failure
    before that leaves the old cursor, and the retry replaces the same folder.
    Returns the published rows read back.
    """
    cursor = H.read_cursor(spark, cursor_path) or initial
    extract = extract_after(tables.read_event_log(spark, tables_dir), cursor)
    target = H.publish(extract, publish_path, cursor)
    published = spark.read.parquet(target)
    last = published.orderBy(F.col("rank").desc()).select("time_stamp", "oid").limit(1).collect()
    if last:
        H.save_cursor(spark, cursor_path, (last[0].time_stamp, last[0].oid))
    return published


def incremental_history_extract(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the stored events after the replay cursor, in time order and paged by 100.

    The messages and the new cursor are kept under ``root`` (a fresh folder by default): another
    run over the same folder goes on from there. Returns what this run published.
    """
    root = root or session.scratch_path(spark, "history-extract")
    published = run_incremental_extract(spark, tables_dir, f"{root}/cursor", f"{root}/messages", DEFAULT_CURSOR)
    return published.select("oid", "rank", "page", "time_stamp", F.decode("value", "UTF-8").alias("payload"))


def history_next_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 100 stored events after the replay cursor, oldest first."""
    page = H.next_page(tables.read_event_log(spark, tables_dir), DEFAULT_CURSOR, PAGE_SIZE)
    return page.select("rank", "oid", "time_stamp")


def snapshot_documents(events: DataFrame, snapshot_date: str) -> DataFrame:
    return events.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                         H.row_json(events).alias("document"))


def export_snapshot(spark: SparkSession, tables_dir: str, out_dir: str, snapshot_date: str) -> None:
    """Write the whole history as JSON lines under ``snapshot_date=<date>``, replacing only that date."""
    docs = snapshot_documents(tables.read_event_log(spark, tables_dir), snapshot_date)
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").text(out_dir))


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.text(out_dir)
    return df.select(F.col("snapshot_date").cast("date").alias("snapshot_date"), F.col("value").alias("document"))


def history_snapshot_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the history for the snapshot date into a fresh folder and return what was written."""
    out_dir = out_dir or session.scratch_path(spark, "history-snapshot")
    export_snapshot(spark, tables_dir, out_dir, SNAPSHOT_DATE)
    return read_snapshot(spark, out_dir).where(F.col("snapshot_date") == F.lit(SNAPSHOT_DATE).cast("date"))


def history_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events saved more than once: equal in every column but the storage id."""
    events = tables.read_event_log(spark, tables_dir)
    content = [c for c in events.columns if c != "oid"]
    groups = events.groupBy(*content).agg(
        F.count(F.lit(1)).alias("rows"), F.min("oid").alias("first_oid"), F.max("oid").alias("last_oid"))
    return groups.where(F.col("rows") >= 2).select("first_oid", "last_oid", "rows")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over event_log registered as a view.

HISTORY_NEXT_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY time_stamp, oid) AS rank, oid, time_stamp
FROM event_log
WHERE time_stamp IS NOT NULL AND (time_stamp > 1710000000 OR (time_stamp = 1710000000 AND oid > ''))
ORDER BY time_stamp, oid LIMIT 100"""

HISTORY_DUPLICATE_EVENTS_SQL = """
SELECT min(oid) AS first_oid, max(oid) AS last_oid, count(*) AS rows
FROM event_log
GROUP BY time_stamp, ip, user_agent, resolution, user_id_db, device_id, api_version, store_id, local_time,
         show_recommendation, current_url, referrer_url, email_address, recommendation, utm_source, collection,
         product_id, viewing_product_id, cat_id, collect_id, option, order_id, recommendation_product_id,
         recommendation_clicked_position, utm_medium, key_search, price, currency, recommendation_product_position,
         is_paypal, cart_products
HAVING count(*) >= 2"""
