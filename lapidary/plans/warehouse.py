"""Jobs that load the stored event history into the eleven-table relational model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary import session
from lapidary.operators import ingest
from lapidary.operators import warehouse as W
from lapidary.operators.model_store import HEADER, KeyDictionary, Loads, ModelStore, as_history
from lapidary.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_event_log(spark, tables_dir)


def log_header_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (device_id, ip, api_version) triple."""
    return W.log_header(_events(spark, tables_dir))


def log_detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per stored event."""
    return W.log_detail(_events(spark, tables_dir))


def product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.products(_events(spark, tables_dir))


def option_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.options(_events(spark, tables_dir))


def product_option_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.product_options(_events(spark, tables_dir))


def diamond_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.diamonds(_events(spark, tables_dir))


def option_diamond_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.option_diamonds(_events(spark, tables_dir))


def color_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.colors(_events(spark, tables_dir))


def metal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.metals(_events(spark, tables_dir))


def option_alloy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.option_alloys(_events(spark, tables_dir))


def cart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.cart_lines(_events(spark, tables_dir))


def write_model(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the eleven tables as Parquet under ``out_dir`` and return them read back."""
    model = W.build_model(_events(spark, tables_dir))
    for name, df in model.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in model}


def load_report(written: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, primary-key violations and orphaned foreign-key values."""
    pk = W.all_key_violations(written).groupBy("table").agg(F.count(F.lit(1)).alias("pk_violations"))
    fk = W.all_orphans(written).groupBy("child_table").agg(F.sum("rows").alias("fk_orphans"))
    counts = None
    for name, df in written.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    out = (counts.join(pk, "table", "left")
           .join(fk.withColumnRenamed("child_table", "table"), "table", "left"))
    return out.select("table", "rows",
                      F.coalesce("pk_violations", F.lit(0)).cast("bigint").alias("pk_violations"),
                      F.coalesce("fk_orphans", F.lit(0)).cast("bigint").alias("fk_orphans"))


def relational_model_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eleven tables into ``out_dir`` (a fresh folder under the checkpoint root by
    default) and report row counts with primary- and foreign-key checks."""
    out_dir = out_dir or session.scratch_path(spark, "relational-model")
    return load_report(write_model(spark, tables_dir, out_dir))


def warehouse_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child key values of the twelve foreign keys whose parent row is missing.

    The tables are written once and checked as stored.
    """
    return W.all_orphans(write_model(spark, tables_dir, session.scratch_path(spark, "checked-model")))


def warehouse_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend the relational model of the stored history by the topic's events; the dimension values that are new.

    The model lies in ``out_dir`` (a fresh folder by default). Events and keys that it holds are left as
    they are, so a rerun over the same folder adds nothing and returns no rows.
    """
    store = ModelStore(spark, out_dir or session.scratch_path(spark, "warehouse"))
    store.add(_events(spark, tables_dir))
    return store.new_values(store.add(as_history(ingest.parsed_events(tables.read_messages(spark, tables_dir)))))


def warehouse_key_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the log headers of the stored history, then those that the topic's events add.

    The dictionary lies in ``out_dir`` (a fresh folder by default). Later loads never change a number, and
    no two headers share one; a rerun over the same folder adds nothing.
    """
    path = (out_dir or session.scratch_path(spark, "warehouse-keys")).rstrip("/")
    loads, headers = Loads(spark, path), KeyDictionary(spark, f"{path}/log_header", HEADER)
    streamed = as_history(ingest.parsed_events(tables.read_messages(spark, tables_dir)))
    for load, events in enumerate((_events(spark, tables_dir), streamed)):
        done = loads.finished()
        if load not in done:
            headers.extend(W.header_columns(events), load, done)
            loads.finish(load, headers.read([load]))
    return headers.read([0, 1]).select(*HEADER, "id", F.when(F.col("load") == 0, "history").otherwise("stream").alias("loaded"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own names,
# for the tables whose values are fixed (surrogate key values are open).

PRODUCT_TABLE_SQL = """
SELECT DISTINCT product_id FROM (
  SELECT CAST(product_id AS BIGINT) AS product_id FROM event_log WHERE regexp_full_match(product_id, '[0-9]{1,18}')
  UNION ALL
  SELECT CAST(recommendation_product_id AS BIGINT) FROM event_log
  WHERE regexp_full_match(recommendation_product_id, '[0-9]{1,18}')
  UNION ALL
  SELECT u.product_id FROM event_log, unnest(cart_products) AS t(u) WHERE u.product_id IS NOT NULL)"""

OPTION_TABLE_SQL = """
SELECT CAST(o.option_id AS BIGINT) AS option_id, min(o.option_label) AS option_label
FROM event_log, unnest(option) AS t(o) WHERE regexp_full_match(o.option_id, '[0-9]{1,18}') GROUP BY 1"""

PRODUCT_OPTION_TABLE_SQL = """
SELECT DISTINCT CAST(product_id AS BIGINT) AS product_id, CAST(o.option_id AS BIGINT) AS option_id
FROM event_log, unnest(option) AS t(o)
WHERE regexp_full_match(product_id, '[0-9]{1,18}') AND regexp_full_match(o.option_id, '[0-9]{1,18}')"""
