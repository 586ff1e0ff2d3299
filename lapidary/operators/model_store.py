"""The relational model as stored tables that later loads extend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions import json as J
from lapidary.functions import text as TX
from lapidary.operators import warehouse as W
from lapidary.session import scratch_path
from lapidary.sources.tables import read_written

OPTION_TEXTS = ("option_id", "option_label", "value_label")
# Each dimension's table and the column that holds its values.
DIMENSIONS = {"product": "product_id", "option": "option_id", "diamond": "diamond_name", "color": "color",
              "metal": "metal_text"}


def _texts(element: Column, names: tuple[str, ...]) -> list[Column]:
    return [J.string_field(element, name).alias(name) for name in names]


def as_history(parsed: DataFrame) -> DataFrame:
    """Parsed messages in the shape of the stored history, as far as the relational model reads it.

    The message id takes the place of the storage id. Ids, prices and labels count where they are JSON
    texts, as the history stores them; a single option object is a list of one.
    """
    event = F.col("event")
    option, cart = J.field(event, "option"), J.field(event, "cart_products")
    elements = (F.when(J.json_kind(option) == "array", F.try_variant_get(option, "$", "array<variant>"))
                .when(J.json_kind(option) == "object", F.array(option)))
    carted = F.try_variant_get(cart, "$", "array<variant>")

    def whole(element: Column, name: str) -> Column:
        value = J.field(element, name)
        return F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint")).alias(name)

    texts = ("device_id", "ip", "api_version", "collection", "product_id", "price", "currency",
             "recommendation_product_id", "local_time", "is_paypal")
    return parsed.select(
        F.concat(F.lit("message:"), "message_id").alias("oid"), J.time_stamp_field(event).alias("time_stamp"),
        *_texts(event, texts),
        F.transform(elements, lambda e: F.struct(*_texts(e, OPTION_TEXTS))).alias("option"),
        F.transform(carted, lambda e: F.struct(whole(e, "product_id"), whole(e, "amount"), *_texts(e, ("price",))))
        .alias("cart_products"))


HEADER = ["device_id", "ip", "api_version"]


class Loads:
    """The finished loads of tables under ``path``. A load's folders count only once it is finished."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path}/loads"

    def finished(self) -> list[int]:
        found = read_written(self.spark, self.path, "rows long, load long")
        return sorted(row.load for row in found.select("load").distinct().collect())

    def finish(self, load: int, rows: DataFrame) -> None:
        """Note a load, with its number of ``rows``, in one small file."""
        rows.agg(F.count("*").alias("rows")).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/load={load}")


class KeyDictionary:
    """Numbers for the distinct values of ``columns``, stored under ``path`` with one folder per load.

    A value keeps its number in all later loads, and no two values share one: numbers are counted on, not
    hashed. Null equals null.
    """

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark, self.path, self.columns = spark, path, columns

    def read(self, loads: list[int]) -> DataFrame:
        """The values of the given loads with id and load."""
        return self.spark.read.option("basePath", self.path).parquet(*(f"{self.path}/load={n}" for n in loads))

    def extend(self, values: DataFrame, load: int, done: list[int]) -> None:
        """Number those of ``values`` that the loads in ``done`` lack, in the folder of ``load``."""
        new, start = values.select(self.columns).distinct(), 0
        if done:
            stored = self.read(done)
            start = (stored.agg(F.max("id")).first()[0] or 0) + 1
            same = F.lit(True)
            for name in self.columns:
                same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
            new = new.alias("new").join(stored.alias("old"), same, "left_anti")
        numbered = new.select((F.monotonically_increasing_id() + start).alias("id"), *self.columns)
        numbered.write.mode("overwrite").parquet(f"{self.path}/load={load}")


class ModelStore:
    """The eleven tables under ``path``, each with one folder per load.

    A load adds the rows whose keys the tables don't hold yet. It is marked as finished last and for all
    tables at once: readers never see half a load, and a load that failed is done again in the same place.
    Headers, details and carts have counted keys, which never collide and never change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = Loads(spark, self.path)
        self.headers = KeyDictionary(spark, f"{self.path}/log_header", HEADER)

    def loads(self) -> list[int]:
        """The numbers of the finished loads."""
        return self.log.finished()

    def read(self, table: str, loads: list[int] | None = None) -> DataFrame:
        """A table's rows from the finished loads, or from the given ones; an error before the first load."""
        loads = self.loads() if loads is None else loads
        return self.spark.read.option("basePath", f"{self.path}/{table}").parquet(
            *(f"{self.path}/{table}/load={load}" for load in loads)).drop("load")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in W.PRIMARY_KEYS}

    def add(self, events: DataFrame) -> int | None:
        """Load the events that the tables don't hold yet; the load's number, or None if there were none.

        ``events`` have the columns of the stored history. Keys of dimensions, bridges and carts that are
        there already keep their rows, so every foreign key stays valid.
        """
        done = self.loads()
        load, start = (done[-1] + 1 if done else 0), 0
        if done:
            details = self.read("log_detail", done)
            start = (details.agg(F.max("id")).first()[0] or 0) + 1
            events = events.join(details.select("oid"), "oid", "left_anti")
        events = self._keyed(events, load, done, start)
        if done and events.isEmpty():
            return None
        for name, rows in self._model(events).items():
            key = list(W.PRIMARY_KEYS[name])
            if done:
                rows = rows.join(self.read(name, done).select(key), key, "left_anti").select(rows.columns)
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/load={load}")
        self.log.finish(load, self.read("log_detail", [load]))
        return load

    def _keyed(self, events: DataFrame, load: int, done: list[int], start: int) -> DataFrame:
        """The events with event_id and header_id, written, as the keys must stay and ten tables are made of them."""
        self.headers.extend(W.header_columns(events), load, done)
        headers = self.headers.read([*done, load]).select(F.col("id").alias("header_id"), *HEADER)
        number = TX.api_version_double(F.col("event.api_version"))
        same = (F.col("event.device_id").eqNullSafe(F.col("header.device_id")) & number.eqNullSafe(F.col("header.api_version"))
                & F.col("event.ip").eqNullSafe(F.col("header.ip")))
        keyed = (events.alias("event").join(headers.alias("header"), same)
                 .select("event.*", "header_id", (F.monotonically_increasing_id() + start).alias("event_id")))
        path = scratch_path(self.spark, "new-events")
        keyed.write.parquet(path)
        return self.spark.read.schema(keyed.schema).parquet(path)

    def _model(self, events: DataFrame) -> dict[str, DataFrame]:
        """The new rows of all tables but the headers, which are stored already."""
        model = W.build_model(events)
        del model["log_header"]
        event_id = F.col("event_id")
        model["log_detail"] = W.log_detail(events, F.col("header_id"), event_id, event_id)
        model["cart"] = model["cart"].drop("cart_id").join(events.select("oid", event_id.alias("cart_id")), "oid")
        return model

    def new_values(self, load: int | None) -> DataFrame:
        """The dimension values that a load added: dimension and value, as text."""
        found = self.spark.createDataFrame([], "dimension string, value string")
        for table, column in DIMENSIONS.items() if load is not None else ():
            values = self.read(table, [load]).select(F.lit(table).alias("dimension"), F.col(column).cast("string").alias("value"))
            found = found.union(values)
        return found
