"""Message ingest: redelivery dedupe, strict parsing, defaults and routing.

Shared by batch jobs and streaming queries. Every function maps a DataFrame
to a DataFrame with column expressions only, so parsing runs inside
whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions import json as J

# Routes of a message, in the order they are decided.
INVALID_UTF8 = "invalid_utf8"
UNPARSED = "unparsed"
NO_DEVICE_ID = "no_device_id"
PROFILE = "profile"


def first_delivery(messages: DataFrame, key: str = "message_id", order: str = "seq") -> DataFrame:
    """One row per message id: the delivery with the smallest seq.

    ``order`` tells all deliveries apart. The later copies are found from ids and
    order alone; the messages then pass a hash anti join against them, so their
    data is shuffled once and never sorted.
    """
    nth = F.row_number().over(Window.partitionBy(key).orderBy(order))
    later = messages.select(key, order).withColumn("_nth", nth).where(F.col("_nth") > 1).select(order)
    return messages.join(later.hint("shuffle_hash"), order, "left_anti").select(messages.columns)


def materialize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pin the values of ``columns`` so that later filters read them.

    Catalyst pushes filters below projections by substituting the projected
    expressions, which would re-run the JSON parser in the filter once for
    every reference. A one-row ``inline`` is a Generate node that filters on
    its outputs cannot pass, so each row is parsed exactly once.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_messages(messages: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``text`` (valid UTF-8 text or null), ``event`` (variant of the one JSON object, or null),
    ``device_id`` (when a JSON string) and ``route`` (invalid_utf8, unparsed, no_device_id or profile)."""
    data = F.col(data_col)
    df = messages.withColumn("text", J.utf8_text(data))
    marker, wrapped = J.wrap_for_parse(F.col("text"))
    df = df.withColumn("_marker", marker).withColumn("_wrapped", wrapped)
    df = df.withColumn("event", J.object_of(F.col("_wrapped"), F.col("_marker"), F.col("text")))
    df = df.withColumn("device_id", J.string_field(F.col("event"), "device_id"))
    route = (F.when(data.isNotNull() & F.col("text").isNull(), F.lit(INVALID_UTF8))
             .when(F.col("event").isNull(), F.lit(UNPARSED))
             .when(F.col("device_id").isNull(), F.lit(NO_DEVICE_ID))
             .otherwise(F.lit(PROFILE)))
    df = df.withColumn("route", route).drop("_marker", "_wrapped")
    return materialize(df, ["text", "event", "device_id", "route"])


def parsed_events(spark_messages: DataFrame) -> DataFrame:
    """Distinct parsed messages (first delivery of each id), with or without a device."""
    return parse_messages(first_delivery(spark_messages)).where(F.col("event").isNotNull())


def device_events(messages: DataFrame) -> DataFrame:
    """Parsed messages whose device_id is a JSON string ('' included)."""
    return parsed_events(messages).where(F.col("route") == PROFILE)


def add_defaults(df: DataFrame, text_col: str = "text", event_col: str = "event",
                 defaults: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``payload``: the event text with absent default keys filled, and ``added``."""
    payload, added = J.with_defaults(F.col(text_col), F.col(event_col), defaults)
    return df.withColumn("payload", payload).withColumn("added", added)


def dead_letter_raw(route: Column, data: Column, text: Column, payload: Column) -> Column:
    """What a dead letter keeps: base64 of bad bytes, the unparsed text ('' for null), or the event."""
    return (F.when(route == INVALID_UTF8, F.base64(data))
            .when(route == UNPARSED, F.coalesce(text, F.lit("")))
            .when(route == NO_DEVICE_ID, payload))


def top_level_keys(text: Column) -> Column:
    """Top-level keys of a text already known to hold one JSON object."""
    return F.json_object_keys(text)


def conformance(df: DataFrame, fields: list[str] = J.STRICT_EVENT_FIELDS) -> DataFrame:
    """Add ``missing`` and ``unknown`` key lists against a strict field list (after defaults)."""
    keys = F.array_union(top_level_keys(F.col("text")), F.array(*[F.lit(k) for k, _ in J.EVENT_DEFAULTS]))
    shape = F.array(*[F.lit(f) for f in fields])
    return (df.withColumn("missing", F.array_sort(F.array_except(shape, keys)))
              .withColumn("unknown", F.array_sort(F.array_except(keys, shape))))
