"""Push-delivery envelopes: a JSON body whose ``message.data`` holds the event in base64.

Decoding checks, in order: the body is one JSON object ('bad_envelope'),
``message.data`` is present and not null ('no_data'), it is standard padded
base64 without white space ('bad_base64'), the bytes are UTF-8
('invalid_utf8') and the text is one JSON object ('unparsed'). A decoded
event gets the absent default keys, like a topic message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.functions import json as J
from lapidary.operators import ingest

BASE64 = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def dedupe_key(message_id) -> F.Column:
    """Envelopes repeating a message id share a key; those without one are all distinct."""
    return F.when(message_id.isNotNull(), F.concat(F.lit("m:"), message_id)).otherwise(
        F.concat(F.lit("d:"), F.col("delivery_id").cast("string")))


def open_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``body_event`` (the body object), ``message_id`` and ``publish_time``."""
    df = envelopes.withColumn("body_event", J.parse_object(F.col("body")))
    df = ingest.materialize(df, ["body_event"])
    msg = J.field(F.col("body_event"), "message")
    message_id = F.variant_get(msg, "$.messageId", "variant")
    publish = F.variant_get(msg, "$.publishTime", "variant")
    publish_text = F.when(F.schema_of_variant(publish) == "STRING", F.variant_get(publish, "$", "string"))
    return (df.withColumn("message_id", F.when(F.schema_of_variant(message_id) == "STRING",
                                               F.variant_get(message_id, "$", "string")))
              .withColumn("publish_time", F.when(publish_text.rlike(ISO_INSTANT),
                                                 publish_text.try_cast("timestamp"))))


def decode_envelopes(opened: DataFrame) -> DataFrame:
    """Add ``reason`` (null when decoded) and ``payload`` (the event with defaults, null on failure)."""
    data = F.variant_get(F.col("body_event"), "$.message.data", "variant")
    kind = J.json_kind(data)
    b64 = F.when(kind == "string", F.variant_get(data, "$", "string"))
    df = opened.withColumn("_b64_ok", b64.rlike(BASE64)).withColumn(
        "_bytes", F.when(F.col("_b64_ok"), F.unbase64(b64)))
    df = df.withColumn("_no_data", kind.isNull() | (kind == "null"))
    df = ingest.parse_messages(df, data_col="_bytes")
    reason = (F.when(F.col("body_event").isNull(), F.lit("bad_envelope"))
              .when(F.col("_no_data"), F.lit("no_data"))
              .when(~F.coalesce(F.col("_b64_ok"), F.lit(False)), F.lit("bad_base64"))
              .when(F.col("route") == ingest.INVALID_UTF8, F.lit(ingest.INVALID_UTF8))
              .when(F.col("route") == ingest.UNPARSED, F.lit(ingest.UNPARSED)))
    df = ingest.add_defaults(df)
    return df.withColumn("reason", reason).withColumn(
        "payload", F.when(reason.isNull(), F.col("payload")))

