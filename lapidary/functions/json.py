"""Strict JSON handling for event payloads, as JVM-side column expressions.

A message parses when its bytes are valid UTF-8 and the text is exactly one
JSON object, with only JSON white space around it. Repeated keys (at any
depth), NaN/Infinity, single quotes, comments, trailing commas and trailing
text all fail.

Spark's ``try_parse_json`` already rejects repeated keys, non-numeric numbers
and single quotes, but it stops reading after the first complete value, so
``{"a":1} x`` would pass. We therefore parse ``[<text>,"<marker>"]`` where the
marker is a hash of the text itself: the text is one JSON value exactly when
element 1 of the result is the marker. Text cannot contain its own hash, so
no input can fake it. The value is an object when the text starts with ``{``.
"""

from __future__ import annotations

import json as _json

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space JSON allows around a value.
JSON_SPACE = " \t\n\r"

# Defaults for absent top-level keys: key and its value as JSON text.
EVENT_DEFAULTS = [("show_recommendation", '"false"'), ("recommendation", "true")]

# The strict nineteen-field event shape.
STRICT_EVENT_FIELDS = [
    "time_stamp", "ip", "user_agent", "resolution", "user_id_db", "device_id",
    "api_version", "store_id", "local_time", "current_url", "referrer_url",
    "email_address", "utm_source", "utm_medium", "collection", "product_id",
    "option", "show_recommendation", "recommendation",
]

# The JSON kinds a value can have.
JSON_KINDS = ["array", "boolean", "null", "number", "object", "string"]


def utf8_text(data: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strip_json_space(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_SPACE))


def parse_object(text: Column) -> Column:
    """The JSON object ``text`` holds, as a variant; null for anything else.

    A single expression, for use where ``text`` is evaluated once. Inside
    DataFrames prefer ``parse_layers``, which evaluates the parser once per row.
    """
    marker = F.hex(F.xxhash64(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    return object_of(wrapped, marker, text)


def wrap_for_parse(text: Column) -> tuple[Column, Column]:
    """Marker and parsed ``[text,"marker"]`` (see module docstring)."""
    marker = F.hex(F.xxhash64(text))
    return marker, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))


def object_of(wrapped: Column, marker: Column, text: Column) -> Column:
    one_value = F.variant_get(wrapped, "$[1]", "string") == marker
    is_object = F.ltrim(text, F.lit(JSON_SPACE)).startswith("{")
    return F.when(one_value & is_object, F.variant_get(wrapped, "$[0]", "variant"))


def field(event: Column, key: str) -> Column:
    """Top-level value of ``key`` as a variant: SQL null when absent, a variant null when JSON null."""
    return F.variant_get(event, "$[" + _json_quote(key) + "]", "variant")


def _json_quote(key: str) -> str:
    return "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value (see JSON_KINDS); null when ``v`` is SQL null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def string_field(event: Column, key: str) -> Column:
    """Top-level value of ``key`` when it is a JSON string, else null."""
    v = field(event, key)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def scalar_text_field(event: Column, key: str) -> Column:
    """A JSON string as is, a number or boolean as its JSON text, else null."""
    return scalar_text_of(field(event, key))


def scalar_text_of(v: Column) -> Column:
    """A variant string as is, a number or boolean as its JSON text, else null."""
    schema = F.schema_of_variant(v)
    return (F.when(schema == "STRING", F.variant_get(v, "$", "string"))
            .when(schema.startswith("OBJECT") | schema.startswith("ARRAY") | (schema == "VOID"),
                  F.lit(None).cast("string"))
            .otherwise(F.to_json(v)))


def boolean_field(event: Column, key: str) -> Column:
    """Top-level value of ``key`` when it is a JSON boolean, else null."""
    v = field(event, key)
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def integer_or_digits(v: Column) -> Column:
    """A JSON integer, or a string of ASCII digits with an optional leading '-', as bigint.

    Anything else, or a value outside the bigint range, is null.
    """
    schema = F.schema_of_variant(v)
    as_text = F.variant_get(v, "$", "string")
    digits = as_text.rlike(r"\A-?[0-9]+\z")
    # Digit strings go through decimal(38,0) so that out-of-range values become
    # null instead of failing the job; longer strings cannot fit a bigint anyway.
    short = F.length(F.ltrim(as_text, F.lit("-0"))) <= 19
    from_text = F.when(digits & short, as_text.try_cast("decimal(38,0)").try_cast("bigint"))
    return (F.when(schema == "BIGINT", F.variant_get(v, "$", "bigint"))
            .when(schema == "STRING", from_text))


def time_stamp_field(event: Column) -> Column:
    return integer_or_digits(field(event, "time_stamp"))


def with_defaults(text: Column, event: Column,
                  defaults: list[tuple[str, str]] | None = None) -> tuple[Column, Column]:
    """The event text with absent default keys added, and the sorted list of added keys.

    Only absent top-level keys are filled; a present key keeps its value even
    when it is null, false or "". The original text is kept byte for byte, so
    values, number spelling and key order survive.
    """
    body = strip_json_space(text)
    defaults = EVENT_DEFAULTS if defaults is None else defaults
    absent = [(k, v, field(event, k).isNull()) for k, v in defaults]
    if not absent:
        return body, F.array().cast("array<string>")
    additions = F.concat_ws(",", *[F.when(a, F.lit(_json.dumps(k) + ":" + v)) for k, v, a in absent])
    rest = F.substring(body, 2, 1 << 30)
    empty_object = F.ltrim(rest, F.lit(JSON_SPACE)).startswith("}")
    filled = F.when(additions == "", body).otherwise(
        F.concat(F.lit("{"), additions, F.when(empty_object, F.lit("")).otherwise(F.lit(",")), rest))
    added = F.array_compact(F.array(*[F.when(a, F.lit(k)) for k, _, a in sorted(absent)]))
    return filled, added
