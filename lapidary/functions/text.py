"""Typed readings of the shop's text fields, as column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Valid epoch seconds for event times: 2000-01-01 to 2099-12-31 (UTC).
# Millisecond values fall outside and are left out.
MIN_EPOCH_SECONDS = 946684800
MAX_EPOCH_SECONDS = 4102444799

_ID = r"\A[0-9]{1,18}\z"
_PRICE = r"\A[0-9]+(\.[0-9]{1,2})?\z"
_LOCAL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_API_VERSION = r"\A[0-9]+(\.[0-9]+)?\z"


def id_bigint(text: Column) -> Column:
    """An id text of 1 to 18 ASCII digits as bigint, else null."""
    return F.when(text.rlike(_ID), text.cast("bigint"))


def price_decimal(text: Column) -> Column:
    """ASCII digits with an optional '.' and one or two digits, as decimal(18,2), else null.

    No locale is assumed, so '1,234.50' and '1.234,50' are null.
    """
    return F.when(text.rlike(_PRICE), text.try_cast("decimal(18,2)"))


def local_time(text: Column) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' calendar time as timestamp_ntz, else null."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(text.rlike(_LOCAL_TIME), parsed.cast("timestamp_ntz"))


def api_version_double(text: Column) -> Column:
    """ASCII digits with at most one '.' between digits, as double, else null."""
    return F.when(text.rlike(_API_VERSION), text.cast("double"))


def flag_boolean(text: Column) -> Column:
    """'true' is true, 'false' is false, anything else null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def valid_epoch(ts: Column) -> Column:
    return ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def url_host(url: Column) -> Column:
    """Host of a URL: after the first '://' up to '/', '?', '#', ':' or the end, lower-cased.

    Null when the URL is null, has no '://' or the host part is empty.
    """
    at = F.instr(url, "://")
    after = F.substring(url, at + 3, F.lit(1 << 30))
    has_scheme = at > 0
    host = F.lower(F.regexp_extract(after, r"\A([^/?#:]*)", 1))
    return F.when(has_scheme & (host != ""), host)


@F.pandas_udf(T.StringType())
def normalize_term(text: pd.Series) -> pd.Series:
    """Search term in Unicode NFC, lower-cased, trimmed, inner white-space runs made one space.

    Spark has no Unicode normalisation, so this one step runs in Python over
    Arrow batches; empty results are null.
    """
    def one(s):
        if s is None:
            return None
        term = " ".join(unicodedata.normalize("NFC", s).lower().split())
        return term or None
    return text.map(one)
