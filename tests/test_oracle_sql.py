"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from lapidary.plans import analytics as A
from lapidary.plans import history as H
from lapidary.plans import messages as M
from lapidary.plans import stored_profiles as S
from lapidary.plans import warehouse as W

CASES = {
    "weekly_product_sales": (A.weekly_product_sales, A.WEEKLY_PRODUCT_SALES_SQL),
    "recommendation_assisted_sales": (A.recommendation_assisted_sales, A.RECOMMENDATION_ASSISTED_SALES_SQL),
    "device_retention_weekly": (A.device_retention_weekly, A.DEVICE_RETENTION_WEEKLY_SQL),
    "session_next_steps": (A.session_next_steps, A.SESSION_NEXT_STEPS_SQL),
    "weekly_event_counts": (A.weekly_event_counts, A.WEEKLY_EVENT_COUNTS_SQL),
    "referrer_host_traffic": (A.referrer_host_traffic, A.REFERRER_HOST_TRAFFIC_SQL),
    "device_activity_summary": (A.device_activity_summary, A.DEVICE_ACTIVITY_SUMMARY_SQL),
    "new_vs_returning_devices": (A.new_vs_returning_devices, A.NEW_VS_RETURNING_DEVICES_SQL),
    "top_search_terms": (A.top_search_terms, A.TOP_SEARCH_TERMS_SQL),
    "option_value_popularity": (A.option_value_popularity, A.OPTION_VALUE_POPULARITY_SQL),
    "recommendation_click_through": (A.recommendation_click_through, A.RECOMMENDATION_CLICK_THROUGH_SQL),
    "recommendation_position_ctr": (A.recommendation_position_ctr, A.RECOMMENDATION_POSITION_CTR_SQL),
    "daily_funnel": (A.daily_funnel, A.DAILY_FUNNEL_SQL),
    "daily_store_revenue": (A.daily_store_revenue, A.DAILY_STORE_REVENUE_SQL),
    "cart_product_pairs": (A.cart_product_pairs, A.CART_PRODUCT_PAIRS_SQL),
    "product_view_to_cart_rate": (A.product_view_to_cart_rate, A.PRODUCT_VIEW_TO_CART_RATE_SQL),
    "utm_source_conversion": (A.utm_source_conversion, A.UTM_SOURCE_CONVERSION_SQL),
    "device_sessions": (A.device_sessions, A.DEVICE_SESSIONS_SQL),
    "session_conversion_rate": (A.session_conversion_rate, A.SESSION_CONVERSION_RATE_SQL),
    "cart_abandonment": (A.cart_abandonment, A.CART_ABANDONMENT_SQL),
    "product_table": (W.product_table, W.PRODUCT_TABLE_SQL),
    "option_table": (W.option_table, W.OPTION_TABLE_SQL),
    "product_option_table": (W.product_option_table, W.PRODUCT_OPTION_TABLE_SQL),
    "history_next_page": (H.history_next_page, H.HISTORY_NEXT_PAGE_SQL),
    "history_duplicate_events": (H.history_duplicate_events, H.HISTORY_DUPLICATE_EVENTS_SQL),
    "duplicate_device_profiles": (S.duplicate_device_profiles, S.DUPLICATE_DEVICE_PROFILES_SQL),
    "compact_duplicate_profiles": (S.compact_duplicate_profiles, S.COMPACT_DUPLICATE_PROFILES_SQL),
    "late_delivery_report": (M.late_delivery_report, M.LATE_DELIVERY_REPORT_SQL),
    "redelivered_messages": (M.redelivered_messages, M.REDELIVERED_MESSAGES_SQL),
    "republished_duplicates": (M.republished_duplicates, M.REPUBLISHED_DUPLICATES_SQL),
}

TABLES = ["messages", "envelopes", "event_log", "device_profiles", "ip_ranges"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    cols, want = duck(tables_dir, sql)
    df = job(spark, tables_dir)
    assert df.columns == cols
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
