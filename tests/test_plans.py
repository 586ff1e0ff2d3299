"""Physical-plan checks: range joins are hash joins and the event path stays in the JVM."""

import os

import pytest

from lapidary.plans import analytics, geography, history, messages, profiles, warehouse

# Batch jobs whose plans are checked; search terms use the one Python step (Unicode normalisation).
JOBS = [
    profiles.latest_five_per_device, messages.enrich_country, messages.enrich_geo_attributes,
    messages.parse_typed_events, messages.country_hourly_traffic, messages.multi_country_devices,
    messages.co_viewed_products, messages.device_clock_skew, messages.approx_top_viewed_products,
    warehouse.log_detail_table, warehouse.cart_table, warehouse.option_alloy_table,
    analytics.device_sessions, analytics.daily_funnel, analytics.utm_source_conversion,
    history.history_next_page, geography.ip_range_validation,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_nested_loops_and_no_python(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_range_join_is_a_broadcast_hash_join(spark, tiny):
    plan = plan_text(messages.enrich_country(spark, tiny))
    assert "BroadcastHashJoin" in plan


def test_message_data_is_never_sorted(spark, tiny):
    assert "SortAggregate" not in plan_text(messages.enrich_country(spark, tiny))


def test_newest_five_limits_before_the_shuffle(spark, tiny):
    plan = plan_text(profiles.latest_five_per_device(spark, tiny))
    assert plan.count("WindowGroupLimit") >= 2
    # Only the events that stay are looked up: the range join comes above the limit.
    assert plan.index("_r_bucket") < plan.index("WindowGroupLimit")
