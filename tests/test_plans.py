"""Physical plans: no Python evaluation, no cartesian products, month filters reach the scan."""

from __future__ import annotations

import pytest

from shopstar import jobs

LAZY_JOBS = [
    "revenue_by_calendar_month", "revenue_yoy", "sales_profit_by_region", "top_return_dates", "sales_trend",
    "top_customers_weighted", "refunds_by_weekday", "product_averages_weighted", "monthly_avg_revenue_weighted",
    "daily_purchases", "daily_purchases_by_city", "orders_by_page", "orders_by_device", "revenue_by_month",
    "revenue_change", "sales_profit_by_state", "top_returned_products", "top_customers", "returns_by_weekday",
    "product_averages", "monthly_averages", "purchasing_cities", "orders_by_page_campaign",
    "product_sales_by_device", "revenue_yoy_by_region", "product_revenue_by_quarter",
    "top_refunded_products_in_month", "orders_by_campaign", "campaign_device_performance",
    "returns_by_product_user", "build_dim_date", "build_dim_landing_page", "build_fact_sales",
    "build_fact_returns", "build_fact_purchased_items", "order_detail_extract", "validate_source_schema",
    "check_primary_keys", "check_foreign_keys", "landing_page_performance", "checkout_funnel_by_month",
    "refund_rate_by_product", "customer_value_summary", "approx_orders_by_page", "revenue_forecast",
    "conversion_by_month", "cohort_retention", "orders_by_first_page", "orders_by_device_own_session",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize("name", ["daily_purchases", "daily_purchases_by_city", "refunds_by_weekday"])
def test_month_filter_is_pushed_to_the_scan(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(jobs.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.revenue_by_month(spark, sf001))
    assert "ReadSchema: struct<created_at:timestamp_ntz,price_usd:decimal(10,2)>" in plan
