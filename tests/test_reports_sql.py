"""Every report and build with a SQL statement of its result is compared with that SQL."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import report_sql

from .compare import assert_same_rows
from .conftest import duck_for

# (job, SQL of its expected result, whether the row order is part of the result)
CASES = [
    ("build_dim_date", report_sql.BUILD_DIM_DATE, False),
    ("build_dim_calendar", report_sql.BUILD_DIM_CALENDAR, False),
    ("build_dim_product", report_sql.BUILD_DIM_PRODUCT, False),
    ("build_dim_user", report_sql.BUILD_DIM_USER, False),
    ("build_dim_landing_page", report_sql.BUILD_DIM_LANDING_PAGE, False),
    ("build_dim_landing_page_utm", report_sql.BUILD_DIM_LANDING_PAGE_UTM, False),
    ("build_fact_purchased_items", report_sql.BUILD_FACT_PURCHASED_ITEMS, False),
    ("build_fact_returned_items", report_sql.BUILD_FACT_RETURNED_ITEMS, False),
    ("build_fact_refunded_items", report_sql.BUILD_FACT_REFUNDED_ITEMS, False),
    ("build_fact_sales", report_sql.BUILD_FACT_SALES, False),
    ("build_fact_returns", report_sql.BUILD_FACT_RETURNS, False),
    ("revenue_by_calendar_month", report_sql.REVENUE_BY_CALENDAR_MONTH, True),
    ("revenue_yoy", report_sql.REVENUE_YOY, True),
    ("sales_profit_by_region", report_sql.SALES_PROFIT_BY_REGION, False),
    ("top_return_dates", report_sql.TOP_RETURN_DATES, True),
    ("sales_trend", report_sql.SALES_TREND, True),
    ("top_customers_weighted", report_sql.TOP_CUSTOMERS_WEIGHTED, True),
    ("refunds_by_weekday", report_sql.REFUNDS_BY_WEEKDAY, True),
    ("product_averages_weighted", report_sql.PRODUCT_AVERAGES_WEIGHTED, True),
    ("monthly_avg_revenue_weighted", report_sql.MONTHLY_AVG_REVENUE_WEIGHTED, True),
    ("daily_purchases", report_sql.DAILY_PURCHASES, True),
    ("daily_purchases_by_city", report_sql.DAILY_PURCHASES_BY_CITY, True),
    ("orders_by_page", report_sql.ORDERS_BY_PAGE, True),
    ("orders_by_device", report_sql.ORDERS_BY_DEVICE, True),
    ("revenue_by_month", report_sql.REVENUE_BY_MONTH, True),
    ("revenue_change", report_sql.REVENUE_CHANGE, True),
    ("sales_profit_by_state", report_sql.SALES_PROFIT_BY_STATE, False),
    ("top_returned_products", report_sql.TOP_RETURNED_PRODUCTS, True),
    ("sales_by_year_month", report_sql.SALES_BY_YEAR_MONTH, True),
    ("top_customers", report_sql.TOP_CUSTOMERS, True),
    ("returns_by_weekday", report_sql.RETURNS_BY_WEEKDAY, True),
    ("product_averages", report_sql.PRODUCT_AVERAGES, True),
    ("monthly_averages", report_sql.MONTHLY_AVERAGES, True),
    ("purchasing_cities", report_sql.PURCHASING_CITIES, False),
    ("orders_by_page_campaign", report_sql.ORDERS_BY_PAGE_CAMPAIGN, False),
    ("product_sales_by_device", report_sql.PRODUCT_SALES_BY_DEVICE, False),
    ("revenue_yoy_by_region", report_sql.REVENUE_YOY_BY_REGION, False),
    ("product_revenue_by_quarter", report_sql.PRODUCT_REVENUE_BY_QUARTER, False),
    ("top_refunded_products_in_month", report_sql.TOP_REFUNDED_PRODUCTS_IN_MONTH, True),
    ("orders_by_campaign", report_sql.ORDERS_BY_CAMPAIGN, False),
    ("campaign_device_performance", report_sql.CAMPAIGN_DEVICE_PERFORMANCE, False),
    ("returns_by_product_user", report_sql.RETURNS_BY_PRODUCT_USER, False),
    ("order_detail_extract", report_sql.ORDER_DETAIL_EXTRACT, False),
    ("slice_fact", report_sql.SLICE_FACT, True),
    ("build_sales_returns_cube", report_sql.BUILD_SALES_RETURNS_CUBE, False),
    ("orders_by_device_own_session", report_sql.ORDERS_BY_DEVICE_OWN_SESSION, True),
    ("orders_by_first_page", report_sql.ORDERS_BY_FIRST_PAGE, True),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_fixture, name, sql, ordered):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck_for(folder), sql, ordered=ordered)
