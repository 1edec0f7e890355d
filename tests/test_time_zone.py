"""Shop times are zone-less wall-clock values: results must not depend on the session time zone."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import report_sql

from .compare import assert_same_rows
from .conftest import duck_for

CASES = [
    ("revenue_by_calendar_month", report_sql.REVENUE_BY_CALENDAR_MONTH),
    ("sales_trend", report_sql.SALES_TREND),
    ("refunds_by_weekday", report_sql.REFUNDS_BY_WEEKDAY),
    ("daily_purchases", report_sql.DAILY_PURCHASES),
    ("purchasing_cities", report_sql.PURCHASING_CITIES),
    ("build_dim_calendar", report_sql.BUILD_DIM_CALENDAR),
    ("build_fact_returns", report_sql.BUILD_FACT_RETURNS),
]


@pytest.fixture(params=["America/New_York", "Asia/Kolkata"])
def other_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_zone(spark, sf001, other_zone, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_for(sf001), sql)
