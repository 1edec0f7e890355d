"""The reserve for returns: exact open and refunded values, estimates that see only the past and come close."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans.reserve import reserve_error, reserve_for_returns
from shopstar.sources.tables import read_table

from .compare import norm_rows
from .conftest import duck_for

EXACT = """
WITH months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS as_of),
sold AS (
  SELECT i.created_at, i.price_usd, min(r.created_at) AS refunded_at
  FROM order_items i LEFT JOIN order_item_refunds r USING (order_item_id) GROUP BY i.order_item_id, 1, 2)
SELECT as_of, coalesce(sum(price_usd), 0)::DECIMAL(20,2), coalesce(sum(price_usd) FILTER (refunded_at >= as_of), 0)::DECIMAL(20,2)
FROM months LEFT JOIN sold ON created_at < as_of AND (refunded_at IS NULL OR refunded_at >= as_of) GROUP BY 1
"""


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_values_are_exact_and_estimates_come_close(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = jobs.estimate_reserve_for_returns(spark, folder)
    assert got.columns == ["as_of", "open_value", "expected_value", "refunded_value"] and got.count() == 37
    want = duck_for(folder).execute(EXACT).fetchall()
    assert sorted(norm_rows(got.select("as_of", "open_value", "refunded_value").collect())) == sorted(norm_rows(want))
    assert got.where("expected_value < 0 OR expected_value > open_value").isEmpty()
    assert abs(reserve_error(got).first()["error"]) < 0.3


def test_estimates_use_only_the_past(spark, sf001):
    items, refunds = (read_table(spark, sf001, t) for t in ("order_items", "order_item_refunds"))
    past = F.col("created_at") < F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    day = F.col("as_of") == F.lit(dt.date(2024, 3, 1))
    full = reserve_for_returns(items, refunds).where(day).first()
    then = reserve_for_returns(items.where(past), refunds.where(past)).where(day).first()
    assert then["expected_value"] == pytest.approx(full["expected_value"], rel=1e-9) and then["refunded_value"] == 0
    assert then["open_value"] == full["open_value"]


def test_empty_tables(spark, sf001):
    items, refunds = (read_table(spark, sf001, t).limit(0) for t in ("order_items", "order_item_refunds"))
    assert {tuple(r)[1:] for r in reserve_for_returns(items, refunds).collect()} == {(0, 0.0, 0)}
