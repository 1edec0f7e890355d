"""Laws that tie the jobs together, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.operators import quality
from shopstar.plans import reports, warehouse
from shopstar.sources.tables import read_sources


@pytest.fixture(params=["sf001", "odd"])
def src(spark, request):
    return read_sources(spark, request.getfixturevalue(request.param))


def test_revenue_through_full_calendar_equals_straight_revenue(src):
    orders = src["shop_orders"]
    through = reports.revenue_by_calendar_month(orders, warehouse.dim_calendar(orders)).collect()
    straight = reports.revenue_by_month(orders.where(F.col("created_at").isNotNull())).collect()
    assert [tuple(r) for r in through] == [tuple(r) for r in straight]


def test_sales_plus_returns_is_all_item_revenue(src):
    items, orders, refunds = src["order_items"], src["shop_orders"], src["order_item_refunds"]
    sales = warehouse.fact_sales(items, orders, refunds).agg(F.sum("revenue")).first()[0] or 0
    lost = warehouse.fact_returns(refunds, items, orders).agg(F.sum("lost_revenue")).first()[0] or 0
    total = items.join(orders.select("order_id"), "order_id", "left_semi").agg(F.sum("price_usd")).first()[0]
    assert sales + lost == total


def test_repairs_hold_and_are_idempotent(src):
    pv, sessions, orders = src["website_pageviews"], src["website_sessions"], src["shop_orders"]
    repaired = quality.delete_orphans(pv, sessions, "website_session_id")
    assert quality.check_foreign_key(repaired, sessions, "website_session_id").first()[0] == 0
    assert repaired.count() == quality.delete_orphans(repaired, sessions, "website_session_id").count()
    once = sorted(tuple(r) for r in quality.backfill_session_id(orders, sessions).collect())
    twice = sorted(tuple(r) for r in quality.backfill_session_id(quality.backfill_session_id(orders, sessions), sessions).collect())
    assert once == twice
    assert len(once) == orders.count()


def test_purchases_fact_key_is_unique_and_counts_items(src):
    items, orders = src["order_items"], src["shop_orders"]
    fact = warehouse.fact_purchased_items(items, orders)
    assert quality.check_primary_key(fact, ["order_id", "product_id"]).count() == 0
    assert fact.agg(F.sum("items_purchased")).first()[0] == quality.join_row_count(items, orders, "order_id").first()[0]


def test_dim_date_append_adds_nothing_twice(src):
    orders = src["shop_orders"]
    d = warehouse.dim_date(orders)
    again = warehouse.append_new_keys(d, warehouse.dim_date(orders), ["date"])
    assert again.count() == d.count()
