"""Direct tests of generic operators with small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import quality
from shopstar.operators.keys import next_key
from shopstar.plans import incremental, warehouse
from shopstar.session import run_dir
from shopstar.sources import store
from shopstar.sources.tables import read_sources, read_table


def test_conform_schema_retypes_and_adds_missing_columns(spark):
    raw = spark.createDataFrame([("7", "2024-01-01 10:00:00", 1.5), (None, None, None)], "order_id string, created_at string, price_usd double")
    out = quality.conform_schema(raw, schemas.SHOP_ORDERS)
    assert out.schema == schemas.SHOP_ORDERS
    rows = out.orderBy(F.asc_nulls_last("order_id")).collect()
    assert rows[0].order_id == 7 and rows[0].created_at == dt.datetime(2024, 1, 1, 10) and rows[0].price_usd == D("1.5")
    assert rows[1].order_id is None and rows[1].created_at is None and rows[1].items_purchased is None


@pytest.mark.parametrize("values", [("x", None, None), ("7.5", None, None), (None, "bad", None), (None, None, 1.005), (None, None, 1e9)])
def test_conform_schema_never_loses_a_value(spark, values):
    raw = spark.createDataFrame([values], "order_id string, created_at string, price_usd double")
    with pytest.raises(Exception, match="is no "):
        quality.conform_schema(raw, schemas.SHOP_ORDERS).collect()


def test_append_rows_fills_missing_columns(spark):
    path = f"{run_dir(spark, 'append-missing')}/t"
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(path)
    store.append_rows(spark, spark.createDataFrame([(2,)], "k long"), path, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, None)]


def test_next_key(spark):
    assert next_key(None, "id") == 1
    assert next_key(spark.createDataFrame([], "id long"), "id") == 1
    assert next_key(spark.createDataFrame([(3,), (7,)], "id long"), "id") == 8


def test_dim_user_billing_option(spark, sf001):
    users = read_table(spark, sf001, "users")
    plain = warehouse.dim_user(users)
    billed = warehouse.dim_user(users, with_billing=True)
    assert plain.where(F.col("billing_country").isNotNull()).count() == 0
    assert billed.count() == plain.count()
    assert billed.where(F.col("billing_country").isNotNull()).count() > 0


def test_refresh_as_a_dataframe_equals_full_rebuild(spark, odd):
    src = read_sources(spark, odd)
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    names = ("shop_orders", "order_items", "order_item_refunds")
    old = {n: src[n].where(F.col("created_at") < cut) for n in names}
    new = {n: src[n].where(F.col("created_at") >= cut) for n in names}
    existing = warehouse.fact_sales(old["order_items"], old["shop_orders"], old["order_item_refunds"])
    refreshed = incremental.refresh_fact_sales(
        existing, src["shop_orders"], src["order_items"], src["order_item_refunds"],
        new["shop_orders"], new["order_items"], new["order_item_refunds"],
    )
    full = warehouse.fact_sales(src["order_items"], src["shop_orders"], src["order_item_refunds"])
    assert Counter(tuple(r) for r in refreshed.collect()) == Counter(tuple(r) for r in full.select(*refreshed.columns).collect())


def test_purchases_fact_with_date_only_order_date(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2024, 3, 5, 17, 30), None, None, None, 1, D("9.00"), None)], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([(10, dt.datetime(2024, 3, 5, 17, 30), 1, 5, D("9.00"), None)], schemas.ORDER_ITEMS)
    row = warehouse.fact_purchased_items(items, orders, date_only=True).first()
    assert row.order_date == dt.date(2024, 3, 5) and row.cogs_usd is None and row.items_purchased == 1
