"""Inputs that once broke a load: very long fields, doubled quotes, missing or NULL keys, unstable ranges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import jobs
from shopstar.operators.keys import add_surrogate_key
from shopstar.plans import build, reports, warehouse
from shopstar.sources import csv, store
from shopstar.sources.tables import read_table


def test_csv_reader_undoubles_quotes(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,url\n1,"/a,b ""c"""\n2,plain\nx,bad\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("url", T.StringType())])
    good = csv.read_csv_typed(spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "bad"))
    assert sorted(map(tuple, good.collect())) == [(1, '/a,b "c"'), (2, "plain")]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_appends_without_some_columns_or_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    store.append_new_keys(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, ["k"])
    keys = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    assert store.append_new_keys(spark, keys, path, ["k"]) == 1
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        store.append_new_keys(spark, spark.createDataFrame([("x",)], "v string"), path, ["k"])
    with pytest.raises(store.DuplicateKeyError):
        store.append_rows(spark, spark.createDataFrame([(None, "x")], "k long, v string"), path, ["k"])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_surrogate_keys_without_exchange_reuse(spark, sf001, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        views = read_table(spark, sf001, "website_pageviews").select("pageview_url", "created_at")
        low, high, n, rows = add_surrogate_key(views, "id", ["created_at"]).agg(
            F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*")
        ).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert (low, high, n) == (1, rows, rows)


def test_slices_add_up_to_the_fact(spark, odd):
    src = {n: read_table(spark, odd, n) for n in ("order_items", "shop_orders", "order_item_refunds", "users", "products")}
    sales = warehouse.fact_sales(src["order_items"], src["shop_orders"], src["order_item_refunds"])
    users = warehouse.dim_user(src["users"], with_billing=True).select("user_id", "billing_country")
    products = warehouse.dim_product(src["products"]).select("product_id", "product_name")
    dims = {"user": (users, "user_id"), "product": (products, "product_id")}
    want = sales.agg(F.sum("revenue")).first()[0]
    for by in (["billing_country"], ["product_name"], ["product_name", "billing_country"]):
        assert reports.slice_fact(sales, dims, by, {"revenue": "revenue"}).agg(F.sum("revenue")).first()[0] == Decimal(want)


def test_month_filter_reaches_the_refund_scan(spark, sf001):
    plan = jobs.top_refunded_products_in_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at,2024-06-01" in plan


def test_one_busy_day_is_written_by_several_tasks(spark, tmp_path):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        day = spark.range(0, 400_000, 1, 16).select(F.col("id"), F.rand(1).alias("x"), F.lit("2024-11-29").cast("date").alias("date"))
        build.by_month(day, "date").write.partitionBy("month").parquet(str(tmp_path / "t"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(list((tmp_path / "t" / "month=2024-11").glob("*.parquet"))) > 1
