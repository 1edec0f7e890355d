"""Hand-made rows for the traps in the warehouse semantics. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import quality
from shopstar.operators.keys import add_surrogate_key
from shopstar.plans import reports, warehouse

T = dt.datetime


def _orders(spark, rows):
    """rows: (order_id, created_at, user_id, session_id, product_id, items, price, cogs)."""
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def test_orphans_keep_null_keys(spark):
    child = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "website_pageview_id long, website_session_id long")
    parent = spark.createDataFrame([(1,)], "website_session_id long")
    assert [r[0] for r in quality.orphan_keys(child, parent, "website_session_id").collect()] == [2]
    kept = sorted(r.website_pageview_id for r in quality.delete_orphans(child, parent, "website_session_id").collect())
    assert kept == [1, 3]
    again = quality.delete_orphans(quality.delete_orphans(child, parent, "website_session_id"), parent, "website_session_id")
    assert again.count() == 2
    assert quality.check_foreign_key(child, parent, "website_session_id").first()[0] == 1


def test_backfill_takes_lowest_session_and_fan_out_count(spark):
    sessions = spark.createDataFrame(
        [(7, T(2024, 1, 1), 100, 0, None, None, None, "mobile", None), (3, T(2024, 1, 2), 100, 1, None, None, None, "desktop", None)],
        schemas.WEBSITE_SESSIONS,
    )
    orders = _orders(
        spark,
        [(1, T(2024, 1, 3), 100, None, None, 1, D("10.00"), None), (2, T(2024, 1, 3), 100, 7, None, 1, D("10.00"), None)],
    )
    filled = {r.order_id: r.website_session_id for r in quality.backfill_session_id(orders, sessions).collect()}
    assert filled == {1: 3, 2: 7}
    assert quality.count_unattributed_orders(orders, sessions).first()[0] == 2
    assert quality.count_unattributed_orders(orders, sessions, fan_out=False).first()[0] == 1
    assert quality.backfill_session_id(quality.backfill_session_id(orders, sessions), sessions).collect() == (
        quality.backfill_session_id(orders, sessions).collect()
    )
    # A buyer with sessions on two devices counts the order under both.
    by_device = {r.device_type: r.number_of_orders for r in reports.orders_by_device(sessions, orders).collect()}
    assert by_device == {"mobile": 2, "desktop": 2}
    own = {r.device_type: r.number_of_orders for r in reports.orders_by_device(sessions, orders, via="website_session_id").collect()}
    assert own == {"mobile": 1}


def test_yoy_across_a_gap_and_zero_previous(spark):
    orders = _orders(
        spark,
        [
            (1, T(2020, 5, 1), 1, None, None, 1, D("100.00"), None),
            (2, T(2021, 5, 1), 1, None, None, 1, D("0.00"), None),
            (3, T(2023, 5, 1), 1, None, None, 1, D("50.00"), None),
        ],
    )
    rows = reports.revenue_yoy(orders, warehouse.dim_date(orders)).collect()
    assert [r.yoy_change for r in rows] == [None, D("-100.00"), D("50.00")]
    assert [r.yoy_percentage_change for r in rows] == [None, D("-100.00"), None]


def test_means_count_null_cost_and_profit_skips_it(spark):
    orders = _orders(
        spark,
        [
            (1, T(2022, 3, 1), 1, None, None, 1, D("10.00"), D("10.00")),
            (2, T(2022, 3, 2), 1, None, None, 1, D("10.00"), None),
            (3, T(2022, 3, 3), 1, None, None, 1, D("10.00"), D("10.00")),
        ],
    )
    row = reports.monthly_averages(orders).first()
    assert row.avg_cogs == D("6.666667") and row.avg_revenue == D("10.000000")
    users = spark.createDataFrame([(1, "A", "B", None, "C", "S", "X")], schemas.USERS)
    two = orders.where("order_id <= 2").withColumn(
        "cogs_usd", F.when(F.col("order_id") == 1, F.lit(D("4.00")).cast("decimal(10,2)")).otherwise(F.col("cogs_usd"))
    )
    r = reports.sales_profit_by_region(two, users).first()
    assert (r.total_sales, r.total_profit) == (D("20.00"), D("6.00"))


def test_weighted_and_plain_spend(spark):
    orders = _orders(spark, [(1, T(2022, 3, 1), 1, None, None, 2, D("30.00"), None)])
    users = spark.createDataFrame([(1, "A", "B", None, None, None, None)] * 2, schemas.USERS)
    assert reports.top_customers_weighted(orders, users).first().total_spent == D("60.00")
    assert reports.top_customers(orders).first().total_spent == D("30.00")


def test_mode_one_weeks(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    from shopstar.functions.dates import week_monday_first

    assert [r[0] for r in days.select(week_monday_first(F.col("d"))).collect()] == [0, 0, 53]


def test_purchasing_cities_month_range(spark):
    users = spark.createDataFrame(
        [(1, "A", "B", None, "Early", None, None), (2, "C", "D", None, "Late", None, None)], schemas.USERS
    )
    orders = _orders(
        spark,
        [
            (1, T(2024, 3, 31, 0, 0), 1, None, None, 1, D("1.00"), None),
            (2, T(2024, 3, 31, 10, 0), 2, None, None, 1, D("1.00"), None),
        ],
    )
    assert [r[0] for r in reports.purchasing_cities(users, orders).collect()] == ["Early"]
    assert sorted(r[0] for r in reports.purchasing_cities(users, orders, whole_last_day=True).collect()) == ["Early", "Late"]


def test_weekday_orders(spark):
    refunds = spark.createDataFrame(
        [(1, T(2021, 3, 7, 9), 10, 1, None), (2, T(2021, 3, 8, 9), 11, 1, None)], schemas.ORDER_ITEM_REFUNDS
    )
    assert [r[0] for r in reports.refunds_by_weekday(refunds).collect()] == ["Sunday", "Monday"]
    items = spark.createDataFrame(
        [(10, T(2022, 6, 5, 9), 1, 5, D("1.00"), None), (11, T(2022, 6, 6, 9), 1, 5, D("1.00"), None)], schemas.ORDER_ITEMS
    )
    returns = warehouse.fact_returned_items(items)
    assert [r[0] for r in reports.returns_by_weekday(returns).collect()] == ["Monday", "Sunday"]


def test_order_detail_fans_out(spark):
    orders = _orders(spark, [(1, T(2022, 3, 1), 1, 50, 5, 2, D("30.00"), None)])
    users = spark.createDataFrame([(1, "A", "B", None, None, None, None)], schemas.USERS)
    sessions = spark.createDataFrame([(50, T(2022, 3, 1), 1, 0, None, None, None, "mobile", None)], schemas.WEBSITE_SESSIONS)
    pageviews = spark.createDataFrame(
        [(i, T(2022, 3, 1), 50, f"/p{i}") for i in range(3)] + [(0, T(2022, 3, 1), 50, "/p0")], schemas.WEBSITE_PAGEVIEWS
    )
    products = spark.createDataFrame([(5, "Thing", T(2020, 1, 1))], schemas.PRODUCTS)
    items = spark.createDataFrame(
        [(10, T(2022, 3, 1), 1, 5, D("15.00"), None), (11, T(2022, 3, 1), 1, 5, D("15.00"), None)], schemas.ORDER_ITEMS
    )
    detail = warehouse.order_detail(orders, users, sessions, pageviews, products, items)
    assert detail.count() == 6 and len(detail.columns) == 28


def test_refund_facts(spark):
    orders = _orders(spark, [(1, T(2022, 3, 1), 1, None, 5, 2, D("30.00"), None)])
    items = spark.createDataFrame(
        [(10, T(2022, 3, 1), 1, 5, D("10.00"), None), (11, T(2022, 3, 1), 1, 6, D("20.00"), D("5.00"))], schemas.ORDER_ITEMS
    )
    refunds = spark.createDataFrame(
        [(100, T(2022, 3, 9), 11, 1, "broken"), (101, T(2022, 3, 20), 11, 1, None)], schemas.ORDER_ITEM_REFUNDS
    )
    assert warehouse.fact_returned_items(items).count() == 2
    assert warehouse.fact_refunded_items(refunds, items).count() == 2
    sales = warehouse.fact_sales(items, orders, refunds).collect()
    returns = warehouse.fact_returns(refunds, items, orders).collect()
    assert len(sales) == 1 and sales[0].product_id == 5
    assert len(returns) == 1 and returns[0].date == dt.date(2022, 3, 9) and returns[0].items_returned == 1
    assert sales[0].revenue + returns[0].lost_revenue == D("30.00")


def test_names_merge_and_ties_go_to_earlier_dates(spark):
    products = spark.createDataFrame([(5, "Same", T(2020, 1, 1)), (6, "Same", T(2020, 1, 1)), (7, "Other", T(2020, 1, 1))], schemas.PRODUCTS)
    items = spark.createDataFrame(
        [(10, T(2022, 3, 1), 1, 5, D("1.00"), None), (11, T(2022, 3, 1), 1, 6, D("2.00"), None), (12, T(2022, 3, 1), 1, 7, D("9.00"), None)],
        schemas.ORDER_ITEMS,
    )
    top = reports.top_returned_products(warehouse.fact_returned_items(items), products).collect()
    assert (top[0].product_name, top[0].total_items_returned, top[0].lost_revenue) == ("Same", 2, D("3.00"))
    refunds = spark.createDataFrame(
        [(i, T(2022, 3, d, 9), 10, 1, None) for i, d in ((1, 5), (2, 3), (3, 4))], schemas.ORDER_ITEM_REFUNDS
    )
    assert [r.return_date for r in reports.top_return_dates(refunds).collect()] == [dt.date(2022, 3, 3), dt.date(2022, 3, 4)]


def test_surrogate_key_ignores_input_split(spark):
    rows = [(i % 97, f"u{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v string")
    one = sorted(tuple(r) for r in add_surrogate_key(df.coalesce(1), "id", ["k"]).collect())
    many = sorted(tuple(r) for r in add_surrogate_key(df.repartition(7), "id", ["k"], num_partitions=5).collect())
    assert one == many
    assert [r[0] for r in one] == list(range(1, 501)) or sorted(r[0] for r in one) == list(range(1, 501))
    ordered = sorted(one, key=lambda r: r[0])
    assert [r[1] for r in ordered] == sorted(r[1] for r in ordered)
    assert [r[0] for r in add_surrogate_key(df, "id", ["k"], start=1001).select("id").orderBy("id").collect()][:2] == [1001, 1002]


def test_not_in_semantics_of_orphans(spark):
    child = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "website_pageview_id long, website_session_id long")
    key = "website_session_id"
    parent_1 = spark.createDataFrame([(1,)], "website_session_id long")
    parent_null = spark.createDataFrame([(1,), (None,)], "website_session_id long")
    parent_empty = spark.createDataFrame([], "website_session_id long")

    def orphans(parent):
        return sorted((r[0] for r in quality.orphan_keys(child, parent, key, null_aware=True).collect()), key=str)

    def kept(parent):
        return sorted(r[0] for r in quality.delete_orphans(child, parent, key, null_aware=True).collect())

    assert orphans(parent_1) == [2] and kept(parent_1) == [1, 3]
    assert orphans(parent_null) == [] and kept(parent_null) == [1, 2, 3]
    assert orphans(parent_empty) == sorted([1, 2, None], key=str) and kept(parent_empty) == []


def test_first_page_only_options(spark):
    pageviews = spark.createDataFrame(
        [(2, T(2022, 1, 1, 9), 50, "/home"), (1, T(2022, 1, 1, 9), 50, "/lander"), (3, T(2022, 1, 1, 10), 50, "/cart"),
         (4, T(2022, 1, 2, 9), 60, "/home")],
        schemas.WEBSITE_PAGEVIEWS,
    )
    first = {r.website_session_id: r.pageview_url for r in warehouse.first_pageviews(pageviews).collect()}
    assert first == {50: "/lander", 60: "/home"}
    assert warehouse.dim_landing_page(pageviews, first_only=True).count() == 2
    orders = _orders(spark, [(1, T(2022, 1, 1, 11), 1, 50, None, 1, D("1.00"), None)])
    assert {r.pageview_url for r in reports.orders_by_page(pageviews, orders).collect()} == {"/home", "/lander", "/cart"}
    assert [r.pageview_url for r in reports.orders_by_page(pageviews, orders, first_only=True).collect()] == ["/lander"]


def test_session_sample_with_a_hot_key(spark):
    left = spark.createDataFrame([(1,), (1,), (1,), (None,), (5,)], "website_session_id long")
    right = spark.createDataFrame([(1,)] * 50 + [(7,)], "website_session_id long")
    got = [tuple(r) for r in quality.join_key_sample(left, right, "website_session_id").collect()]
    assert got == [(1, 1)] * 10
    few = [tuple(r) for r in quality.join_key_sample(left, right.where("website_session_id = 7"), "website_session_id").collect()]
    assert few == [(1, None)] * 3 + [(5, None), (None, None)]


def test_schema_validation_types_and_lengths(spark):
    # A made-up session row with a non-numeric id and a 13-character source.
    sessions = spark.createDataFrame(
        [("x1", "2024-01-01 00:00:00", "5", "0", "thirteen-char", None, None, "mobile", None),
         ("7", "2024-01-01 00:00:00", "5", "0", "ok", None, None, "mobile", None)],
        ",".join(f"{f.name} string" for f in schemas.WEBSITE_SESSIONS.fields),
    )
    rows = {(r.column_name, r.rule): r.n_bad for r in quality.validate_schema({"website_sessions": sessions}, with_types=True).collect()}
    assert rows[("website_session_id", "type")] == 1
    assert rows[("utm_source", "length")] == 1
    assert rows[("website_session_id", "not_null")] == 0
    assert rows[("created_at", "type")] == 0
    default = quality.validate_schema({"website_sessions": sessions}).collect()
    assert {r.rule for r in default} == {"not_null", "length"}


def test_slice_fact_joins_only_needed_dimensions(spark):
    fact = spark.createDataFrame(
        [(dt.date(2022, 1, 1), 5, 1, 2, D("10.00")), (dt.date(2022, 1, 2), 5, 2, 1, D("5.00")),
         (dt.date(2023, 1, 1), 6, 1, 4, D("7.00"))],
        "date date, product_id long, user_id long, items_sold long, revenue decimal(20,2)",
    )
    products = spark.createDataFrame([(5, "Lamp"), (6, "Chair")], "product_id long, product_name string")
    users = spark.createDataFrame([(1, "Estelland"), (2, "Norvania")], "user_id long, billing_country string")
    out = reports.slice_fact(
        fact,
        {"product": (products, "product_id"), "user": (users, "user_id")},
        by=["product_name"],
        measures={"items_sold": "items_sold", "revenue": "revenue"},
        where="items_sold >= 2",
    )
    assert [tuple(r) for r in out.collect()] == [("Chair", 4, D("7.00")), ("Lamp", 2, D("10.00"))]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "billing_country" not in plan
    by_country = reports.slice_fact(
        fact, {"product": (products, "product_id"), "user": (users, "user_id")}, ["billing_country"],
        {"revenue": "revenue"}, where="product_name = 'Lamp'",
    )
    assert [tuple(r) for r in by_country.collect()] == [("Estelland", D("10.00")), ("Norvania", D("5.00"))]
