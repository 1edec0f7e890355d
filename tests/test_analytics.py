"""Analytics jobs: exact ones against SQL of their expected results, approximate ones against exact counts."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import analytics, analytics_sql

from .compare import assert_same_rows
from .conftest import duck_for

EXACT = [
    ("landing_page_performance", analytics_sql.LANDING_PAGE_PERFORMANCE),
    ("checkout_funnel_by_month", analytics_sql.CHECKOUT_FUNNEL_BY_MONTH),
    ("refund_rate_by_product", analytics_sql.REFUND_RATE_BY_PRODUCT),
    ("customer_value_summary", analytics_sql.CUSTOMER_VALUE_SUMMARY),
    ("conversion_by_month", analytics_sql.CONVERSION_BY_MONTH),
    ("cohort_retention", analytics_sql.COHORT_RETENTION),
    ("page_flow", analytics_sql.PAGE_FLOW),
    ("split_sessions_into_visits", analytics_sql.SPLIT_SESSIONS_INTO_VISITS),
    ("products_bought_together", analytics_sql.PRODUCTS_BOUGHT_TOGETHER),
    ("reconcile_orders_with_items", analytics_sql.RECONCILE_ORDERS_WITH_ITEMS),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
def test_exact_analytics(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_visitors_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = dict(
        duck_for(folder)
        .execute(
            "SELECT strftime(created_at, '%Y-%m'), count(DISTINCT user_id) FROM website_sessions GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.month: r.visitors for r in jobs.approx_distinct_visitors_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_orders_by_page_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = {r.pageview_url: r.number_of_orders for r in jobs.orders_by_page(spark, folder).collect()}
    got = {r.pageview_url: r.number_of_orders for r in jobs.approx_orders_by_page(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_quantiles_are_prices_within_rank_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    prices = {}
    for year, price in duck_for(folder).execute(
        "SELECT CAST(year(created_at) AS INTEGER), price_usd FROM shop_orders WHERE price_usd IS NOT NULL"
    ).fetchall():
        prices.setdefault(year, []).append(price)
    rows = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r.year for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.year])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.year, q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.year, q, v)


def test_page_flow_of_handmade_sessions(spark):
    rows = [
        (1, "2024-01-01 10:00:00", 7, "/home?x=1"), (2, "2024-01-01 10:00:00", 7, "/home"), (2, "2024-01-01 10:00:00", 7, "/home"),
        (3, "2024-01-02 09:00:00", 7, "/cart"), (4, "2024-01-05 09:00:00", 8, "/home"), (5, "2024-01-05 09:01:00", 8, None),
        (6, "2024-01-05 09:02:00", None, "/home"),
    ]
    views = spark.createDataFrame(rows, "website_pageview_id long, at string, website_session_id long, pageview_url string")
    views = views.withColumn("created_at", views["at"].cast("timestamp_ntz"))
    got = {(r["page"], r["next_page"]): (r["views"], round(r["share"], 6)) for r in analytics.page_flow(views).collect()}
    third = round(1 / 3, 6)
    assert got == {("/home", "/home"): (1, third), ("/home", "/cart"): (1, third), ("/home", None): (1, third), ("/cart", None): (1, 1.0)}


def test_pairs_of_handmade_orders(spark):
    items = spark.createDataFrame([(1, 5), (1, 6), (1, 5), (2, 5), (2, 6), (3, 5), (4, 9)], "order_id long, product_id long")
    assert [tuple(r) for r in analytics.products_bought_together(items).collect()] == [(5, 6, 2, 3, 2, 2 * 4 / 6)]


def test_orders_that_disagree_with_their_items(spark):
    orders = spark.createDataFrame([(1, 1, "5.00"), (2, 2, "5.00"), (3, 0, "0.00"), (4, 1, "4.00")], "order_id long, items_purchased int, p string")
    orders = orders.withColumn("price_usd", orders["p"].cast("decimal(10,2)"))
    items = spark.createDataFrame([(1, 1, "5.00"), (2, 2, "5.00"), (3, 4, "5.00"), (4, 9, "1.00")], "order_item_id long, order_id long, p string")
    items = items.withColumn("price_usd", items["p"].cast("decimal(10,2)"))
    got = {r["order_id"]: (r["items_found"], str(r["difference"])) for r in analytics.reconcile_orders_with_items(orders, items).collect()}
    assert got == {2: (1, "0.00"), 4: (1, "-1.00")}
