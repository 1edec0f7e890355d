"""Reports over a made-up shop of a few rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopstar import jobs, schemas

T = dt.datetime
ROWS = {
    "users": [(1, "Ann", "A", "a@x", "Troy", "NY", "US"), (2, "Bo", "B", "b@x", "Ulm", "BW", "DE")],
    "products": [(1, "chair", T(2021, 1, 1)), (2, "desk", T(2021, 1, 1))],
    "website_sessions": [
        (11, T(2023, 12, 31, 10), 1, 0, "g", "c1", None, "mobile", None),
        (12, T(2024, 1, 2, 10), 1, 1, "g", "c1", None, "desktop", None),
        (13, T(2024, 1, 5, 10), 2, 0, None, None, None, "desktop", None),
        (14, T(2024, 2, 1, 10), 2, 1, "b", "c2", None, "mobile", None),
    ],
    "website_pageviews": [
        (101, T(2023, 12, 31, 10), 11, "/home"), (102, T(2023, 12, 31, 10, 1), 11, "/products"), (103, T(2023, 12, 31, 10, 2), 11, "/cart"),
        (104, T(2023, 12, 31, 10, 3), 11, "/thank-you"), (104, T(2023, 12, 31, 10, 3), 11, "/thank-you"),
        (105, T(2024, 1, 2, 23, 50), 12, "/home"), (106, T(2024, 1, 3, 0, 20), 12, "/cart"), (107, T(2024, 1, 3, 0, 50, 1), 12, None),
        (108, T(2024, 1, 5, 10), 13, "/lander-1"), (109, T(2024, 2, 1, 10), 14, "/home"), (110, T(2024, 2, 1, 10), None, "/home"),
    ],
    "shop_orders": [
        (21, T(2023, 12, 31, 11), 1, 11, 1, 2, D(30), D(10)),
        (22, T(2024, 1, 2, 11), 1, 12, 2, 1, D(20), D(8)),
        (23, T(2024, 1, 5, 11), 2, 13, 1, 1, D(10), None),
    ],
    "order_items": [
        (31, T(2023, 12, 31, 11), 21, 1, D(10), D(4)), (32, T(2023, 12, 31, 11), 21, 2, D(20), D(6)),
        (33, T(2024, 1, 2, 11), 22, 2, D(20), D(8)), (34, T(2024, 1, 5, 11), 23, 1, D(10), None),
    ],
    "order_item_refunds": [(41, T(2024, 6, 10), 32, 21, "late"), (42, T(2024, 6, 11), 32, 21, None), (43, T(2024, 6, 12), 99, None, None)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, schemas.SOURCES[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


ANSWERS = {
    # Half an hour away is still the same visit, also across midnight; a second more is a new one.
    "split_sessions_into_visits": [
        (11, 1, T(2023, 12, 31, 10), T(2023, 12, 31, 10, 3), 4, "/home", "/thank-you"),
        (12, 1, T(2024, 1, 2, 23, 50), T(2024, 1, 3, 0, 20), 2, "/home", "/cart"),
        (12, 2, T(2024, 1, 3, 0, 50, 1), T(2024, 1, 3, 0, 50, 1), 1, None, None),
        (13, 1, T(2024, 1, 5, 10), T(2024, 1, 5, 10), 1, "/lander-1", "/lander-1"),
        (14, 1, T(2024, 2, 1, 10), T(2024, 2, 1, 10), 1, "/home", "/home"),
    ],
    "landing_page_performance": [("/home", 3, 1, 2, 1 / 3, 2 / 3), ("/lander-1", 1, 1, 1, 1.0, 1.0)],
    "checkout_funnel_by_month": [("2023-12", 1, 1, 0, 1, 0, 0, 1), ("2024-01", 2, 0, 0, 1, 0, 0, 0), ("2024-02", 1, 0, 0, 0, 0, 0, 0)],
    # The desk refunded twice is one refunded item.
    "refund_rate_by_product": [(2, "desk", 2, 1, 0.5, D(20)), (1, "chair", 2, 0, 0.0, D(0))],
    "customer_value_summary": [
        (1, 2, T(2023, 12, 31, 11), T(2024, 1, 2, 11), D(50), 3, 1), (2, 1, T(2024, 1, 5, 11), T(2024, 1, 5, 11), D(10), 1, 0),
    ],
    "cohort_retention": [("2023-12", 0, 1, 1, 1.0), ("2023-12", 1, 1, 1, 1.0), ("2024-01", 0, 1, 1, 1.0)],
    "conversion_by_month": [("2023-12", 1, 1, 1.0), ("2024-01", 2, 2, 1.0), ("2024-02", 1, 0, 0.0)],
    "orders_by_campaign": [("c1", 2), (None, 1)],
    "campaign_device_performance": [
        (None, "desktop", 1, 1, D(10), 1.0), ("c1", "desktop", 1, 1, D(20), 1.0), ("c1", "mobile", 1, 1, D(30), 1.0), ("c2", "mobile", 1, 0, D(0), 0.0),
    ],
    "orders_by_page_campaign": [
        ("/cart", "c1", "g", 2), ("/home", "c1", "g", 2), ("/lander-1", None, None, 1), ("/products", "c1", "g", 1), ("/thank-you", "c1", "g", 1),
    ],
    "product_sales_by_device": [("desktop", "chair", 1), ("desktop", "desk", 1), ("mobile", "chair", 1), ("mobile", "desk", 1)],
    "revenue_yoy_by_region": [
        ("DE", "BW", 2024, D(10), None, None, None), ("US", "NY", 2023, D(30), None, None, None),
        ("US", "NY", 2024, D(20), D(30), D(-10), D("-33.33")),
    ],
    "product_revenue_by_quarter": [("chair", 2023, 4, D(30)), ("chair", 2024, 1, D(10)), ("desk", 2024, 1, D(20))],
    # Here every refund counts, so the desk comes back twice.
    "top_refunded_products_in_month": [("desk", 2, D(40))],
}


@pytest.mark.parametrize("name", ANSWERS)
def test_answers_worked_out_by_hand(spark, shop, name):
    assert sorted(map(tuple, getattr(jobs, name)(spark, shop).collect()), key=repr) == sorted(ANSWERS[name], key=repr)
