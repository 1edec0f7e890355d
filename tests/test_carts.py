"""Abandoned carts from live page views and orders, over small deliveries made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from shopstar import schemas
from shopstar.session import run_dir
from shopstar.streaming import carts

SESSIONS = [(1, 10), (2, 20), (3, None), (4, 10), (5, 30), (6, 40)]
VIEWS = [
    ("09:00:00", 1, "/cart"),  # ordered exactly an hour later, in another session
    ("09:30:00", 2, "/cart?from=mail"),  # left
    ("09:30:00", 2, "/cart?from=mail"),  # the same view again
    ("09:40:00", 3, "/cart"),  # nobody known
    ("09:45:00", 99, "/cart"),  # no such session
    ("09:50:00", None, "/cart"),
    ("10:05:00", 5, "/cart/"),  # another page
    ("10:10:00", 5, "/cart"),  # ordered a second too late
    ("11:10:00", 6, "/home"),  # exactly an hour after the view before: still open
    ("12:00:00", 2, "/cart"),  # left again, reported already
    ("12:20:00", 4, "/cart"),  # ordered just before, not after
    ("13:20:01", 6, None),
    ("13:30:00", 6, "/cart"),  # open at the end
]
ORDERS = [("10:00:00", 10), ("11:10:01", 30), ("12:19:59", 10), ("12:30:00", None)]
WANT = {(2, 20, "09:30:00"), (5, 30, "10:10:00"), (4, 10, "12:20:00")}


def at(time: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-31 {time}")


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


@pytest.mark.parametrize("cuts", [[], ["10:30:00"], ["09:30:00", "11:10:01", "12:20:00", "13:25:00"]])
def test_batches_and_restarts_change_nothing(spark, cuts):
    root = run_dir(spark, "carts-test")
    sessions = table(spark, schemas.WEBSITE_SESSIONS, [{"website_session_id": s, "user_id": u} for s, u in SESSIONS])
    seen = set()
    for start, end in zip(["00:00:00", *cuts], [*cuts, "23:00:00"]):
        views = [{"created_at": at(t), "website_session_id": s, "pageview_url": u} for t, s, u in VIEWS if start <= t < end]
        orders = [{"created_at": at(t), "user_id": u} for t, u in ORDERS if start <= t < end]
        table(spark, schemas.WEBSITE_PAGEVIEWS, views).write.mode("append").parquet(f"{root}/views")
        table(spark, schemas.SHOP_ORDERS, orders).write.mode("append").parquet(f"{root}/orders")
        for _ in range(2):  # a run that finds nothing new changes nothing
            carts.report_abandoned_carts(spark, f"{root}/views", f"{root}/orders", sessions, f"{root}/state")
        rows = [(r[0], r[1], f"{r[2]:%H:%M:%S}") for r in carts.abandoned_carts(spark, f"{root}/state").collect()]
        assert len(rows) == len(set(rows)) and seen <= set(rows)
        newest = max([t for t, _, _ in VIEWS if t < end])
        assert set(rows) == {w for w in WANT if at(w[2]) + dt.timedelta(hours=1) < at(newest)}
        seen = set(rows)
    assert seen == WANT


def test_a_repeated_batch_gives_the_same_rows(spark):
    root = run_dir(spark, "carts-test")
    sessions = table(spark, schemas.WEBSITE_SESSIONS, [{"website_session_id": s, "user_id": u} for s, u in SESSIONS])
    batch = spark.createDataFrame(
        [(at("09:00:00"), 2, True, None), (at("11:00:00"), 2, False, None), (at("09:59:00"), None, None, 10)],
        "created_at timestamp_ntz, website_session_id long, at_cart boolean, user_id long",
    )
    for number in (0, 0, 1, 1):
        carts._report_batch(sessions, f"{root}/state")(batch, number)
        assert [tuple(r) for r in carts.abandoned_carts(spark, f"{root}/state").collect()] == [(2, 20, at("09:00:00"))]
