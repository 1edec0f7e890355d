"""Campaign attribution against written-out answers and against SQL that pairs every order with all its touches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopstar import jobs
from shopstar.plans import analytics_sql
from shopstar.plans.attribution import attribute_revenue_to_campaigns

from .conftest import duck_for


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_small_shop(spark):
    sessions = spark.createDataFrame(
        # The last two visits happen at once: the one with the higher id is later.
        [(1, _day(1), 7, "spring"), (2, _day(3), 7, None), (3, _day(5), 7, "spring"), (4, _day(5), 7, "summer"), (5, _day(9), 8, "spring")],
        "website_session_id long, created_at timestamp_ntz, user_id long, utm_campaign string",
    )
    orders = spark.createDataFrame(
        [
            (11, _day(1), 7, Decimal("10.00")),  # touched by session 1
            (12, _day(4), 7, Decimal("30.00")),  # by 1 and 2
            (13, _day(5), 7, Decimal("80.00")),  # by 1 to 4
            (14, _day(8), 8, Decimal("99.00")),  # before its buyer's first session
            (15, _day(8), None, Decimal("99.00")),
        ],
        "order_id long, created_at timestamp_ntz, user_id long, price_usd decimal(10,2)",
    )
    got = {r[0]: tuple(map(float, r[1:])) for r in attribute_revenue_to_campaigns(orders, sessions).collect()}
    assert got == {"spring": (3, 120, 0 + 10, 10 + 15 + 40), None: (2, 0, 30, 15 + 20), "summer": (1, 0, 80, 20)}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_against_all_pairs(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r[0]: r[1:] for r in jobs.attribute_revenue_to_campaigns(spark, folder).collect()}
    want = {r[0]: r[1:] for r in duck_for(folder).execute(analytics_sql.ATTRIBUTE_REVENUE_TO_CAMPAIGNS).fetchall()}
    assert {k: tuple(v[:3]) for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert {k: v[3] for k, v in got.items()} == pytest.approx({k: v[3] for k, v in want.items()}, rel=1e-9)
