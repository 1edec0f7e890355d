"""Repeat buyers: held-out quality, nothing seen from the time to predict, and tables with little to learn from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopstar.plans.repeat_buyers import predict_repeat_buyers, repeat_quality
from shopstar.sources.tables import read_table


def test_quality_on_the_half_year_after(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    orders, sessions = (read_table(spark, folder, t) for t in ("shop_orders", "website_sessions"))
    quality = repeat_quality(predict_repeat_buyers(orders, sessions), orders).first()
    assert quality["auc"] >= 0.65
    assert abs(quality["mean_p_repeat"] / quality["observed_share"] - 1) <= 0.25


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_every_buyer_is_scored_from_the_past_alone(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    orders, sessions = (read_table(spark, folder, t) for t in ("shop_orders", "website_sessions"))
    past = F.col("created_at") < F.lit("2024-07-01").cast("timestamp_ntz")
    scores = {r["user_id"]: r["p_repeat"] for r in predict_repeat_buyers(orders, sessions).collect()}
    assert set(scores) == {r[0] for r in orders.where(past & F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    assert all(0 <= p <= 1 for p in scores.values())
    again = {r["user_id"]: r["p_repeat"] for r in predict_repeat_buyers(orders.where(past), sessions.where(past)).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_nothing_to_learn_from(spark, sf0001):
    orders, sessions = (read_table(spark, sf0001, t) for t in ("shop_orders", "website_sessions"))
    assert predict_repeat_buyers(orders.limit(0), sessions).count() == 0
    one = orders.where("user_id IS NOT NULL AND created_at < '2024-01-01'").limit(1)
    assert [r["p_repeat"] for r in predict_repeat_buyers(one, sessions.limit(0)).collect()] == [0.0]
