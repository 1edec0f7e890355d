"""Predictive jobs checked by held-out quality, not by exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.plans import models
from shopstar.sources.tables import read_table


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_conversion_scores_cover_later_sessions_and_beat_chance(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    sessions = read_table(spark, folder, "website_sessions")
    orders = read_table(spark, folder, "shop_orders")
    pageviews = read_table(spark, folder, "website_pageviews")
    scored = models.session_conversion_model(sessions, orders, pageviews)
    later = sessions.where(F.col("created_at") >= F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    assert scored.count() == later.count() == scored.select("website_session_id").distinct().count()
    assert scored.where((F.col("p_convert") < 0) | (F.col("p_convert") > 1)).count() == 0
    q = models.conversion_quality(scored, sessions, orders).first()
    assert q.auc >= 0.55
    assert abs(q.mean_p_convert - q.observed_rate) <= 0.25 * q.observed_rate


def test_features_ignore_orders_and_later_pageviews(spark, sf001):
    sessions = read_table(spark, sf001, "website_sessions")
    pageviews = read_table(spark, sf001, "website_pageviews")
    feats = models.session_features(sessions, pageviews)
    assert "label" not in feats.columns and "n_pageviews" not in feats.columns
    assert feats.count() == sessions.count()


def test_revenue_forecast_held_out_year(spark, request):
    folder = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    orders = read_table(spark, folder, "shop_orders")
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    fc = models.revenue_forecast(orders.where(F.col("created_at") < cut), horizon=12)
    predicted = fc.where("is_forecast").agg(F.sum("forecast_revenue")).first()[0]
    actual = float(orders.where(F.col("created_at") >= cut).agg(F.sum("price_usd")).first()[0])
    last_year = float(
        orders.where((F.col("created_at") < cut) & (F.col("created_at") >= F.lit("2023-01-01").cast("timestamp_ntz")))
        .agg(F.sum("price_usd"))
        .first()[0]
    )
    assert fc.where("is_forecast").count() == 12
    assert abs(predicted - actual) <= 0.15 * actual
    # The trend term should beat repeating last year's total.
    assert abs(predicted - actual) < abs(last_year - actual)
