"""The stored business answers agree with the reports run one by one, and a second run keeps the first one's tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans.answers import QUESTIONS
from shopstar.session import run_dir
from shopstar.sources.store import Warehouse


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_answers_from_stored_tables(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    root = run_dir(spark, "answers-test")
    got = {r.report_name: r for r in jobs.answer_questions_from_warehouse(spark, folder, root, "run_a").collect()}
    assert set(got) == set(QUESTIONS)
    assert got["revenue_by_month"].total == got["revenue_change"].total == got["sales_trend"].total
    assert got["purchasing_cities"].total is None
    # These reports read neither repaired table, so they match the reports over the sources.
    for name in ("revenue_by_month", "sales_profit_by_region", "top_returned_products", "top_customers", "returns_by_weekday", "monthly_averages"):
        alone = getattr(jobs, name)(spark, folder)
        total = alone.agg(F.coalesce(F.sum(QUESTIONS[name][1]), F.lit(0)).cast("decimal(38,6)")).first()[0]
        assert (got[name].n_rows, got[name].total) == (alone.count(), total)
    again = {r.report_name: r for r in jobs.answer_questions_from_warehouse(spark, folder, root, "run_b").collect()}
    assert again == got
    wh = Warehouse(spark, root)
    assert wh.tables("run_a")["shop_orders"].count() == wh.tables()["shop_orders"].count()
