"""Second runs in the same folder append, continue or replace; reports open the stored facts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.session import run_dir
from shopstar.sources.store import Warehouse


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_tables_that_append_or_replace(spark, sf0001):
    folder = run_dir(spark, "lasting")
    dates = _rows(jobs.build_dim_date(spark, sf0001, folder))
    assert _rows(jobs.build_dim_date(spark, sf0001, folder)) == dates
    pages = jobs.build_dim_landing_page(spark, sf0001, folder).count()
    twice = jobs.build_dim_landing_page(spark, sf0001, folder)
    assert twice.agg(F.count("*"), F.min("landing_page_id"), F.max("landing_page_id"), F.count_distinct("landing_page_id")).first() == (
        2 * pages, 1, 2 * pages, 2 * pages,
    )
    returned = _rows(jobs.build_fact_returned_items(spark, sf0001, folder))
    assert _rows(jobs.build_fact_returned_items(spark, sf0001, folder)) == returned
    landed = _rows(jobs.land_source_tables(spark, sf0001, folder))
    assert _rows(jobs.land_source_tables(spark, sf0001, folder)) == landed


def test_reports_read_stored_facts(spark, sf0001, monkeypatch):
    root = run_dir(spark, "stored-facts")
    want = {name: _rows(getattr(jobs, name)(spark, sf0001)) for name in ("slice_fact", "returns_by_product_user", "build_sales_returns_cube")}
    jobs.build_fact_sales(spark, sf0001, root)
    jobs.build_fact_returns(spark, sf0001, root)
    jobs.build_fact_sales(spark, sf0001, root)
    # From here on nothing may build a fact again.
    monkeypatch.delattr(jobs.warehouse, "fact_sales")
    monkeypatch.delattr(jobs.warehouse, "fact_returns")
    for name, rows in want.items():
        assert _rows(getattr(jobs, name)(spark, sf0001, root)) == rows
    assert set(Warehouse(spark, root).tables()) == {"fact_sales", "fact_returns", "sales_returns_cube"}


def test_every_total_of_the_cube_is_the_sum_below(spark, sf001):
    cube = jobs.build_sales_returns_cube(spark, sf001)
    sums = [F.sum(c).alias(c) for c in ("items_sold", "revenue", "items_returned", "lost_revenue")]
    level = F.length("period")
    overall = cube.where(F.col("all_countries") & F.col("product_id").isNull())
    by_level = {r[0]: r[1:] for r in overall.groupBy(level).agg(*sums).collect()}
    assert set(by_level) == {3, 4, 7} and by_level[3] == by_level[4]
    months = overall.where(F.col("period").rlike(r"-\d\d$")).agg(*sums).first()
    assert tuple(months) == by_level[3]
    products = cube.where(F.col("all_countries") & F.col("product_id").isNotNull() & (F.col("period") == "all")).agg(*sums).first()
    countries = cube.where(~F.col("all_countries") & F.col("product_id").isNull() & (F.col("period") == "all")).agg(*sums).first()
    assert tuple(products) == tuple(countries) == by_level[3]
