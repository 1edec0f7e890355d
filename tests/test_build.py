"""The end-to-end build: published together, resumable after a stop, nothing published on failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.plans import build, warehouse
from shopstar.session import run_dir
from shopstar.sources.store import Warehouse
from shopstar.sources.tables import read_sources


def _counts(df):
    return {r.table_name: r.n_rows for r in df.collect()}


def test_restart_after_a_stop_matches_an_uninterrupted_run(spark, sf001, monkeypatch):
    sources = read_sources(spark, sf001)
    clean = _counts(build.build_warehouse(sources, run_dir(spark, "wh-clean")))
    assert set(clean) == set(build.PUBLISHED)

    root = run_dir(spark, "wh-restart")
    real = warehouse.fact_sales

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")  # made-up failure standing in for a lost driver

    monkeypatch.setattr(warehouse, "fact_sales", stop)
    with pytest.raises(RuntimeError):
        build.build_warehouse(sources, root, run_id="r1")
    with pytest.raises(Exception):
        Warehouse(spark, root).table("dim_date")  # nothing published yet
    monkeypatch.setattr(warehouse, "fact_sales", real)
    resumed = _counts(build.build_warehouse(sources, root, run_id="r1"))
    assert resumed == clean
    wh = Warehouse(spark, root)
    assert wh.table("fact_purchased_items").count() == clean["fact_purchased_items"]
    # A second full run gives the same result.
    assert _counts(build.build_warehouse(sources, root)) == clean
    # dim_date was appended, not duplicated.
    assert wh.table("dim_date").groupBy("date").count().where("count > 1").count() == 0


def test_key_failure_publishes_nothing(spark, sf001):
    sources = read_sources(spark, sf001)
    # Made-up conflicting copy of a user: same id, different name.
    bad_user = sources["users"].limit(1).withColumn("first_name", F.lit("Someone else"))
    broken = {**sources, "users": sources["users"].unionByName(bad_user)}
    root = run_dir(spark, "wh-bad")
    with pytest.raises(build.KeyCheckError):
        build.build_warehouse(broken, root)
    with pytest.raises(Exception):
        Warehouse(spark, root).table("dim_user")


def test_repaired_tables_hold_their_keys(spark, sf001):
    root = run_dir(spark, "wh-keys")
    build.build_warehouse(read_sources(spark, sf001), root, run_id="k1")
    wh = Warehouse(spark, root)
    pv = wh.read_version("repaired_website_pageviews", "k1")
    sessions = wh.read_version("landed_website_sessions", "k1")
    assert pv.join(sessions, "website_session_id", "left_anti").where("website_session_id is not null").count() == 0
    landed = wh.read_version("landed_shop_orders", "k1")
    assert landed.schema == schemas.SHOP_ORDERS


def test_facts_have_their_own_columns_and_open_by_month(spark, sf001):
    root = run_dir(spark, "wh-months")
    build.build_warehouse(read_sources(spark, sf001), root, run_id="p1")
    wh = Warehouse(spark, root)
    assert wh.table("fact_sales").schema == schemas.FACT_SALES
    assert wh.table("fact_purchased_items").schema == schemas.FACT_PURCHASED_ITEMS
    june = wh.table("fact_sales", ["2024-06"])
    assert june.inputFiles() and all("/month=2024-06/" in file for file in june.inputFiles())
    in_june = F.date_format("date", "yyyy-MM") == "2024-06"
    assert june.where(~in_june).isEmpty()
    assert june.count() == wh.table("fact_sales").where(in_june).count() > 0
