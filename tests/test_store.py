"""Warehouse writes: append with key checks, append of new keys only, CSV with bad rows, publish."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import functions as F

from shopstar.plans.warehouse import dim_date
from shopstar.session import run_dir
from shopstar.sources import store
from shopstar.sources.csv import read_csv_typed
from shopstar.sources.tables import read_table
from shopstar import schemas


def test_append_new_keys_adds_nothing_twice(spark, sf001):
    path = f"{run_dir(spark, 'dim-date-test')}/dim_date"
    days = dim_date(read_table(spark, sf001, "shop_orders"))
    n = days.count()
    assert store.append_new_keys(spark, days, path, ["date"]) == n
    assert store.append_new_keys(spark, days, path, ["date"]) == 0
    assert spark.read.parquet(path).count() == n


def test_append_rows_rejects_repeated_keys(spark, sf001):
    path = f"{run_dir(spark, 'append-test')}/dim_date"
    days = dim_date(read_table(spark, sf001, "shop_orders"))
    store.append_rows(spark, days, path, ["date"])
    with pytest.raises(store.DuplicateKeyError):
        store.append_rows(spark, days.limit(3), path, ["date"])
    with pytest.raises(store.DuplicateKeyError):
        store.append_rows(spark, days.unionByName(days), f"{run_dir(spark, 'append-test2')}/d", ["date"])
    assert spark.read.parquet(path).count() == days.count()


def test_read_csv_typed_sets_bad_rows_aside(spark, tmp_path):
    # Made-up CSV with one row of each kind of fault.
    text = (
        "website_pageview_id,created_at,website_session_id,pageview_url\n"
        "1,2024-12-01 10:00:00,5,/home\n"
        "x,2024-12-01 10:00:00,5,/home\n"
        "2,2024-12-01 11:00:00,,/cart\n"
        "3,2024-12-01 12:00:00\n"
    )
    p = tmp_path / "pv.csv"
    p.write_text(text)
    good = read_csv_typed(spark, str(p), schemas.WEBSITE_PAGEVIEWS, str(tmp_path / "quarantine"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    rows = sorted(good.collect())
    assert [r.website_pageview_id for r in rows] == [1, 2]
    assert rows[0].created_at == dt.datetime(2024, 12, 1, 10, 0)
    assert rows[1].website_session_id is None
    assert bad.count() == 2


def test_publish_is_all_or_nothing(spark, sf001):
    root = run_dir(spark, "publish-test")
    wh = store.Warehouse(spark, root)
    days = dim_date(read_table(spark, sf001, "shop_orders"))
    wh.write_version(days, "dim_date", "v1")
    # A version written but not published is invisible.
    with pytest.raises(Exception):
        wh.table("dim_date")
    wh.publish("v1", {"dim_date": "v1"})
    assert wh.table("dim_date").count() == days.count()
    wh.write_version(days.limit(5), "dim_date", "v2")
    assert wh.table("dim_date").count() == days.count()
    wh.publish_replacing("v2", {"dim_date": "v2"})
    assert wh.table("dim_date").count() == 5


def test_dimension_load_with_a_repeated_key_is_rejected_whole(spark, sf001):
    from shopstar import jobs
    from shopstar.plans.warehouse import dim_product

    products = read_table(spark, sf001, "products")
    doubled = dim_product(products).unionByName(dim_product(products).limit(1))
    with pytest.raises(store.DuplicateKeyError):
        jobs._publish(spark, doubled, "dim_product", ["product_id"])
    ok = jobs._publish(spark, dim_product(products), "dim_product", ["product_id"])
    assert ok.count() == products.count()
