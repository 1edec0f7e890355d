"""Landing is an exact round trip: same rows (copies included), declared types, rerun overwrites."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.session import run_dir
from shopstar.sources.landing import land_deliveries, land_tables
from shopstar.sources.tables import read_sources


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_landing_round_trip(spark, request, folder_fixture):
    sources = read_sources(spark, request.getfixturevalue(folder_fixture))
    root = run_dir(spark, "landing-test")
    first = {r.table_name: r.n_rows for r in land_tables(sources, root).collect()}
    again = {r.table_name: r.n_rows for r in land_tables(sources, root).collect()}
    assert first == again == {name: df.count() for name, df in sources.items()}
    for name, df in sources.items():
        landed = spark.read.parquet(f"{root}/{name}")
        assert landed.schema == schemas.SOURCES[name]
        assert Counter(tuple(r) for r in landed.collect()) == Counter(tuple(r) for r in df.collect())


def test_values_that_do_not_fit_are_listed(spark):
    # Made-up deliveries as text: fitting rows, each kind of fault, copies and a row without an id.
    rows = [
        ("1", "2024-01-01 10:00:00", "chair"),
        ("2", "01/02/2024", "desk"),
        ("2", "01/02/2024", "desk"),
        ("x3", None, "lamp"),
        (None, "soon", "y" * 256),
        ("4.5", "2024-01-01 10:00:00.000001", None),
        (None, None, None),
    ]
    root = run_dir(spark, "deliveries-test")
    products = spark.createDataFrame(rows, "product_id string, created_at string, product_name string")
    for _ in range(2):
        got = land_deliveries({"products": products.withColumn("fits", F.lit("x"))}, root)
        assert Counter(tuple(r) for r in got.collect()) == Counter([
            ("products", 2, "created_at", "01/02/2024", 2),
            ("products", None, "product_id", "x3", 4),
            ("products", None, "product_id", "4.5", 4),
            ("products", None, "created_at", "soon", 4),
            ("products", None, "product_name", "y" * 256, 4),
        ])
        assert spark.read.parquet(f"{root}/_counts").collect() == [("products", 7, 2, 5)]
    landed = spark.read.parquet(f"{root}/products/fits=true").select(*products.columns)
    assert {tuple(r) for r in landed.collect()} == {(1, dt.datetime(2024, 1, 1, 10), "chair"), (None, None, None)}
    rejected = spark.read.parquet(f"{root}/products/fits=false").select("delivered.product_id", "delivered.created_at", "delivered.product_name")
    assert Counter(tuple(r) for r in rejected.collect()) == Counter(r for r in rows[1:6])
