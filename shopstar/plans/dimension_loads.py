"""Loading more rows into dimensions that are already in use.

Each load keeps its rows in a folder of its own, ``<root>/<table>/load=<load_id>``. Rows of earlier loads
are never rewritten, generated ids continue above them, a load that stopped replaces only its own
unfinished rows, and one that is complete changes nothing when it runs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import quality
from shopstar.operators.keys import next_key
from shopstar.plans import warehouse
from shopstar.sources.store import DuplicateKeyError, is_complete

KEYS = {"dim_landing_page": "landing_page_id", "dim_date": "date", "dim_product": "product_id"}


def read_dimension(spark: SparkSession, root: str, table: str, without: str | None = None) -> DataFrame | None:
    """All loads of a dimension, or all but one; None where there is no load yet."""
    try:
        rows = spark.read.parquet(f"{root}/{table}")
    except AnalysisException:
        return None
    return (rows if without is None else rows.where(F.col("load").cast("string") != without)).drop("load")


def load_dimensions(root: str, load_id: str, pageviews: DataFrame, orders: DataFrame, products: DataFrame) -> None:
    """Append a load's landing pages, order dates and products; dates and products already there stay as they are.

    ``load_id`` names the load: a word with at least one letter. A repeated or NULL key is an error.
    """
    if not load_id.isidentifier():
        raise ValueError(f"not a name for a load: {load_id!r}")
    spark = pageviews.sparkSession

    def new_only(table: str, rows: DataFrame) -> Callable[[DataFrame | None], DataFrame]:
        return lambda old: rows if old is None else rows.join(old.select(KEYS[table]), KEYS[table], "left_anti")

    makers = {
        "dim_landing_page": lambda old: warehouse.dim_landing_page(pageviews, start=next_key(old, "landing_page_id")),
        "dim_date": new_only("dim_date", warehouse.dim_date(orders)),
        "dim_product": new_only("dim_product", warehouse.dim_product(products)),
    }
    for table, make in makers.items():
        path = f"{root}/{table}/load={load_id}"
        if not is_complete(spark, path):
            make(read_dimension(spark, root, table, without=load_id)).write.mode("overwrite").parquet(path)
        if not quality.check_primary_key(read_dimension(spark, root, table), [KEYS[table]]).isEmpty():
            raise DuplicateKeyError(f"{table}: load {load_id} repeats a key or has a NULL in it")
