"""The whole warehouse load: land, repair keys, build dimensions and facts, publish together.

Every step writes its output as a version of a table under the warehouse root and the next
step reads that written version back. This cuts the lineage between steps (a lost executor
recomputes at most one step) and makes the run resumable: re-running with the same
``run_id`` skips every version already committed and rewrites only unfinished ones, in
overwrite mode, so no row is ever written twice. Tables become visible only when the final
manifest is written, after all of them passed their key checks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import quality
from shopstar.plans import warehouse
from shopstar.sources.store import MONTH, Warehouse, by_month, new_run_id

PUBLISHED = [
    "dim_date",
    "dim_product",
    "dim_user",
    "dim_landing_page",
    "fact_purchased_items",
    "fact_refunded_items",
    "fact_sales",
    "fact_returns",
]

# Primary key of each published table, checked before publishing.
KEYS: dict[str, list[str]] = {
    "dim_date": ["date"],
    "dim_product": ["product_id"],
    "dim_user": ["user_id"],
    "dim_landing_page": ["landing_page_id"],
    "fact_purchased_items": ["order_id", "product_id"],
    "fact_refunded_items": ["return_id"],
    "fact_sales": ["date", "product_id", "user_id", "website_session_id"],
    "fact_returns": ["date", "product_id", "user_id", "website_session_id"],
}


# Facts stored in one folder per month of their date column, so that updates and reports can touch single months.
MONTH_PARTITIONED: dict[str, str] = {
    "fact_purchased_items": "order_date",
    "fact_refunded_items": "return_date",
    "fact_sales": "date",
    "fact_returns": "date",
}


class KeyCheckError(RuntimeError):
    """A table about to be published breaks its key; nothing was published."""


def _grain_key_check(df: DataFrame, cols: list[str], nullable_parts: bool) -> DataFrame:
    """Duplicate keys; with ``nullable_parts`` a NULL part is a legal group value, not an error."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    if nullable_parts:
        return counted.where(F.col("n_rows") > 1)
    return quality.check_primary_key(df, cols)


def build_warehouse(
    sources: dict[str, DataFrame], root: str, run_id: str | None = None, concurrency: int = 4
) -> DataFrame:
    """Run the whole load into ``root`` and return (table_name, n_rows) of the published tables.

    ``sources`` maps the seven source table names to DataFrames. Passing the ``run_id`` of a
    stopped run resumes it; a new id builds a fresh set of versions. Steps that do not depend
    on each other (the landings, the two repairs, the eight tables, their key checks) are
    submitted as up to ``concurrency`` simultaneous Spark jobs, so small tables do not leave
    the cluster idle while they run one after another.
    """
    spark = next(iter(sources.values())).sparkSession
    run = run_id or new_run_id()
    wh = Warehouse(spark, root)

    def step(table: str, make: Callable[[], DataFrame]) -> DataFrame:
        df = make()
        if table in MONTH_PARTITIONED:
            df = by_month(df, MONTH_PARTITIONED[table])
            wh.write_version(df, table, run, partition_by=[MONTH])
        else:
            wh.write_version(df, table, run)
        return wh.read_version(table, run)

    def steps(makers: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Independent steps run as concurrent Spark jobs, sharing the cluster's slots."""
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            futures = {name: pool.submit(step, name, make) for name, make in makers.items()}
            return {name: f.result() for name, f in futures.items()}

    # Land every source with its declared types.
    landed_tables = steps(
        {
            f"landed_{name}": (lambda df=df, name=name: quality.conform_schema(df, schemas.SOURCES[name]))
            for name, df in sources.items()
        }
    )
    landed = {name: landed_tables[f"landed_{name}"] for name in sources}
    # Repair: orphan pageviews out, missing order sessions filled.
    sessions = landed["website_sessions"]
    repaired = steps(
        {
            "repaired_website_pageviews": lambda: quality.delete_orphans(
                landed["website_pageviews"], sessions, "website_session_id"
            ),
            "repaired_shop_orders": lambda: quality.backfill_session_id(landed["shop_orders"], sessions),
        }
    )
    pageviews, orders = repaired["repaired_website_pageviews"], repaired["repaired_shop_orders"]
    items, refunds = landed["order_items"], landed["order_item_refunds"]

    previous = _published_or_none(wh, "dim_date")
    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_date": lambda: warehouse.append_new_keys(previous, warehouse.dim_date(orders), ["date"]),
        "dim_product": lambda: warehouse.dim_product(landed["products"]),
        "dim_user": lambda: warehouse.dim_user(landed["users"]),
        "dim_landing_page": lambda: warehouse.dim_landing_page(pageviews),
        "fact_purchased_items": lambda: warehouse.fact_purchased_items(items, orders),
        "fact_refunded_items": lambda: warehouse.fact_refunded_items(refunds, items),
        "fact_sales": lambda: warehouse.fact_sales(items, orders, refunds),
        "fact_returns": lambda: warehouse.fact_returns(refunds, items, orders),
    }
    built = steps(builders)

    # Key checks before anything becomes visible.
    def key_broken(name: str) -> bool:
        nullable = name in ("fact_sales", "fact_returns")
        return _grain_key_check(built[name], KEYS[name], nullable).limit(1).count() > 0

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        broken = dict(zip(built, pool.map(key_broken, built)))
    problems = [name for name, bad in broken.items() if bad]
    if quality.check_foreign_key(pageviews, sessions, "website_session_id").first()["n_bad"]:
        problems.append("website_pageviews -> website_sessions")
    # Every item of an existing order is either still sold or returned, never both or neither.
    sold = built["fact_sales"].agg(F.sum("revenue")).first()[0] or 0
    returned = built["fact_returns"].agg(F.sum("lost_revenue")).first()[0] or 0
    ordered = items.join(orders.select("order_id"), "order_id", "left_semi").agg(F.sum("price_usd")).first()[0] or 0
    if sold + returned != ordered:
        problems.append("fact_sales + fact_returns revenue")
    if problems:
        raise KeyCheckError(f"key checks failed for {problems}; nothing published")

    return wh.publish(run, {name: run for name in PUBLISHED}, MONTH_PARTITIONED).select("table_name", "n_rows")


def _published_or_none(wh: Warehouse, table: str) -> DataFrame | None:
    try:
        return wh.table(table)
    except (AnalysisException, KeyError):  # nothing published yet
        return None
