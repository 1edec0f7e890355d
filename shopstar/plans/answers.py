"""The twelve business questions, answered from one stored build of the warehouse.

``store_tables`` writes what the reports read; ``answer_questions`` opens one published build, so that
all answers agree with each other, and writes one report table per question.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators import quality
from shopstar.plans import reports, warehouse
from shopstar.sources.store import Warehouse

#: Each report over the stored tables, and the column its total adds up.
QUESTIONS: dict[str, tuple[Callable[[dict[str, DataFrame]], DataFrame], str | None]] = {
    "revenue_by_month": (lambda t: reports.revenue_by_month(t["shop_orders"]), "total_revenue"),
    "revenue_change": (lambda t: reports.revenue_change(t["shop_orders"]), "total_revenue"),
    "sales_profit_by_region": (lambda t: reports.sales_profit_by_region(t["shop_orders"], t["users"]), "total_sales"),
    "top_returned_products": (
        lambda t: reports.top_returned_products(t["fact_returned_items"], t["products"]),
        "total_items_returned",
    ),
    "sales_trend": (lambda t: reports.sales_trend(t["shop_orders"]), "total_sales"),
    "top_customers": (lambda t: reports.top_customers(t["shop_orders"]), "total_spent"),
    "returns_by_weekday": (lambda t: reports.returns_by_weekday(t["fact_returned_items"]), "total_returns"),
    "product_averages": (lambda t: reports.product_averages(t["shop_orders"], t["products"]), "avg_revenue"),
    "monthly_averages": (lambda t: reports.monthly_averages(t["shop_orders"]), "avg_revenue"),
    "purchasing_cities": (lambda t: reports.purchasing_cities(t["users"], t["shop_orders"]), None),
    "orders_by_page_campaign": (
        lambda t: reports.orders_by_page_campaign(t["shop_orders"], t["dim_landing_page"], t["website_sessions"]),
        "order_count",
    ),
    "product_sales_by_device": (
        lambda t: reports.product_sales_by_device(t["shop_orders"], t["website_sessions"], t["order_items"], t["products"]),
        "product_sales",
    ),
}


def store_tables(sources: dict[str, DataFrame], wh: Warehouse, run_id: str) -> None:
    """Store the sources, pageviews and orders repaired, with the fact and dimension that reports read; publish them.

    With the ``run_id`` of a stopped run, tables already complete are kept.
    """

    def store(name: str, df: DataFrame) -> DataFrame:
        wh.write_version(df, name, run_id)
        return wh.read_version(name, run_id)

    sessions = store("website_sessions", sources["website_sessions"])
    pageviews = store("website_pageviews", quality.delete_orphans(sources["website_pageviews"], sessions, "website_session_id"))
    store("shop_orders", quality.backfill_session_id(sources["shop_orders"], sessions))
    items = store("order_items", sources["order_items"])
    for name in ("users", "products"):
        store(name, sources[name])
    store("fact_returned_items", warehouse.fact_returned_items(items))
    store("dim_landing_page", warehouse.dim_landing_page(pageviews))
    names = [*sources, "fact_returned_items", "dim_landing_page"]
    wh.publish_replacing(run_id, dict.fromkeys(names, run_id))


def answer_questions(wh: Warehouse, run_id: str) -> DataFrame:
    """Write every report of the published build as ``report_<name>``; per report, its rows and its total."""
    tables = wh.tables()
    summaries = []
    for name, (report, total) in QUESTIONS.items():
        wh.write_version(report(tables), f"report_{name}", run_id)
        added = F.coalesce(F.sum(total), F.lit(0)) if total else F.lit(None)
        summaries.append(
            wh.read_version(f"report_{name}", run_id)
            .agg(F.count(F.lit(1)).alias("n_rows"), added.cast("decimal(38,6)").alias("total"))
            .select(F.lit(name).alias("report_name"), "n_rows", "total")
        )
    return reduce(DataFrame.unionByName, summaries)
