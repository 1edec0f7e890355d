"""Runnable jobs: each takes (spark, source_dir) and returns its result as a DataFrame.

``source_dir`` is a folder holding the shop source tables as ``<name>.parquet``. Jobs that
build, clean or repair a table write it under the session's shared work folder
(``spark.checkpoint.dir``) as a new version, check its key on what was written, publish it
only when the check passes, and return the published table; the counts their loads report
are written beside it. Report jobs return lazy DataFrames for the caller to collect or write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import identity, quality
from shopstar.operators.keys import next_key
from shopstar.plans import analytics, answers, attribution, models, repeat_buyers, reports, reserve, warehouse
from shopstar.plans.build import build_warehouse as run_warehouse_build
from shopstar.session import run_dir
from shopstar.sources import exports
from shopstar.sources.landing import land_tables
from shopstar.sources.store import (
    DuplicateKeyError, Warehouse, append_new_keys, append_rows, is_complete, new_run_id, reload_table,
)
from shopstar.sources.tables import read_sources, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ------------------------------------------------------------------ dimensions and facts


def _publish(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    key: list[str] | None = None,
    checks: dict[str, DataFrame | Callable[[DataFrame], DataFrame]] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``table``, check ``key`` on what was written, publish it.

    A repeated or NULL key rejects the whole load: the version is never published. ``checks``
    are small tables of reported counts, written beside the table; a callable check is given
    the written version, so it reads the stored rows instead of recomputing them. In a lasting
    ``warehouse_dir`` the new version replaces the table, and all other tables stay.
    """
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, table))
    version = new_run_id()
    wh.write_version(df, table, version)
    written = wh.read_version(table, version)
    if key and quality.check_primary_key(written, key).limit(1).count():
        raise DuplicateKeyError(f"{table}: the load repeats a key {key}; nothing published")
    for name, report in (checks or {}).items():
        wh.write_version(report(written) if callable(report) else report, f"{table}_{name}", version)
    wh.publish_replacing(version, {table: version})
    return wh.table(table)


def build_dim_date(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Order days appended to the date dimension in ``table_dir``; existing dates are never added again."""
    path = f"{table_dir or run_dir(spark, 'dim_date')}/dim_date"
    append_new_keys(spark, warehouse.dim_date(_t(spark, source_dir, "shop_orders")), path, ["date"])
    return spark.read.parquet(path)


def build_dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, warehouse.dim_calendar(_t(spark, source_dir, "shop_orders")), "dim_calendar", ["date"])


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, warehouse.dim_product(_t(spark, source_dir, "products")), "dim_product", ["product_id"])


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, warehouse.dim_user(_t(spark, source_dir, "users")), "dim_user", ["user_id"])


def build_dim_landing_page(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """The folder's pageviews appended to the dimension in ``table_dir``, numbered on from the highest id there."""
    path = f"{table_dir or run_dir(spark, 'dim_landing_page')}/dim_landing_page"
    stored = spark.read.parquet(path) if is_complete(spark, path) else None
    start = next_key(stored, "landing_page_id")
    append_rows(spark, warehouse.dim_landing_page(_t(spark, source_dir, "website_pageviews"), start=start), path, ["landing_page_id"])
    return spark.read.parquet(path)


def build_dim_landing_page_utm(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = warehouse.dim_landing_page_utm(
        _t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "website_sessions")
    )
    return _publish(spark, dim, "dim_landing_page_utm", ["landing_page_id"])


def build_fact_purchased_items(spark: SparkSession, source_dir: str) -> DataFrame:
    items, orders = _t(spark, source_dir, "order_items"), _t(spark, source_dir, "shop_orders")
    return _publish(
        spark,
        warehouse.fact_purchased_items(items, orders),
        "fact_purchased_items",
        ["order_id", "product_id"],
        {"items_matching_orders": quality.join_row_count(items, orders, "order_id")},
    )


def build_fact_returned_items(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Reloaded in full on every run, in ``table_dir``; repeated (order_id, product_id) pairs are reported, kept."""
    fact = warehouse.fact_returned_items(_t(spark, source_dir, "order_items"))
    path = f"{table_dir or run_dir(spark, 'fact_returned_items')}/fact_returned_items"
    reload_table(fact, path)
    written = spark.read.parquet(path)
    repeated = quality.check_primary_key(written, ["order_id", "product_id"], "fact_returned_items")
    repeated.write.mode("overwrite").parquet(f"{path}_repeated_pairs")
    return written


def build_fact_refunded_items(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = warehouse.fact_refunded_items(
        _t(spark, source_dir, "order_item_refunds"), _t(spark, source_dir, "order_items")
    )
    return _publish(spark, fact, "fact_refunded_items", ["return_id"])


def build_fact_sales(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    fact = warehouse.fact_sales(
        _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_item_refunds"),
    )
    return _publish(spark, fact, "fact_sales", warehouse_dir=warehouse_dir)


def build_fact_returns(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    fact = warehouse.fact_returns(
        _t(spark, source_dir, "order_item_refunds"),
        _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "shop_orders"),
    )
    return _publish(spark, fact, "fact_returns", warehouse_dir=warehouse_dir)


def order_detail_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    extract = warehouse.order_detail(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "users"),
        _t(spark, source_dir, "website_sessions"),
        _t(spark, source_dir, "website_pageviews"),
        _t(spark, source_dir, "products"),
        _t(spark, source_dir, "order_items"),
    )
    return _publish(spark, extract, "order_detail_extract")


# ------------------------------------------------------------------ reports


def revenue_by_calendar_month(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _t(spark, source_dir, "shop_orders")
    return reports.revenue_by_calendar_month(orders, warehouse.dim_date(orders))


def revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _t(spark, source_dir, "shop_orders")
    return reports.revenue_yoy(orders, warehouse.dim_date(orders))


def sales_profit_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_profit_by_region(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def top_return_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_return_dates(_t(spark, source_dir, "order_item_refunds"))


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_trend(_t(spark, source_dir, "shop_orders"))


def top_customers_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_weighted(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def refunds_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.refunds_by_weekday(_t(spark, source_dir, "order_item_refunds"))


def product_averages_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_averages_weighted(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "products"))


def monthly_avg_revenue_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_avg_revenue_weighted(_t(spark, source_dir, "shop_orders"))


def daily_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_purchases(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def daily_purchases_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_purchases_by_city(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def orders_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_page(_t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "shop_orders"))


def orders_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_device(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_month(_t(spark, source_dir, "shop_orders"))


def revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_change(_t(spark, source_dir, "shop_orders"))


def sales_profit_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_profit_by_state(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def top_returned_products(spark: SparkSession, source_dir: str) -> DataFrame:
    returns = warehouse.fact_returned_items(_t(spark, source_dir, "order_items"))
    return reports.top_returned_products(returns, _t(spark, source_dir, "products"))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_year_month(_t(spark, source_dir, "shop_orders"))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(_t(spark, source_dir, "shop_orders"))


def returns_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    returns = warehouse.fact_returned_items(_t(spark, source_dir, "order_items"))
    return reports.returns_by_weekday(returns)


def product_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_averages(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "products"))


def monthly_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_averages(_t(spark, source_dir, "shop_orders"))


def purchasing_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.purchasing_cities(_t(spark, source_dir, "users"), _t(spark, source_dir, "shop_orders"))


def orders_by_page_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    # The report needs only the dimension's (session, URL) rows, not its generated ids.
    landing = warehouse.landing_rows(_t(spark, source_dir, "website_pageviews"))
    return reports.orders_by_page_campaign(
        _t(spark, source_dir, "shop_orders"), landing, _t(spark, source_dir, "website_sessions")
    )


def product_sales_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_sales_by_device(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "website_sessions"),
        _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "products"),
    )


def revenue_yoy_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_yoy_by_region(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "users"))


def product_revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_revenue_by_quarter(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "products"))


def top_refunded_products_in_month(spark: SparkSession, source_dir: str) -> DataFrame:
    refunded = warehouse.refunded_items(
        _t(spark, source_dir, "order_item_refunds"), _t(spark, source_dir, "order_items")
    )
    return reports.top_refunded_products_in_month(refunded, _t(spark, source_dir, "products"))


def orders_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_campaign(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions"))


def campaign_device_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_device_performance(
        _t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders")
    )


def _stored_fact(spark: SparkSession, source_dir: str, name: str, warehouse_dir: str | None) -> DataFrame:
    """A fact as published in ``warehouse_dir``, or built from the sources where none is given."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).table(name)
    items, orders, refunds = (_t(spark, source_dir, t) for t in ("order_items", "shop_orders", "order_item_refunds"))
    return warehouse.fact_sales(items, orders, refunds) if name == "fact_sales" else warehouse.fact_returns(refunds, items, orders)


def returns_by_product_user(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return reports.returns_by_product_user(_stored_fact(spark, source_dir, "fact_returns", warehouse_dir))


def build_sales_returns_cube(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales and returns with all subtotals, stored beside the two facts they are read from.

    The facts are those published in ``warehouse_dir``; a new folder gets them first.
    """
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "cube"))
    if not {"fact_sales", "fact_returns"} <= {part.table_name for part in wh.parts()}:
        build_fact_sales(spark, source_dir, wh.root)
        build_fact_returns(spark, source_dir, wh.root)
    facts = wh.tables()
    cube = reports.sales_returns_cube(facts["fact_sales"], facts["fact_returns"], _t(spark, source_dir, "users"))
    return _publish(spark, cube, "sales_returns_cube", warehouse_dir=wh.root)


def slice_fact(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Example slice: items sold and revenue of the sales fact by year, product name and country,
    from 2022 on, with the calendar, product and (billing-filled) user dimensions."""
    orders = _t(spark, source_dir, "shop_orders")
    sales = _stored_fact(spark, source_dir, "fact_sales", warehouse_dir)
    calendar = warehouse.dim_calendar(orders).select("date", "year", "quarter", "month")
    products = warehouse.dim_product(_t(spark, source_dir, "products")).select("product_id", "product_name")
    users = warehouse.dim_user(_t(spark, source_dir, "users"), with_billing=True).select(
        "user_id", "billing_country"
    )
    return reports.slice_fact(
        sales,
        {"date": (calendar, "date"), "product": (products, "product_id"), "user": (users, "user_id")},
        by=["year", "product_name", "billing_country"],
        measures={"items_sold": "items_sold", "revenue": "revenue"},
        where="year >= 2022",
    )



# ------------------------------------------------------------------ landing, checks and repairs


def land_source_tables(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every source written to ``table_dir`` with its declared types, in place of what an earlier run left there."""
    return land_tables(read_sources(spark, source_dir), table_dir or run_dir(spark, "landed"))


def validate_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_schema(read_sources(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(read_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_sources(spark, source_dir))


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = quality.clean_source(_t(spark, source_dir, "users"), "user_id")
    return _publish(spark, cleaned, "users_clean", ["user_id"])


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = quality.clean_source(_t(spark, source_dir, "products"), "product_id")
    return _publish(spark, cleaned, "products_clean", ["product_id"])


def source_time_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    names = [n for n in schemas.SOURCES if n != "users"]
    return quality.time_ranges(read_sources(spark, source_dir, names))


def repair_pageview_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan pageviews removed; their session ids and row counts are written beside the new version,
    which is published only once the reference to sessions holds."""
    pageviews = _t(spark, source_dir, "website_pageviews")
    sessions = _t(spark, source_dir, "website_sessions")
    key = "website_session_id"
    wh = Warehouse(spark, run_dir(spark, "website_pageviews"))
    version = new_run_id()
    # The ids are found once; their row counts add up to the orphans removed.
    wh.write_version(quality.orphan_keys(pageviews, sessions, key), "orphan_session_ids", version)
    orphans = wh.read_version("orphan_session_ids", version)
    wh.write_version(quality.without_keys(pageviews, orphans, key), "website_pageviews", version)
    repaired = wh.read_version("website_pageviews", version)
    after = quality.check_foreign_key(repaired, sessions, key).first()["n_bad"]
    if after:
        raise RuntimeError(f"{after} orphan pageviews remain after the repair; nothing published")
    wh.publish(version, {"website_pageviews": version})
    return wh.table("website_pageviews")


def backfill_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing order sessions filled; the before-counts and the buyers still without a session
    are written beside the new version."""
    orders = _t(spark, source_dir, "shop_orders")
    sessions = _t(spark, source_dir, "website_sessions")
    filled = quality.backfill_session_id(orders, sessions)
    checks = {
        "orders_without_user_session_before": quality.count_orders_without_session(orders, sessions),
        "orders_without_session_id_before": quality.count_unattributed_orders(orders, sessions, fan_out=False),
        "buyers_still_without_session": quality.users_without_session(orders, sessions),
    }
    return _publish(spark, filled, "shop_orders", ["order_id"], checks)


def dedupe_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pageview id; the number of rows removed is written beside the table."""
    pageviews = _t(spark, source_dir, "website_pageviews")
    deduped = quality.dedupe_rows(pageviews, ["website_pageview_id"])

    def counts(written: DataFrame) -> DataFrame:
        read, kept = pageviews.count(), written.count()
        return spark.createDataFrame([(read, kept, read - kept)], "rows_read long, rows_kept long, rows_removed long")

    return _publish(spark, deduped, "website_pageviews", ["website_pageview_id"], {"dedupe_counts": counts})


def pageview_order_session_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    sample = quality.join_key_sample(
        _t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "shop_orders"), "website_session_id"
    )
    return sample.select(
        F.col("left_key").alias("pageview_session_id"), F.col("right_key").alias("order_session_id")
    )


def refund_times_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_values(_t(spark, source_dir, "order_item_refunds"), "created_at")


def preview_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview(_t(spark, source_dir, "website_pageviews"), ["website_pageview_id"], 10)


def count_unattributed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.count_unattributed_orders(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions")
    )


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The whole load into ``warehouse_dir``, a new folder by default; the ``run_id`` of a stopped build resumes it."""
    return run_warehouse_build(read_sources(spark, source_dir), warehouse_dir or run_dir(spark, "warehouse"), run_id)


def answer_questions_from_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Store the tables in ``warehouse_dir``, a new folder by default, and write the twelve reports beside them."""
    wh, run = Warehouse(spark, warehouse_dir or run_dir(spark, "answers")), run_id or new_run_id()
    names = ["users", "products", "shop_orders", "order_items", "website_sessions", "website_pageviews"]
    answers.store_tables(read_sources(spark, source_dir, names), wh, run)
    return answers.answer_questions(wh, run)


# ------------------------------------------------------------------ pageview exports


def land_pageview_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records of the valid export lines; invalid lines go to a quarantine table, and the
    counts of lines read, valid and quarantined are written beside them."""
    parsed = exports.parse_lines(_t(spark, source_dir, "pageview_export_lines")).persist()
    published = _publish(
        spark,
        exports.valid_records(parsed),
        "pageview_export_records",
        checks={"quarantine": exports.quarantine(parsed), "line_counts": exports.line_counts(parsed)},
    )
    parsed.unpersist()
    return published


def upsert_pageviews_from_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pageview table with every valid export record merged in, latest delivery winning;
    malformed lines are quarantined beside the new version, never merged."""
    parsed = exports.parse_lines(_t(spark, source_dir, "pageview_export_lines")).persist()
    merged = exports.upsert_pageviews(_t(spark, source_dir, "website_pageviews"), exports.valid_records(parsed))
    published = _publish(
        spark, merged, "website_pageviews", ["website_pageview_id"], {"quarantine": exports.quarantine(parsed)}
    )
    parsed.unpersist()
    return published


# ------------------------------------------------------------------ analytics


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.landing_page_performance(
        _t(spark, source_dir, "website_pageviews"),
        _t(spark, source_dir, "website_sessions"),
        _t(spark, source_dir, "shop_orders"),
    )


def checkout_funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.checkout_funnel_by_month(
        _t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "website_pageviews")
    )


def refund_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.refund_rate_by_product(
        _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_item_refunds"),
        _t(spark, source_dir, "products"),
    )


def customer_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_value_summary(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "order_item_refunds"),
    )


def approx_distinct_visitors_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_visitors_by_month(_t(spark, source_dir, "website_sessions"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_t(spark, source_dir, "shop_orders"))


def approx_orders_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_orders_by_page(
        _t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "shop_orders")
    )


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.user_identity_clusters(_t(spark, source_dir, "users"))


# ------------------------------------------------------------------ models


def session_conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of sessions from 2024-07-01 on; the quality on them is written beside the scores."""
    sessions = _t(spark, source_dir, "website_sessions")
    orders = _t(spark, source_dir, "shop_orders")
    cutoff = "2024-07-01 00:00:00"
    # Features feed both the fit and the scoring: computed once, kept for the job's duration.
    features = models.session_features(sessions, _t(spark, source_dir, "website_pageviews")).persist()
    model = models.train_conversion_model(features, models.conversion_labels(sessions, orders), cutoff)
    scores = models.score_sessions(model, features, cutoff)
    published = _publish(
        spark,
        scores,
        "session_conversion_scores",
        ["website_session_id"],
        {"quality": lambda written: models.conversion_quality(written, sessions, orders)},
    )
    features.unpersist()
    return published


def predict_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's chance to order again in the half-year from 2024-07-01; the quality is written beside the scores."""
    orders = _t(spark, source_dir, "shop_orders")
    scores = repeat_buyers.predict_repeat_buyers(orders, _t(spark, source_dir, "website_sessions"))
    quality = {"quality": lambda written: repeat_buyers.repeat_quality(written, orders)}
    return _publish(spark, scores, "repeat_buyers", ["user_id"], quality)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.revenue_forecast(_t(spark, source_dir, "shop_orders"))


# ------------------------------------------------------------------ repair diagnostics


def count_orders_without_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose buyer has no session at all, counted before the session backfill."""
    return quality.count_orders_without_session(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions")
    )


def users_without_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers that still have no session after the backfill."""
    orders = quality.backfill_session_id(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions"))
    return quality.users_without_session(orders, _t(spark, source_dir, "website_sessions"))


def items_matching_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items whose order exists: the count the purchases load reports."""
    return quality.join_row_count(_t(spark, source_dir, "order_items"), _t(spark, source_dir, "shop_orders"), "order_id")


def order_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest order time, checked before choosing a report month."""
    return quality.value_range(_t(spark, source_dir, "shop_orders"), "created_at")


# ------------------------------------------------------------------ corrected report variants


def orders_by_device_own_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per device type of each order's own session (each order counts once)."""
    return reports.orders_by_device(
        _t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"), via="website_session_id"
    )


def orders_by_first_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per true landing page: the first pageview of the order's session."""
    return reports.orders_by_page(
        _t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "shop_orders"), first_only=True
    )


def conversion_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.conversion_by_month(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention(_t(spark, source_dir, "shop_orders"))


def attribute_revenue_to_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.attribute_revenue_to_campaigns(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions")
    )


def page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.page_flow(_t(spark, source_dir, "website_pageviews"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.products_bought_together(_t(spark, source_dir, "order_items"))


def reconcile_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.reconcile_orders_with_items(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def split_sessions_into_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.split_into_visits(_t(spark, source_dir, "website_pageviews"))


def estimate_reserve_for_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reserve at each month's start; the total error of the estimates is written beside it."""
    estimates = reserve.reserve_for_returns(_t(spark, source_dir, "order_items"), _t(spark, source_dir, "order_item_refunds"))
    return _publish(spark, estimates, "reserve_for_returns", ["as_of"], {"error": reserve.reserve_error})
