"""Traffic, conversion and customer analytics over the shop tables.

As in the reports, the many side (pageviews, items) is reduced per session, order or item
before it meets another table, and per-session reductions use partial aggregations
(``min_by``, ``max``, ``count``) so the bot session with a tenth of all pageviews is folded
inside each map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import dates
from shopstar.plans.reports import in_ordered_sessions

# Checkout steps: output column and the URL paths that count as reaching it.
FUNNEL_STEPS: list[tuple[str, list[str] | None]] = [
    ("products", ["/products"]),
    ("product_page", None),  # any path starting with /product/
    ("cart", ["/cart"]),
    ("shipping", ["/shipping"]),
    ("billing", ["/billing", "/billing-2"]),
    ("thank_you", ["/thank-you"]),
]


def url_path(url: F.Column) -> F.Column:
    """The URL up to any '?'."""
    return F.substring_index(url, "?", 1)


def unique_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per pageview id (rows sharing an id are copies)."""
    return pageviews.dropDuplicates(["website_pageview_id"])


def session_entries(pageviews: DataFrame) -> DataFrame:
    """Per session with pageviews: its landing page (earliest view, ties to the lowest id) and whether it is the only view.

    Copies of a view share its id, so they change neither the earliest view nor the range of ids.
    """
    first = F.min_by(F.col("pageview_url"), F.struct("created_at", "website_pageview_id"))
    return (
        pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(first.alias("landing_page"), (F.min("website_pageview_id") == F.max("website_pageview_id")).alias("only_view"))
    )


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Orders per session (order ids are unique, so a count is the distinct count)."""
    return (
        orders.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def landing_page_performance(pageviews: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, bounces and orders per true landing page (the first page of each session)."""
    entries = session_entries(pageviews).join(sessions.select("website_session_id"), "website_session_id")
    per_session = entries.join(orders_per_session(orders), "website_session_id", "left")
    return (
        per_session.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("only_view")).alias("bounced_sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
        .withColumn("bounce_rate", F.col("bounced_sessions") / F.col("sessions"))
        .withColumn("conversion_rate", F.col("orders") / F.col("sessions"))
        .orderBy(F.desc("sessions"), F.asc_nulls_first("landing_page"))
    )


def checkout_funnel_by_month(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per session month: sessions, and sessions reaching each checkout step (in any order)."""
    path = url_path(F.col("pageview_url"))
    flags = []
    for name, paths in FUNNEL_STEPS:
        hit = path.startswith("/product/") if paths is None else path.isin(*paths)
        flags.append(F.max(F.when(hit, 1).otherwise(0)).alias(name))
    reached = (
        pageviews.where(F.col("website_session_id").isNotNull() & F.col("pageview_url").isNotNull())
        .groupBy("website_session_id")
        .agg(*flags)
    )
    s = sessions.select("website_session_id", dates.month_label("created_at").alias("month"))
    steps = [n for n, _ in FUNNEL_STEPS]
    return (
        s.join(reached, "website_session_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in steps],
        )
        .orderBy("month")
    )


def refunded_item_ids(refunds: DataFrame) -> DataFrame:
    return refunds.select("order_item_id").where(F.col("order_item_id").isNotNull()).distinct()


def refund_rate_by_product(
    items: DataFrame, orders: DataFrame, refunds: DataFrame, products: DataFrame
) -> DataFrame:
    """Per product: items sold (of existing orders), items refunded (once each), rate and value.

    ``refunded_value`` is the summed price of the refunded items, 0.00 when none was refunded.
    """
    sold = items.join(orders.select("order_id"), "order_id", "left_semi")
    flagged = sold.join(refunded_item_ids(refunds).withColumn("refunded", F.lit(1)), "order_item_id", "left")
    per_product = flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("bigint").alias("items_refunded"),
        F.sum(F.when(F.col("refunded") == 1, F.col("price_usd"))).alias("refunded_value"),
    )
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return per_product.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "items_sold",
        "items_refunded",
        (F.col("items_refunded") / F.col("items_sold")).alias("refund_rate"),
        F.coalesce(F.col("refunded_value"), F.lit(0)).cast(schemas.MONEY_SUM).alias("refunded_value"),
    )


def customer_value_summary(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last order time, revenue, items bought and items refunded."""
    buyers = orders.where(F.col("user_id").isNotNull())
    summary = buyers.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.sum("price_usd").cast(schemas.MONEY_SUM).alias("revenue"),
        F.sum("items_purchased").cast("bigint").alias("items"),
    )
    # Item ids are unique and refunded ids are de-duplicated, so each refunded item joins once
    # and a plain count per order is its number of distinct refunded items.
    refunded = (
        items.select("order_item_id", "order_id")
        .join(refunded_item_ids(refunds), "order_item_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(buyers.select("order_id", "user_id"), "order_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("refunded_items"))
    )
    return summary.join(refunded, "user_id", "left").select(
        "user_id",
        "orders",
        "first_order_at",
        "last_order_at",
        "revenue",
        "items",
        F.coalesce(F.col("refunded_items"), F.lit(0)).cast("bigint").alias("refunded_items"),
    )


# ------------------------------------------------------------------ approximate dashboards


def approx_distinct_visitors_by_month(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per month (HyperLogLog++, fixed memory per group)."""
    return (
        sessions.groupBy(dates.month_label("created_at").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors"))
        .orderBy("month")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per year, as actual prices (rank error 1/accuracy)."""
    q = F.percentile_approx("price_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("price_usd").isNotNull())
        .groupBy(F.year("created_at").alias("year"))
        .agg(q.alias("q"))
        .select("year", *[F.col("q")[i].cast(schemas.MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
        .orderBy("year")
    )


def approx_orders_by_page(pageviews: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per URL viewed in the order's session (no exact distinct shuffle)."""
    pages = in_ordered_sessions(pageviews.select("website_session_id", "pageview_url"), orders).distinct()
    o = orders.select("website_session_id", "order_id").where(F.col("website_session_id").isNotNull())
    return (
        pages.join(o, "website_session_id")
        .groupBy("pageview_url")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("number_of_orders"))
        .orderBy(F.desc("number_of_orders"))
    )


# ------------------------------------------------------------------ trends


def conversion_by_month(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions per month, sessions with at least one order, and their ratio."""
    converted = (
        orders.select("website_session_id").where(F.col("website_session_id").isNotNull()).distinct()
        .withColumn("converted", F.lit(1))
    )
    return (
        sessions.select("website_session_id", dates.month_label("created_at").alias("month"))
        .join(converted, "website_session_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converted_sessions"),
        )
        .withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions"))
        .orderBy("month")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Buyers by the month of their first order (cohort) and how many order again k months on.

    Each buyer's set of active months is collected in one shuffle by buyer (with map-side
    partial sets). The set is bounded by the calendar, at most twelve months a year, however
    many orders the buyer placed, so even a buyer with a third of all orders is one small row.
    Its smallest month is the cohort; cohort sizes come from a window over the cohort's month
    offsets, again bounded by the calendar.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    per_buyer = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(month).alias("months"))
    )
    active = per_buyer.select(F.array_min("months").alias("cohort"), F.explode("months").alias("active_month"))
    counts = (
        active.select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            F.months_between("active_month", "cohort").cast("int").alias("months_since_first"),
        )
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .withColumn("retention_rate", F.col("buyers") / F.col("cohort_size"))
        .orderBy("cohort_month", "months_since_first")
    )


def page_flow(pageviews: DataFrame) -> DataFrame:
    """Per page and page viewed next in the session (NULL where the visitor leaves): views and their share.

    Views are put in order per session and day. What follows a day's last view comes from one row
    per session and day, so that no task has to sort all views of a very long session.
    """
    views = (
        unique_pageviews(pageviews)
        .where(F.col("website_session_id").isNotNull() & F.col("pageview_url").isNotNull())
        .select(
            "website_session_id",
            F.to_date("created_at").alias("day"),
            F.struct("created_at", "website_pageview_id").alias("at"),
            url_path(F.col("pageview_url")).alias("page"),
        )
    )
    in_day = Window.partitionBy("website_session_id", "day").orderBy("at")
    same_day = views.select("page", F.lead("page").over(in_day).alias("next_page")).where("next_page IS NOT NULL")
    days = views.groupBy("website_session_id", "day").agg(
        F.min_by("page", "at").alias("first_page"), F.max_by("page", "at").alias("page")
    )
    next_day = F.lead("first_page").over(Window.partitionBy("website_session_id").orderBy("day"))
    steps = same_day.unionByName(days.select("page", next_day.alias("next_page")))
    counts = steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("views"))
    share = F.col("views") / F.sum("views").over(Window.partitionBy("page"))
    return counts.select("page", "next_page", "views", share.alias("share"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Per pair of products in a common order: orders with both, with each, and the lift over chance."""
    bought = items.select("order_id", "product_id").distinct()
    n = bought.agg(F.count_distinct("order_id")).first()[0]
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a = bought.select("order_id", F.col("product_id").alias("product_a"))
    b = bought.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def reconcile_orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored item count or price differs from what their items add up to."""
    found = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price_usd").alias("total"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(20,2)")
    return (
        orders.select("order_id", "items_purchased", "price_usd").join(found, "order_id", "left")
        .withColumns({"items_found": F.coalesce("n", F.lit(0)).cast("long"), "items_total": total})
        .where((F.col("items_purchased") != F.col("items_found")) | (F.col("price_usd") != F.col("items_total")))
        .select(
            "order_id", "items_purchased", "items_found", "price_usd", "items_total",
            (F.col("price_usd") - F.col("items_total")).cast("decimal(21,2)").alias("difference"),
        )
    )


# ------------------------------------------------------------------ visits


def split_into_visits(pageviews: DataFrame, away: str = "30 minutes") -> DataFrame:
    """Each session's pageviews cut into visits wherever more than ``away`` passed between two of them.

    A bot's session can hold a tenth of all pageviews, so they are first cut within each day. What is left
    per session is at most a few visits for every day, and those that touch across midnight are joined.
    """
    gap = F.expr(f"INTERVAL {away}")
    once = pageviews.where(F.col("website_session_id").isNotNull()).dropDuplicates(["website_pageview_id"])

    def numbered(rows: DataFrame, *within: str) -> DataFrame:
        """Rows numbered by the visit they belong to, in the order of their start."""
        order = Window.partitionBy(*within).orderBy("started_at", "first_id")
        opens = F.coalesce(F.col("started_at") > F.lag("ended_at").over(order) + gap, F.lit(True)).cast("long")
        return rows.withColumn("opens", opens).withColumn("visit_no", F.sum("opens").over(order))

    single = once.select(
        "website_session_id", F.to_date("created_at").alias("day"), F.col("website_pageview_id").alias("first_id"),
        F.col("website_pageview_id").alias("last_id"), F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"),
        F.lit(1).cast("long").alias("pageviews"), F.col("pageview_url").alias("entry_page"), F.col("pageview_url").alias("exit_page"),
    )

    def merged(rows: DataFrame, *key: str) -> DataFrame:
        first, last = F.struct("started_at", "first_id"), F.struct("ended_at", "last_id")
        return rows.groupBy(*key, "visit_no").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("pageviews").alias("pageviews"),
            F.min_by("entry_page", first).alias("entry_page"), F.max_by("exit_page", last).alias("exit_page"),
            F.min_by("first_id", first).alias("first_id"), F.max_by("last_id", last).alias("last_id"),
        )

    by_day = merged(numbered(single, "website_session_id", "day"), "website_session_id", "day").drop("visit_no")
    visits = merged(numbered(by_day, "website_session_id"), "website_session_id")
    return visits.drop("first_id", "last_id")
