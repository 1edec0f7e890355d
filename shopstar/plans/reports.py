"""Business reports over the source tables and the warehouse tables.

Plan shape, applied throughout:

* The many side is aggregated to the join key (or the report key plus the join key) before it
  meets a dimension, so joins see one row per key and a hot key (a shared account, a bot
  session) shrinks to one row in the partial aggregation instead of skewing a join task.
* Month parameters become ranges on the raw timestamp, which Spark pushes into the parquet
  scan, instead of ``date_format(ts) = month``, which it cannot push.
* Means are ``sum / count(*)`` rounded once from exact integers (``functions.numeric``), so
  rows with NULL cost still count in the divisor, as these reports have always defined them.
* Top-k reports end in ``orderBy(...).limit(k)`` with full tie-breakers, which Spark runs as
  a per-partition top-k (``TakeOrderedAndProject``) rather than a global sort.
* Single-partition windows (year-over-year lags) run only over already-aggregated rows, one
  per year.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import dates
from shopstar.functions.numeric import mean_money, percent_change
from shopstar.plans import warehouse

_SUM = schemas.MONEY_SUM


def _known_users(users: DataFrame, *cols: str) -> DataFrame:
    """One row per user id with the requested columns (source rows sharing an id are copies)."""
    return users.select("user_id", *cols).where(F.col("user_id").isNotNull()).distinct()


def _daily_revenue(orders: DataFrame) -> DataFrame:
    return (
        orders.select(F.to_date("created_at").alias("date"), "price_usd")
        .groupBy("date")
        .agg(F.sum("price_usd").alias("revenue"))
    )


# ------------------------------------------------------------------ first pass


def revenue_by_calendar_month(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar year and month through the date dimension, in time order.

    Orders are first reduced to one row per day; only that daily series meets the dimension.
    """
    d = dim_date.select("date", "year", "month")
    joined = _daily_revenue(orders).join(d, "date")
    return (
        joined.groupBy("year", "month")
        .agg(F.sum("revenue").cast(_SUM).alias("total_revenue"))
        .orderBy("year", "month")
    )


def _with_previous_year(yearly: DataFrame, partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy("year") if partition else Window.orderBy("year")
    prev = F.lag("total_revenue").over(w)
    return yearly.withColumn("previous_year_revenue", prev.cast(_SUM)).withColumn(
        "yoy_change", (F.col("total_revenue") - F.col("previous_year_revenue")).cast("decimal(21,2)")
    ).withColumn("yoy_percentage_change", percent_change(F.col("yoy_change"), F.col("previous_year_revenue")))


def revenue_yoy(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly revenue beside the previous year present (the previous row, even across a gap)."""
    d = dim_date.select("date", "year")
    yearly = (
        _daily_revenue(orders)
        .join(d, "date")
        .groupBy("year")
        .agg(F.sum("revenue").cast(_SUM).alias("total_revenue"))
    )
    return _with_previous_year(yearly).orderBy("year")


def _orders_by_user(orders: DataFrame) -> DataFrame:
    """Sales and profit per buyer; an order with NULL cost adds to sales but not to profit."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("price_usd").alias("sales"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("profit"),
        )
    )


def sales_profit_by_region(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Sales and profit per billing state and country of known buyers, highest sales first."""
    u = _known_users(users, "billing_state", "billing_country")
    return (
        _orders_by_user(orders)
        .join(u, "user_id")
        .groupBy("billing_state", "billing_country")
        .agg(
            F.sum("sales").cast(_SUM).alias("total_sales"),
            F.sum("profit").cast("decimal(21,2)").alias("total_profit"),
        )
        .orderBy(F.desc("total_sales"), "billing_state", "billing_country")
    )


def top_return_dates(refunds: DataFrame, k: int = 2) -> DataFrame:
    """The k dates with the most refund rows; ties go to the earlier date."""
    return (
        refunds.groupBy(F.to_date("created_at").alias("return_date"))
        .agg(F.count("order_item_refund_id").alias("number_of_returns"))
        .orderBy(F.desc("number_of_returns"), F.asc_nulls_first("return_date"))
        .limit(k)
    )


def sales_trend(orders: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month label, in label order (the revenue-trend dashboard)."""
    return (
        orders.groupBy(dates.month_label("created_at").alias("month_year"))
        .agg(F.sum("price_usd").cast(_SUM).alias("total_sales"))
        .orderBy("month_year")
    )


def top_customers_weighted(orders: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Top k (user, year) pairs of known buyers by the sum of price x items_purchased."""
    spend = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.year("created_at").alias("year"))
        .agg(F.sum(F.col("price_usd") * F.col("items_purchased")).cast(_SUM).alias("total_spent"))
    )
    u = _known_users(users, "first_name", "last_name")
    return (
        spend.join(u, "user_id")
        .select("user_id", "first_name", "last_name", "year", "total_spent")
        .orderBy(F.desc("total_spent"), "user_id", F.asc_nulls_first("year"))
        .limit(k)
    )


def refunds_by_weekday(refunds: DataFrame, month: str = "2021-03") -> DataFrame:
    """Refund rows per weekday over one whole month, Sunday first; empty weekdays are absent."""
    return (
        refunds.where(dates.in_month("created_at", month))
        .groupBy(F.date_format(F.to_date("created_at"), "EEEE").alias("day_of_week"))
        .agg(F.count("order_item_refund_id").alias("number_of_returns"))
        .orderBy(dates.list_position(F.col("day_of_week"), dates.WEEKDAYS_SUNDAY_FIRST))
    )


def product_averages_weighted(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per month, quarter and primary product name: mean of price x items and mean cost per order."""
    per = (
        orders.where(F.col("primary_product_id").isNotNull())
        .groupBy(
            dates.month_label("created_at").alias("month_year"),
            F.quarter("created_at").alias("quarter"),
            F.col("primary_product_id").alias("product_id"),
        )
        .agg(
            F.sum(F.col("price_usd") * F.col("items_purchased")).alias("rev"),
            F.sum("cogs_usd").alias("cogs"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    names = products.select("product_id", "product_name").distinct()
    return (
        per.join(names, "product_id")
        .groupBy("month_year", "quarter", "product_name")
        .agg(F.sum("rev").alias("rev"), F.sum("cogs").alias("cogs"), F.sum("n").alias("n"))
        .select(
            "month_year",
            "quarter",
            "product_name",
            mean_money(F.col("rev"), F.col("n")).alias("avg_revenue"),
            mean_money(F.col("cogs"), F.col("n")).alias("avg_cogs"),
        )
        .orderBy("month_year", "quarter", "product_name")
    )


def monthly_avg_revenue_weighted(orders: DataFrame) -> DataFrame:
    """Per month label: sum of price x items_purchased over the number of orders."""
    return (
        orders.groupBy(dates.month_label("created_at").alias("month_year"))
        .agg(
            F.sum(F.col("price_usd") * F.col("items_purchased")).alias("rev"),
            F.count(F.lit(1)).alias("n"),
        )
        .select("month_year", mean_money(F.col("rev"), F.col("n")).alias("avg_revenue"))
        .orderBy("month_year")
    )


def daily_purchases(orders: DataFrame, users: DataFrame, month: str = "2021-03") -> DataFrame:
    """Orders per day of one month by buyers known in users."""
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    return (
        orders.where(dates.in_month("created_at", month))
        .join(known, "user_id", "left_semi")
        .groupBy(F.to_date("created_at").alias("purchase_date"))
        .agg(F.count("order_id").alias("purchase_count"))
        .orderBy("purchase_date")
    )


def daily_purchases_by_city(orders: DataFrame, users: DataFrame, month: str = "2021-03") -> DataFrame:
    """Orders per day and non-NULL billing city of one month by known buyers."""
    cities = _known_users(users, "billing_city").where(F.col("billing_city").isNotNull())
    per_user_day = (
        orders.where(dates.in_month("created_at", month) & F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("created_at").alias("purchase_date"))
        .agg(F.count("order_id").alias("n"))
    )
    return (
        per_user_day.join(cities, "user_id")
        .groupBy("purchase_date", "billing_city")
        .agg(F.sum("n").alias("purchase_count"))
        .orderBy("purchase_date", "billing_city")
    )


def _session_orders(orders: DataFrame) -> DataFrame:
    return orders.select("website_session_id", "order_id").where(F.col("website_session_id").isNotNull())


def in_ordered_sessions(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows whose session has an order. Few sessions have one, so this comes before any de-duplication."""
    ordered = _session_orders(orders).select("website_session_id").distinct()
    return rows.join(ordered, "website_session_id", "left_semi").select(*rows.columns)


def orders_by_page(pageviews: DataFrame, orders: DataFrame, first_only: bool = False) -> DataFrame:
    """Distinct orders per URL viewed anywhere in the order's session, most orders first.

    Pageviews of sessions with an order shrink to distinct (session, URL) pairs before the join, so
    repeated rows and a bot session with millions of views become a handful of rows. ``first_only=True``
    counts only each session's true landing page (its first pageview).
    """
    viewed = in_ordered_sessions(pageviews, orders)
    source = warehouse.first_pageviews(viewed) if first_only else viewed
    pages = source.select("website_session_id", "pageview_url").distinct()
    # Order ids are unique and each order has one session, so after the (session, URL)
    # de-duplication every (URL, order) pair occurs once: a count is the distinct count.
    return (
        pages.join(_session_orders(orders), "website_session_id")
        .groupBy("pageview_url")
        .agg(F.count(F.lit(1)).alias("number_of_orders"))
        .orderBy(F.desc("number_of_orders"), F.asc_nulls_first("pageview_url"))
    )


def orders_by_device(sessions: DataFrame, orders: DataFrame, via: str = "user_id") -> DataFrame:
    """Distinct orders per device type.

    ``via='user_id'`` (the established report) counts an order under every device its buyer ever
    used; ``via='website_session_id'`` uses only the device of the order's own session.
    """
    devices = sessions.select(via, "device_type").where(F.col(via).isNotNull()).distinct()
    o = orders.select(via, "order_id").where(F.col(via).isNotNull())
    # (key, device) pairs are distinct and order ids unique, so each (device, order) pair
    # occurs once: a count is the distinct count.
    return (
        devices.join(o, via)
        .groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("number_of_orders"))
        .orderBy(F.desc("number_of_orders"), F.asc_nulls_first("device_type"))
    )


# ------------------------------------------------------------------ second pass


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Revenue per year and month straight from the orders, in time order."""
    return (
        orders.groupBy(F.year("created_at").alias("order_year"), F.month("created_at").alias("order_month"))
        .agg(F.sum("price_usd").cast(_SUM).alias("total_revenue"))
        .orderBy("order_year", "order_month")
    )


def revenue_change(orders: DataFrame) -> DataFrame:
    """Yearly revenue and its change from the previous year present."""
    yearly = orders.groupBy(F.year("created_at").alias("year")).agg(
        F.sum("price_usd").cast(_SUM).alias("total_revenue")
    )
    prev = F.lag("total_revenue").over(Window.orderBy("year"))
    return yearly.select(
        "year", "total_revenue", (F.col("total_revenue") - prev).cast("decimal(21,2)").alias("revenue_change")
    ).orderBy("year")


def sales_profit_by_state(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``sales_profit_by_region`` with the keys named state and country."""
    return sales_profit_by_region(orders, users).withColumnsRenamed(
        {"billing_state": "state", "billing_country": "country"}
    )


def top_returned_products(returns: DataFrame, products: DataFrame, k: int = 2) -> DataFrame:
    """Product names with the most returned items and their summed price.

    Works on either returns fact (``fact_returned_items`` or ``fact_refunded_items``). Ids
    sharing a name merge; ties go to the name first in ascending order, NULL first.
    """
    per_product = returns.groupBy("product_id").agg(
        F.sum("items_returned").alias("n"), F.sum("price_usd").alias("value")
    )
    names = products.select("product_id", "product_name").distinct()
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("n").cast("bigint").alias("total_items_returned"),
            F.sum("value").cast(_SUM).alias("lost_revenue"),
        )
        .orderBy(F.desc("total_items_returned"), F.asc_nulls_first("product_name"))
        .limit(k)
    )


def sales_by_year_month(orders: DataFrame) -> DataFrame:
    """``sales_trend`` with the label named year_month."""
    return sales_trend(orders).withColumnRenamed("month_year", "year_month")


def top_customers(orders: DataFrame, k: int = 5) -> DataFrame:
    """Top k (user_id, year) groups by plain revenue; NULL user is a group, no users check."""
    return (
        orders.groupBy("user_id", F.year("created_at").alias("order_year"))
        .agg(F.sum("price_usd").cast(_SUM).alias("total_spent"))
        .orderBy(F.desc("total_spent"), F.asc_nulls_first("user_id"), F.asc_nulls_first("order_year"))
        .limit(k)
    )


def returns_by_weekday(returns: DataFrame, month: str = "2022-06") -> DataFrame:
    """Returned items per weekday of one month, Monday first, over a fact with a DATE return_date."""
    first, last = dates.month_days(month)
    d = F.to_date("return_date")
    return (
        returns.where(d.between(dates.date_literal(first), dates.date_literal(last)))
        .groupBy(F.date_format(d, "EEEE").alias("day_of_week"))
        .agg(F.sum("items_returned").cast("bigint").alias("total_returns"))
        .orderBy(dates.list_position(F.col("day_of_week"), dates.WEEKDAYS_MONDAY_FIRST))
    )


def product_averages(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name and month: mean order price and mean cost per order."""
    per = (
        orders.where(F.col("primary_product_id").isNotNull())
        .groupBy(
            F.year("created_at").alias("order_year"),
            F.month("created_at").alias("order_month"),
            F.quarter("created_at").alias("order_quarter"),
            F.col("primary_product_id").alias("product_id"),
        )
        .agg(F.sum("price_usd").alias("rev"), F.sum("cogs_usd").alias("cogs"), F.count(F.lit(1)).alias("n"))
    )
    names = products.select("product_id", F.col("product_name").alias("product_line")).distinct()
    return (
        per.join(names, "product_id")
        .groupBy("product_line", "order_year", "order_month", "order_quarter")
        .agg(F.sum("rev").alias("rev"), F.sum("cogs").alias("cogs"), F.sum("n").alias("n"))
        .select(
            "product_line",
            "order_year",
            "order_month",
            "order_quarter",
            mean_money(F.col("rev"), F.col("n")).alias("avg_revenue"),
            mean_money(F.col("cogs"), F.col("n")).alias("avg_cogs"),
        )
        .orderBy("order_year", "order_month", "product_line")
    )


def monthly_averages(orders: DataFrame) -> DataFrame:
    """Per year and month: mean order price and mean cost (NULL cost counts in the divisor)."""
    return (
        orders.groupBy(F.year("created_at").alias("order_year"), F.month("created_at").alias("order_month"))
        .agg(F.sum("price_usd").alias("rev"), F.sum("cogs_usd").alias("cogs"), F.count(F.lit(1)).alias("n"))
        .select(
            "order_year",
            "order_month",
            mean_money(F.col("rev"), F.col("n")).alias("avg_revenue"),
            mean_money(F.col("cogs"), F.col("n")).alias("avg_cogs"),
        )
        .orderBy("order_year", "order_month")
    )


def purchasing_cities(
    users: DataFrame, orders: DataFrame, month: str = "2024-03", whole_last_day: bool = False
) -> DataFrame:
    """Distinct billing cities (NULL included) of users with an order in the month.

    By default the range ends at 00:00:00 of the month's last day, inclusive (a ``BETWEEN`` on
    the first and last dates, as this report has always been run); ``whole_last_day=True``
    takes the whole month.
    """
    first, last = dates.month_days(month)
    ts = F.col("created_at")
    if whole_last_day:
        in_range = dates.in_month(ts, month)
    else:
        in_range = ts.between(dates.ts_literal(f"{first} 00:00:00"), dates.ts_literal(f"{last} 00:00:00"))
    # Distinct buyers first: a buyer with a huge number of orders becomes one row before the
    # semi-join, whose right side adaptive execution could not split.
    buyers = orders.where(in_range & F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(buyers, "user_id", "left_semi").select("billing_city").distinct()


def orders_by_page_campaign(orders: DataFrame, landing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct orders per landing-page URL, campaign and source, through the landing dimension."""
    viewed = in_ordered_sessions(landing.select("website_session_id", "pageview_url"), orders)
    pages = viewed.withColumnRenamed("pageview_url", "landing_page").distinct()
    s = sessions.select("website_session_id", "utm_campaign", "utm_source")
    return (
        _session_orders(orders)
        .join(s, "website_session_id")
        .join(pages, "website_session_id")
        .groupBy("landing_page", "utm_campaign", "utm_source")
        # Unique orders, one session each, unique session rows, distinct (session, page):
        # every (page, order) pair occurs once, so a count is the distinct count.
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(
            F.desc("order_count"),
            F.asc_nulls_first("landing_page"),
            F.asc_nulls_first("utm_campaign"),
            F.asc_nulls_first("utm_source"),
        )
    )


def product_sales_by_device(
    orders: DataFrame, sessions: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Item rows per product name on the device of each order's own session."""
    order_device = _session_orders(orders).join(
        sessions.select("website_session_id", "device_type"), "website_session_id"
    )
    # Items meet their order's device directly (an order has only a few items, so summing
    # per order first would cost a shuffle and save almost nothing); the partial aggregation
    # by (device, product) then folds the rows before the next shuffle.
    per_device = (
        items.select("order_id", "product_id")
        .join(order_device.select("order_id", "device_type"), "order_id")
        .groupBy("device_type", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = products.select("product_id", "product_name").distinct()
    return (
        per_device.join(names, "product_id")
        .groupBy("device_type", "product_name")
        .agg(F.sum("n").cast("bigint").alias("product_sales"))
        .orderBy(F.asc_nulls_first("device_type"), F.desc("product_sales"), F.asc_nulls_first("product_name"))
    )


# ------------------------------------------------------------------ README reports


def revenue_yoy_by_region(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Year-over-year revenue per billing country and state of known buyers."""
    per_user_year = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.year("created_at").alias("year"))
        .agg(F.sum("price_usd").alias("rev"))
    )
    u = _known_users(users, "billing_country", "billing_state")
    yearly = (
        per_user_year.join(u, "user_id")
        .groupBy("billing_country", "billing_state", "year")
        .agg(F.sum("rev").cast(_SUM).alias("total_revenue"))
    )
    return _with_previous_year(yearly, ["billing_country", "billing_state"]).orderBy(
        F.asc_nulls_first("billing_country"), F.asc_nulls_first("billing_state"), "year"
    )


def product_revenue_by_quarter(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean order price per product line, year and quarter, from the quarter's own sums."""
    per = (
        orders.where(F.col("primary_product_id").isNotNull())
        .groupBy(
            F.year("created_at").alias("year"),
            F.quarter("created_at").alias("quarter"),
            F.col("primary_product_id").alias("product_id"),
        )
        .agg(F.sum("price_usd").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    names = products.select("product_id", F.col("product_name").alias("product_line")).distinct()
    return (
        per.join(names, "product_id")
        .groupBy("product_line", "year", "quarter")
        .agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"))
        .select("product_line", "year", "quarter", mean_money(F.col("rev"), F.col("n")).alias("avg_revenue"))
        .orderBy("year", "quarter", "product_line")
    )


def top_refunded_products_in_month(
    refunded: DataFrame, products: DataFrame, month: str = "2024-06", k: int = 2
) -> DataFrame:
    """``top_returned_products`` over the refunds fact, restricted to one whole month."""
    return top_returned_products(refunded.where(dates.in_month("return_date", month)), products, k)


def orders_by_campaign(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders per UTM campaign of the order's own session; each order counts once overall."""
    s = sessions.select("website_session_id", "utm_campaign")
    return (
        _session_orders(orders)
        .join(s, "website_session_id")
        .groupBy("utm_campaign")
        # Unique orders joined to unique sessions: one row per order.
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("utm_campaign"))
    )


def campaign_device_performance(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, revenue and conversion rate per campaign and device type.

    Orders are first summed per session, so the session join is one-to-one.
    """
    per_session = (
        orders.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("price_usd").alias("rev"))
    )
    s = sessions.select("website_session_id", "utm_campaign", "device_type")
    return (
        s.join(per_session, "website_session_id", "left")
        .groupBy("utm_campaign", "device_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.sum("rev"), F.lit(0)).cast(_SUM).alias("revenue"),
        )
        .withColumn("conversion_rate", F.col("order_count").cast("double") / F.col("sessions").cast("double"))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("utm_campaign"), F.asc_nulls_first("device_type"))
    )


def returns_by_product_user(fact_returns: DataFrame) -> DataFrame:
    """Returned items and lost revenue per product and buyer, from the returns fact."""
    return fact_returns.groupBy("product_id", "user_id").agg(
        F.sum("items_returned").cast("bigint").alias("items_returned"),
        F.sum("lost_revenue").cast(_SUM).alias("lost_revenue"),
    )


def slice_fact(
    fact: DataFrame,
    dims: dict[str, tuple[DataFrame, str]],
    by: list[str],
    measures: dict[str, str],
    where: str | None = None,
) -> DataFrame:
    """Sum a fact by any attributes of the fact or of its dimensions, with an optional filter.

    ``dims`` maps a dimension name to (dimension DataFrame, join key shared with the fact);
    only dimensions that supply a column of ``by`` or ``where`` are joined. ``measures`` maps
    output names to fact columns to sum. ``where`` is SQL text over fact and dimension
    columns. Fact rows that a dimension doesn't know count under NULL attributes, so slices always
    add up to the fact. The fact is first summed to the grain of the fact columns and join keys it needs,
    so each dimension join sees one row per key and period instead of every fact row.
    """
    mentioned = set(by)
    if where:
        names = re.sub(r"'(?:[^'\\]|\\.)*'", " ", where)  # words inside text literals name nothing
        mentioned |= set(re.findall(r"[A-Za-z_][A-Za-z_0-9]*", names))
    needed = []
    for dim, key in dims.values():
        if key in fact.columns and any(c in mentioned for c in dim.columns if c != key):
            needed.append((dim, key))
    keep = [c for c in fact.columns if c in mentioned or any(c == k for _, k in needed)]
    # Partial sums get private names: a filtered fact column may also be a measure.
    partial = fact.groupBy(*keep).agg(*[F.sum(col).alias(f"__sum_{out}") for out, col in measures.items()])
    joined = partial
    for dim, key in needed:
        joined = joined.join(dim, key, "left")
    if where:
        joined = joined.where(F.expr(where))
    return joined.groupBy(*by).agg(*[F.sum(f"__sum_{out}").alias(out) for out in measures]).orderBy(*by)


def sales_returns_cube(fact_sales: DataFrame, fact_returns: DataFrame, users: DataFrame) -> DataFrame:
    """Sums of both facts for every period (month, quarter, year, all), product and country, with all subtotals.

    Both facts shrink to one row per month, product and country before they are spread over the levels. A
    total over all products has a NULL product_id; one over all countries has all_countries set.
    """
    sums = {"items_sold": "bigint", "revenue": _SUM, "items_returned": "bigint", "lost_revenue": _SUM}
    countries = users.select("user_id", "billing_country").dropDuplicates(["user_id"])
    month = F.trunc("date", "month").alias("month")

    def by_user(fact: DataFrame) -> DataFrame:
        measures = [F.sum(c).alias(c) if c in fact.columns else F.sum(F.lit(0)).alias(c) for c in sums]
        return fact.groupBy(month, "product_id", "user_id").agg(*measures)

    both = by_user(fact_sales).unionByName(by_user(fact_returns)).join(countries, "user_id", "left")
    months = both.groupBy("month", "product_id", "billing_country").agg(*[F.sum(c).alias(c) for c in sums])
    year = F.date_format("month", "yyyy")
    quarter = F.concat(year, F.lit("-Q"), F.quarter("month"))
    periods = F.explode(F.array(F.lit("all"), year, quarter, F.date_format("month", "yyyy-MM")))
    levels = [["period", "product_id", "billing_country"], ["period", "product_id"], ["period", "billing_country"], ["period"]]
    return (
        months.withColumn("period", periods)
        .groupingSets([[F.col(c) for c in level] for level in levels], *map(F.col, levels[0]))
        .agg((F.grouping("billing_country") == 1).alias("all_countries"), *[F.sum(c).cast(t).alias(c) for c, t in sums.items()])
        .select("period", "product_id", "all_countries", "billing_country", *sums)
    )
