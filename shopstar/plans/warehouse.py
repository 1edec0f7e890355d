"""Star-schema builds: the date, product, user and landing-page dimensions and the facts.

Every function is DataFrame in, DataFrame out; writing is left to ``shopstar.sources.store``.
Joins that feed a group-by on a superset of the join key are written join-first, so the
join's hash partitioning on that key already satisfies the aggregation and no third shuffle
is added. Aggregations on the many side run before a join wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import dates
from shopstar.operators.keys import add_surrogate_key


def _null(t) -> F.Column:
    return F.lit(None).cast(t)


# ---------------------------------------------------------------- dimensions


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL calendar date of the orders, with calendar attributes.

    Days without orders are absent; ``dim_calendar`` gives the gap-free version.
    """
    days = orders.select(F.to_date("created_at").alias("date")).where(F.col("date").isNotNull()).distinct()
    return days.select(*dates.calendar_columns(F.col("date")))


def dim_calendar(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Every day from the first to the last date of ``col``, with the date dimension's columns.

    The only non-distributed step is one ``sequence`` over the span's days, which is bounded by
    the calendar (about 365 rows a year), not by the data volume.
    """
    span = df.agg(F.min(F.to_date(col)).alias("lo"), F.max(F.to_date(col)).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(*dates.calendar_columns(F.col("date")))


def dim_product(products: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name); category and description have no source and stay NULL."""
    return products.select("product_id", "product_name").distinct().select(
        "product_id",
        "product_name",
        _null("string").alias("product_category"),
        _null("string").alias("product_description"),
    )


def dim_user(users: DataFrame, with_billing: bool = False) -> DataFrame:
    """Distinct users with names and email.

    The billing columns are declared but, by default, left NULL for compatibility with existing
    loads;
    ``with_billing=True`` fills them from the source.
    """
    if with_billing:
        return users.select(*schemas.USERS.fieldNames()).distinct()
    return users.select("user_id", "first_name", "last_name", "email").distinct().select(
        "user_id",
        "first_name",
        "last_name",
        "email",
        *[_null("string").alias(c) for c in ("billing_city", "billing_state", "billing_country")],
    )


def first_pageviews(pageviews: DataFrame) -> DataFrame:
    """Each session's first pageview: earliest time, ties to the lowest pageview id.

    ``min_by`` over (time, id) is a partial aggregation, so a session with millions of views
    is folded in the map tasks.
    """
    first = F.min_by(
        F.struct("website_pageview_id", "pageview_url", "created_at"), F.struct("created_at", "website_pageview_id")
    )
    return (
        pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(first.alias("f"))
        .select("f.website_pageview_id", "f.created_at", "website_session_id", "f.pageview_url")
    )


def landing_rows(pageviews: DataFrame, drop_null_urls: bool = True, first_only: bool = False) -> DataFrame:
    """The landing-page dimension's rows before numbering (what reports join on)."""
    pv = first_pageviews(pageviews) if first_only else pageviews
    if drop_null_urls:
        pv = pv.where(F.col("pageview_url").isNotNull())
    return pv.select("website_pageview_id", "pageview_url", "created_at", "website_session_id")


def dim_landing_page(
    pageviews: DataFrame, drop_null_urls: bool = True, start: int = 1, first_only: bool = False
) -> DataFrame:
    """One row per pageview (every page viewed counts), numbered by ``landing_page_id``.

    Exact repeated pageview rows each give a row. Ids run from ``start`` without gaps in
    ascending pageview id order; ``start`` above an existing maximum appends. With
    ``first_only`` only each session's first pageview is a landing page.
    """
    rows = landing_rows(pageviews, drop_null_urls, first_only)
    keyed = add_surrogate_key(rows, "landing_page_id", ["website_pageview_id"], start=start)
    return keyed.select("landing_page_id", "pageview_url", "created_at", "website_session_id")


def landing_utm_rows(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """The rows of ``dim_landing_page_utm`` before numbering."""
    pv = pageviews.where(F.col("pageview_url").isNotNull() & F.col("website_session_id").isNotNull())
    ses = sessions.select("website_session_id", "utm_campaign", "utm_source")
    return pv.join(ses, "website_session_id").select(
        "website_pageview_id", "pageview_url", "created_at", "website_session_id", "utm_campaign", "utm_source"
    )


def dim_landing_page_utm(pageviews: DataFrame, sessions: DataFrame, start: int = 1) -> DataFrame:
    """The landing-page dimension with each pageview's session campaign and source.

    Pageviews without a URL, without a session id or with an orphan session id drop out.
    """
    rows = landing_utm_rows(pageviews, sessions)
    keyed = add_surrogate_key(rows, "landing_page_id", ["website_pageview_id"], start=start)
    return keyed.select(
        "landing_page_id", "pageview_url", "created_at", "website_session_id", "utm_campaign", "utm_source"
    )


def append_new_keys(existing: DataFrame | None, new: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows plus the rows of ``new`` whose key is not yet present; existing rows win.

    Running it again with the same ``new`` adds nothing.
    """
    if existing is None:
        return new
    fresh = new.join(existing.select(*key), key, "left_anti")
    return existing.unionByName(fresh)


# ---------------------------------------------------------------- facts


def fact_purchased_items(items: DataFrame, orders: DataFrame, date_only: bool = False) -> DataFrame:
    """One row per (order_id, product_id) of items whose order exists.

    Price and cost are summed (cost over non-NULL values), items counted, and order_date is the
    order's time (its calendar date with ``date_only``). The join on order_id comes first: its
    hash partitioning on order_id already clusters the (order_id, product_id) aggregation.
    """
    o = orders.select("order_id", "created_at")
    joined = items.select("order_id", "product_id", "price_usd", "cogs_usd").join(o, "order_id")
    order_date = F.to_date(F.min("created_at")) if date_only else F.min("created_at")
    return joined.groupBy("order_id", "product_id").agg(
        F.sum("price_usd").cast(schemas.MONEY).alias("price_usd"),
        F.count(F.lit(1)).cast("int").alias("items_purchased"),
        F.sum("cogs_usd").cast(schemas.MONEY).alias("cogs_usd"),
        order_date.alias("order_date"),
    )


def fact_returned_items(items: DataFrame) -> DataFrame:
    """The compatibility returns fact: every order item counted as one returned item.

    Rows are dated by the item. Repeated (order_id, product_id) pairs are kept.
    """
    return items.select(
        "order_id",
        "product_id",
        "price_usd",
        F.lit(1).alias("items_returned"),
        "cogs_usd",
        F.to_date("created_at").alias("return_date"),
    )


def refunded_items(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """One row per refund of an existing item, dated by the refund; an item refunded twice gives two rows.

    The rows aren't numbered, so a filter on return_date reaches the scan of the refunds.
    """
    it = items.select("order_item_id", F.col("order_id"), "product_id", "price_usd", "cogs_usd")
    rf = refunds.select("order_item_refund_id", "order_item_id", "created_at", "return_reason")
    return rf.join(it, "order_item_id").select(
        "order_item_refund_id",
        "order_id",
        "product_id",
        F.lit(1).alias("items_returned"),
        F.col("created_at").alias("return_date"),
        "return_reason",
        "price_usd",
        "cogs_usd",
    )


def fact_refunded_items(refunds: DataFrame, items: DataFrame, start: int = 1) -> DataFrame:
    """The corrected returns fact: ``refunded_items`` with ``return_id``, which numbers rows by refund id."""
    rows = refunded_items(refunds, items)
    keyed = add_surrogate_key(rows, "return_id", ["order_item_refund_id"], start=start)
    return keyed.drop("order_item_refund_id")


_GRAIN = ["date", "product_id", "user_id", "website_session_id"]


def _items_with_orders(items: DataFrame, orders: DataFrame, *extra: str) -> DataFrame:
    o = orders.select("order_id", F.col("created_at").alias("order_created_at"), "user_id", "website_session_id")
    cols = ["order_item_id", "order_id", "product_id", "price_usd", "cogs_usd", *extra]
    return items.select(*cols).join(o, "order_id")


def fact_sales(items: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Items never refunded, by order date, product, user and session (NULL keys are groups).

    Skewed keys (a shared account, a busy day) are absorbed by the partial aggregation that
    runs before the shuffle.
    """
    refunded = refunds.select("order_item_id")
    kept = items.join(refunded, "order_item_id", "left_anti")
    rows = _items_with_orders(kept, orders).withColumn("date", F.to_date("order_created_at"))
    return rows.groupBy(*_GRAIN).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price_usd").cast(schemas.MONEY_SUM).alias("revenue"),
        F.sum("cogs_usd").cast(schemas.MONEY_SUM).alias("cogs"),
    )


def first_refunds(refunds: DataFrame) -> DataFrame:
    """Each refunded item once, with the time of its earliest refund."""
    return refunds.groupBy("order_item_id").agg(F.min("created_at").alias("refunded_at"))


def fact_returns(refunds: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunded items of existing orders, each once at its first refund, by refund date and grain."""
    first = first_refunds(refunds)
    rows = _items_with_orders(items.join(first, "order_item_id"), orders, "refunded_at").withColumn(
        "date", F.to_date("refunded_at")
    )
    return rows.groupBy(*_GRAIN).agg(
        F.count(F.lit(1)).alias("items_returned"),
        F.sum("price_usd").cast(schemas.MONEY_SUM).alias("lost_revenue"),
        F.sum("cogs_usd").cast(schemas.MONEY_SUM).alias("cogs"),
    )


def order_detail(
    orders: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    pageviews: DataFrame,
    products: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Flat 28-column order extract for BI tools.

    Orders must match a user, a session and their primary product and have a time. Each kept
    order gives one row per (pageview of its session, item of the order), a NULL side when
    there is none. Filtering inner joins run first; the two fan-out joins run last. Summing
    price_usd over this extract overstates revenue.
    """
    u = users.select(*schemas.USERS.fieldNames()).distinct()
    s = sessions.select(
        "website_session_id", "is_repeat_session", "utm_source", "utm_campaign", "utm_content", "device_type",
        "http_referer",
    )
    p = products.select("product_id", "product_name", F.col("created_at").alias("product_created_date"))
    base = (
        orders.where(F.col("created_at").isNotNull())
        .join(u, "user_id")
        .join(s, "website_session_id")
        .join(p, orders["primary_product_id"] == p["product_id"])
        .drop("product_id")
    )
    it = items.select(
        "order_id", F.col("product_id").alias("item_product_id"), F.col("price_usd").alias("item_price_usd")
    )
    # Few sessions have an order: only their pageviews are de-duplicated.
    ordered = orders.select("website_session_id").where(F.col("website_session_id").isNotNull()).distinct()
    pv = (
        pageviews.select("website_pageview_id", "website_session_id", "pageview_url")
        .join(ordered, "website_session_id", "left_semi")
        .dropDuplicates(["website_pageview_id"])
        .drop("website_pageview_id")
    )
    with_items = base.join(it, "order_id", "left")
    # The pageview fan-out is an inner join plus the orders without pageviews, instead of one
    # left outer join: adaptive execution can split a skewed key (a session with millions of
    # views) on either side of an inner join, but never on the non-preserved side of an
    # outer join. Sessions with views are found as distinct keys, a partial aggregation.
    viewed = with_items.join(pv, "website_session_id")
    seen = pv.select("website_session_id").distinct()
    unviewed = with_items.join(seen, "website_session_id", "left_anti").withColumn(
        "pageview_url", F.lit(None).cast("string")
    )
    detail = viewed.unionByName(unviewed)
    return detail.select(
        "order_id",
        F.col("created_at").alias("order_date"),
        "user_id",
        "website_session_id",
        "primary_product_id",
        "price_usd",
        "items_purchased",
        "cogs_usd",
        "first_name",
        "last_name",
        "email",
        "billing_city",
        "billing_state",
        "billing_country",
        "is_repeat_session",
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
        "http_referer",
        "pageview_url",
        "product_name",
        "product_created_date",
        "item_product_id",
        "item_price_usd",
        F.month("created_at").alias("month"),
        F.quarter("created_at").alias("quarter"),
        F.year("created_at").alias("year"),
    )
