"""Revenue shared among the campaigns whose visits led a buyer to an order.

An order's touches are all sessions of its buyer up to the order. Pairing every order with all
its touches would grow with the square of a busy account, so running totals over each buyer's
time line are used instead, taken day by day: a shared account with a large part of all
sessions is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = ["user_id", "day"]


def _time_lines(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and sessions of known buyers as rows (user_id, day, at, price, touch); ``touch`` is NULL for orders.

    ``at`` sorts a session before an order of the same time, and equal sessions by their id.
    """
    when = (F.to_date("created_at").alias("day"), F.col("created_at"))
    visits = sessions.select(
        "user_id", *when, F.lit(0).alias("kind"), F.col("website_session_id").alias("id"),
        F.lit(None).cast("decimal(10,2)").alias("price"), F.struct("utm_campaign").alias("touch"),
    )
    sales = orders.select(
        "user_id", *when, F.lit(1).alias("kind"), F.col("order_id").alias("id"),
        F.col("price_usd").alias("price"), F.lit(None).cast("struct<utm_campaign:string>").alias("touch"),
    )
    known = visits.unionByName(sales).where("user_id IS NOT NULL AND created_at IS NOT NULL")
    return known.select(*_DAY, F.struct("created_at", "kind", "id").alias("at"), "kind", "price", "touch")


def _orders_with_touches(events: DataFrame) -> DataFrame:
    """The events with ``touches`` so far, the buyer's ``first`` touch and the ``last`` one so far."""
    visit = F.col("kind") == 0
    days = events.groupBy(*_DAY).agg(
        F.count_if(visit).alias("n"),
        F.min_by("touch", F.when(visit, F.col("at"))).alias("opening"),
        F.max_by("touch", F.when(visit, F.col("at"))).alias("closing"),
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    until = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        *_DAY,
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("touches_before"),
        F.first("opening", ignorenulls=True).over(until).alias("first"),
        F.last("closing", ignorenulls=True).over(earlier).alias("last_before"),
    )
    so_far = Window.partitionBy(*_DAY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.join(days, _DAY).select(
        *_DAY, "at", "kind", "price", "touch", "first",
        (F.col("touches_before") + F.count("touch").over(so_far)).alias("touches"),
        F.coalesce(F.last("touch", ignorenulls=True).over(so_far), "last_before").alias("last"),
    )


def _touch_shares(events: DataFrame) -> DataFrame:
    """Per session: the orders that follow it, and what it earns of them when touches share evenly."""
    events = events.withColumns(
        {"sale": F.when(F.col("touches") > 0, F.col("kind")).otherwise(0), "part": F.expr("try_divide(double(price), touches)")}
    )
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = events.groupBy(*_DAY).agg(F.sum("sale").alias("sales"), F.coalesce(F.sum("part"), F.lit(0.0)).alias("parts"))
    days = days.select(*_DAY, F.sum("sales").over(later).alias("sales_from"), F.sum("parts").over(later).alias("parts_from"))
    so_far = Window.partitionBy(*_DAY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = events.join(days, _DAY).select(
        "user_id", "touch",
        (F.col("sales_from") - F.sum("sale").over(so_far)).alias("orders"),
        (F.col("parts_from") - F.coalesce(F.sum("part").over(so_far), F.lit(0.0))).alias("earned"),
    )
    return shares.where("touch IS NOT NULL AND orders > 0")


def attribute_revenue_to_campaigns(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per campaign (NULL: direct traffic): orders it touched, and its first-, last- and shared-touch revenue.

    Orders without a buyer, or whose buyer has no session up to then, are left out. Each revenue
    column adds up to the price of all other orders.
    """
    events = _orders_with_touches(_time_lines(orders, sessions))
    touched = events.where("kind = 1 AND touches > 0")
    # The orders that a buyer's campaign touched are those after its earliest session.
    shared = (
        _touch_shares(events)
        .groupBy("user_id", F.col("touch.utm_campaign").alias("utm_campaign"))
        .agg(F.max("orders").alias("orders"), F.sum("earned").alias("linear"))
    )
    credits = (
        shared.select("utm_campaign", "orders", "linear")
        .unionByName(touched.select(F.col("first.utm_campaign").alias("utm_campaign"), F.col("price").alias("first")), True)
        .unionByName(touched.select(F.col("last.utm_campaign").alias("utm_campaign"), F.col("price").alias("last")), True)
    )
    zero = F.lit(0)
    return credits.groupBy("utm_campaign").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.coalesce(F.sum("first"), zero).cast("decimal(20,2)").alias("first_touch_revenue"),
        F.coalesce(F.sum("last"), zero).cast("decimal(20,2)").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"),
    )
