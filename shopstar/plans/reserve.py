"""Money to set aside for returns: what will still be refunded for items already sold.

Items differ in how long they have been sold without a refund. For every month's start, the chance of a
refund at each age is taken from what had happened by then, as in a life table; the chances of all ages
still to come give the share of an open item's price to expect back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.plans.warehouse import first_refunds

FIRST, LAST = "2022-01-01", "2025-01-01"


def reserve_for_returns(items: DataFrame, refunds: DataFrame, first: str = FIRST, last: str = LAST) -> DataFrame:
    """(as_of, open_value, expected_value, refunded_value) for each month's start from ``first`` to ``last``.

    open_value is the price of items sold before and not refunded before; refunded_value what was refunded
    of it later. expected_value estimates this from rows created before as_of alone. Items shrink to one row
    per day of sale and of refund before they are spread over the months, so only the calendar grows the rest.
    """
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    months = items.sparkSession.range(1).select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    sold, refunded = F.to_date("created_at").alias("sold"), F.to_date("refunded_at").alias("refunded")
    days = items.join(first_refunds(refunds), "order_item_id", "left").groupBy(sold, refunded).agg(F.sum("price_usd").alias("value"))
    next_month = F.greatest(F.add_months(F.trunc("sold", "month"), 1), start)
    later = F.when(next_month <= end, F.sequence(next_month, end, F.expr("INTERVAL 1 MONTH")))
    seen = days.withColumn("as_of", F.explode(later)).withColumn("known", F.coalesce(F.col("refunded") < F.col("as_of"), F.lit(False)))
    # The last age at which an item was watched: that of its refund, or yesterday's where it is open.
    age = F.greatest(F.when(F.col("known"), F.datediff("refunded", "sold")).otherwise(F.datediff("as_of", "sold") - 1), F.lit(0))
    ages = seen.groupBy("as_of", age.alias("age")).agg(
        F.sum(F.when(F.col("known"), F.col("value")).otherwise(0)).alias("back"),
        F.sum(F.when(~F.col("known"), F.col("value")).otherwise(0)).alias("open"),
        F.sum(F.when(~F.col("known") & F.col("refunded").isNotNull(), F.col("value")).otherwise(0)).alias("later"),
    )
    month = Window.partitionBy("as_of")
    up, down = month.orderBy("age"), month.orderBy(F.desc("age"))
    watched = F.sum(F.col("back") + F.col("open")).over(down).cast("double")
    stays = F.greatest(1 - F.coalesce(F.try_divide(F.col("back").cast("double"), watched), F.lit(0.0)), F.lit(1e-12))
    ages = ages.withColumn("stays", F.log(stays)).withColumn("kept", F.sum("stays").over(up)).withColumn("final", F.sum("stays").over(month))
    expected = F.col("open").cast("double") * (1 - F.exp(F.least(F.col("final") - F.col("kept"), F.lit(0.0))))
    sums = ages.groupBy("as_of").agg(F.sum("open").alias("open"), F.sum(expected).alias("expected"), F.sum("later").alias("later"))
    money = {"open_value": "open", "refunded_value": "later"}
    found = months.join(sums, "as_of", "left").select(
        "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast(schemas.MONEY_SUM).alias(name) for name, c in money.items()],
        F.coalesce("expected", F.lit(0.0)).alias("expected_value"),
    )
    capped = F.least(F.col("expected_value"), F.col("open_value").cast("double")).alias("expected_value")
    return found.select("as_of", "open_value", capped, "refunded_value")


def reserve_error(reserve: DataFrame) -> DataFrame:
    """One row: all estimates beside what was refunded, and by what share they miss it."""
    total = reserve.agg(F.sum("expected_value").alias("expected"), F.sum("refunded_value").cast("double").alias("refunded"))
    return total.withColumn("error", F.try_divide(F.col("expected") - F.col("refunded"), F.col("refunded")))
