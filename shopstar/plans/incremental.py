"""Incremental refresh of the sales fact: rewrite only the dates a new batch touches.

A batch of new orders, items and refunds changes the sales fact only on the order dates it
reaches: dates of new orders, order dates of new items, and order dates of the items the new
refunds remove (which can be old dates). Those dates are recomputed from the full sources
with the same ``fact_sales`` code; every other date is kept as it is.

Storage keeps a base fact by month plus, per update applied since, the recomputed rows
(``rows/update_id=<id>``) and the list of dates they replace (``dates/update_id=<id>``). A date
replaced by an update is read from its latest update, even when the update left it empty (every
sale of that day refunded), which plain dynamic partition overwrite cannot express. Applying the
same batch again writes the same rows for the same dates, so the result does not change.

``fold_updates`` writes the months that updates reached into a new base version. Later updates go to
a folder of their own, so a read never opens more than the base and the updates since the last fold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans.warehouse import fact_sales
from shopstar.sources.store import MONTH, Warehouse, by_month, is_complete, new_run_id


def touched_dates(
    orders: DataFrame,
    items: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
    new_refunds: DataFrame,
) -> DataFrame:
    """Order dates whose sales a batch can change. ``orders`` and ``items`` are the full tables."""
    order_dates = orders.select("order_id", F.to_date("created_at").alias("date"))
    of_orders = new_orders.select(F.to_date("created_at").alias("date"))
    of_items = new_items.select("order_id").distinct().join(order_dates, "order_id").select("date")
    of_refunds = (
        new_refunds.select("order_item_id")
        .distinct()
        .join(items.select("order_item_id", "order_id"), "order_item_id")
        .join(order_dates, "order_id")
        .select("date")
    )
    return of_orders.unionByName(of_items).unionByName(of_refunds).where(F.col("date").isNotNull()).distinct()


def recompute_dates(orders: DataFrame, items: DataFrame, refunds: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales fact rows of the given order dates only.

    The date list is bounded by the calendar (one row per day), so it is broadcast and the
    orders are cut to those days before they meet the items, and the items to those orders
    before the refunded ones are taken out.
    """
    day_orders = orders.join(F.broadcast(dates), F.to_date(orders["created_at"]) == dates["date"], "left_semi")
    return fact_sales(items.join(day_orders, "order_id", "left_semi"), day_orders, refunds)


def refresh_fact_sales(
    existing: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
    new_refunds: DataFrame,
) -> DataFrame:
    """The refreshed fact as one DataFrame: untouched dates of ``existing`` plus recomputed dates."""
    dates = touched_dates(orders, items, new_orders, new_items, new_refunds)
    kept = existing.join(F.broadcast(dates), "date", "left_anti")
    return kept.unionByName(recompute_dates(orders, items, refunds, dates))


# ------------------------------------------------------------------ stored form


FACT = "fact_sales"


def write_base(fact: DataFrame, root: str) -> None:
    """Store a full fact as the base, by month; updates applied before no longer count."""
    wh, run = Warehouse(fact.sparkSession, root), new_run_id()
    wh.write_version(by_month(fact, "date"), FACT, run, [MONTH])
    wh.publish(run, {FACT: run}, [FACT])


def _updates_dir(wh: Warehouse) -> str:
    """Where the updates since the current base lie."""
    return f"{wh.root}/updates/after-{wh.parts()[0].run_id}"


def apply_update(
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
    new_refunds: DataFrame,
    root: str,
    update_id: str | None = None,
) -> str:
    """Recompute the dates a batch touches and store them as one update; return its id.

    ``orders``, ``items`` and ``refunds`` are the full tables with the batch included.
    """
    uid = update_id or new_run_id()
    spark = orders.sparkSession
    base = _updates_dir(Warehouse(spark, root))
    if is_complete(spark, f"{base}/dates/update_id={uid}"):
        return uid
    dates = touched_dates(orders, items, new_orders, new_items, new_refunds)
    dates.write.mode("overwrite").parquet(f"{base}/staging/update_id={uid}")
    fixed = spark.read.parquet(f"{base}/staging/update_id={uid}")
    rows = recompute_dates(orders, items, refunds, fixed)
    rows.write.mode("overwrite").parquet(f"{base}/rows/update_id={uid}")
    # The date list is written last: an update counts only once its rows are complete.
    fixed.write.mode("overwrite").parquet(f"{base}/dates/update_id={uid}")
    return uid


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The fact as of the latest update of each date."""
    wh = Warehouse(spark, root)
    base, updates = wh.table(FACT), _updates_dir(wh)
    cols = base.columns
    try:
        dates = spark.read.option("mergeSchema", "false").parquet(f"{updates}/dates")
    except AnalysisException:
        return base
    latest = dates.groupBy("date").agg(F.max(F.col("update_id").cast("string")).alias("update_id"))
    rows = spark.read.parquet(f"{updates}/rows").withColumn("update_id", F.col("update_id").cast("string"))
    fresh = rows.join(F.broadcast(latest), ["date", "update_id"], "left_semi")
    kept = base.join(F.broadcast(latest.select("date")), "date", "left_anti")
    return kept.select(*cols).unionByName(fresh.select(*cols))


def fold_updates(spark: SparkSession, root: str) -> set[str]:
    """Write the months that updates have reached into the base; return them. The fact doesn't change."""
    wh, run = Warehouse(spark, root), new_run_id()
    try:
        dates = spark.read.parquet(f"{_updates_dir(wh)}/dates")
    except AnalysisException:
        return set()
    month = F.date_format("date", "yyyy-MM")
    months = {r[0] for r in dates.select(month).distinct().collect()}
    folded = by_month(read_current(spark, root).where(month.isin(*months)), "date")
    wh.write_version(folded, FACT, run, [MONTH])
    kept = [p for p in wh.parts() if p.month and p.month not in months]
    wh.publish_parts(run, [*kept, *(p for p in wh.parts_of(run, FACT, folded, run, True) if p.month or not kept)])
    return months
