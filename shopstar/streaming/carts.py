"""Carts left without an order, reported from the live page views and orders within the hour that follows.

Every micro-batch is handled in ``foreachBatch`` and writes its own folders under
``<state>/<kind>/batch_id=<n>``. It reads what the batch before it left: the carts still open and the
latest orders. So a batch replayed after a crash gives the same rows, a restart resumes after the last
finished batch, and what is remembered covers hours, however long the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.streaming.exports import _batch_path, _earlier, _run

WAIT, KEEP_ORDERS = "INTERVAL 1 HOUR", "INTERVAL 2 HOURS"
ID_BLOCK = 1_000_000


def cart_events(spark: SparkSession, pageviews_dir: str, orders_dir: str) -> DataFrame:
    """A stream of (created_at, website_session_id, at_cart, user_id) from both landing folders.

    Page views have a NULL user_id, orders a NULL at_cart.
    """
    views = spark.readStream.schema(schemas.WEBSITE_PAGEVIEWS).parquet(pageviews_dir)
    orders = spark.readStream.schema(schemas.SHOP_ORDERS).parquet(orders_dir)
    at_cart = F.coalesce(F.substring_index("pageview_url", "?", 1) == "/cart", F.lit(False))
    return views.select("created_at", "website_session_id", at_cart.alias("at_cart")).unionByName(
        orders.where(F.col("user_id").isNotNull()).select("created_at", "user_id"), allowMissingColumns=True
    )


def _near_ids(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows whose id lies in the same block of a million ids as a wanted one.

    Ids grow with time, so a batch needs few blocks, and Parquet statistics skip the files of the others.
    """
    found = wanted.select(F.floor(F.col(column) / ID_BLOCK).alias("block")).where(F.col("block").isNotNull()).distinct()
    ranges: list[list[int]] = []
    for (block,) in found.orderBy("block").collect():
        if ranges and ranges[-1][1] == block - 1:
            ranges[-1][1] = block
        else:
            ranges.append([block, block])
    inside = [F.col(column).between(first * ID_BLOCK, (last + 1) * ID_BLOCK - 1) for first, last in ranges]
    return rows.where(reduce(Column.__or__, inside, F.lit(False)))


def without_order(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts whose user placed no order from the cart view to an hour after it, both ends included.

    Both sides meet by user and hour, so an account with very many carts and orders isn't one task's work.
    """

    def hour(at: Column) -> Column:
        return F.substring(at.cast("string"), 1, 13)

    at, wait = F.col("created_at"), F.expr(WAIT)
    placed = orders.select(
        F.col("user_id").alias("buyer"), at.alias("ordered_at"), F.explode(F.array(hour(at), hour(at - wait))).alias("ordered_hour")
    )
    same = (F.col("user_id") == F.col("buyer")) & (hour(at) == F.col("ordered_hour"))
    return carts.join(placed, same & F.col("ordered_at").between(at, at + wait), "left_anti")


def _report_batch(sessions: DataFrame, state_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(df: DataFrame, kind: str) -> DataFrame:
            path = _batch_path(state_dir, kind, batch_id)
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        def remembered(kind: str) -> DataFrame:
            return spark.read.parquet(_batch_path(state_dir, kind, batch_id - 1))

        now = batch.where("at_cart IS NOT NULL").agg(F.max("created_at").alias("at"))
        events = write(batch.where("at_cart OR user_id IS NOT NULL"), "events")
        views, orders = events.where("at_cart"), events.where("user_id IS NOT NULL").select("user_id", "created_at")
        owners = _near_ids(sessions, views, "website_session_id").where("user_id IS NOT NULL").select("website_session_id", "user_id")
        carts = views.select("website_session_id", "created_at").distinct().join(owners, "website_session_id")
        if batch_id:
            now = now.unionByName(remembered("clock"))
            carts = carts.unionByName(remembered("open_carts")).distinct()
            orders = orders.unionByName(remembered("latest_orders"))
        latest = write(now.agg(F.max("at").alias("at")).coalesce(1), "clock").select(F.col("at").cast("string")).first()[0]
        clock = F.lit(latest).cast("timestamp_ntz")
        passed = F.coalesce(F.col("created_at") + F.expr(WAIT) < clock, F.lit(False))
        write(carts.where(~passed), "open_carts")
        write(orders.where(F.coalesce(F.col("created_at") + F.expr(KEEP_ORDERS) >= clock, F.lit(True))), "latest_orders")
        left = (
            without_order(carts.where(passed), orders)
            .groupBy("website_session_id")
            .agg(F.min_by("user_id", "created_at").alias("user_id"), F.min("created_at").alias("abandoned_at"))
        )
        if batch_id:
            left, reported = write(left, "candidates"), _earlier(spark, state_dir, "abandoned", batch_id)
            left = left.join(_near_ids(reported, left, "website_session_id"), "website_session_id", "left_anti")
        write(left.sortWithinPartitions("website_session_id"), "abandoned")

    return run


def report_abandoned_carts(
    spark: SparkSession, pageviews_dir: str, orders_dir: str, sessions: DataFrame, state_dir: str, processing_time: str | None = None
):
    """Report each session's first abandoned cart once its hour has passed, resuming from ``state_dir``.

    A cart view is open until a page view more than an hour later has arrived; it is abandoned if its
    session's user placed no order from the view to an hour after it. Orders must land no later than the
    page views of the same time. By default all files available now are processed and the call returns;
    with ``processing_time`` (e.g. '1 minute') the query keeps running and is returned.
    """
    return _run(cart_events(spark, pageviews_dir, orders_dir), _report_batch(sessions, state_dir), state_dir, processing_time)


def abandoned_carts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(website_session_id, user_id, abandoned_at) of all carts reported so far."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/abandoned").select("website_session_id", "user_id", "abandoned_at")
