"""Results stay exact when one key holds a third of the rows and skewed joins are split.

The skewed tables are derived from the regular ones by Spark (rows reassigned to one hot
session and one hot buyer) and written to a scratch folder; adaptive execution is told to
treat tiny partitions as skewed, so the split-join code paths actually run.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import analytics_sql, report_sql
from shopstar.operators import quality_sql
from shopstar.session import run_dir
from shopstar.sources.tables import read_sources

from .compare import assert_same_rows
from .conftest import SHOP_TABLES, duck_for

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Keep every stage's tasks: coalescing tiny local stages into one task would leave the
    # next stage a single map task, and a partition is split only at map-task boundaries.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    src = read_sources(spark, sf001)
    hot_session = (
        src["shop_orders"].where(F.col("website_session_id").isNotNull()).agg(F.min("website_session_id")).first()[0]
    )
    hot_user = src["shop_orders"].where(F.col("user_id").isNotNull()).agg(F.min("user_id")).first()[0]
    pageviews = src["website_pageviews"].withColumn(
        "website_session_id",
        F.when(F.col("website_pageview_id") % 3 == 0, F.lit(hot_session)).otherwise(F.col("website_session_id")),
    )
    orders = src["shop_orders"].withColumn(
        "user_id", F.when(F.col("order_id") % 3 == 0, F.lit(hot_user)).otherwise(F.col("user_id"))
    )
    folder = run_dir(spark, "skewed-tables")
    tables = {**src, "website_pageviews": pageviews, "shop_orders": orders}
    for name in SHOP_TABLES:
        df = tables.get(name) if name in tables else spark.read.parquet(f"{sf001}/{name}.parquet")
        # Several files, so the scans run as several map tasks and a skewed partition can be split.
        df.repartition(8).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    ("orders_by_page", report_sql.ORDERS_BY_PAGE),
    ("orders_by_device", report_sql.ORDERS_BY_DEVICE),
    ("sales_profit_by_region", report_sql.SALES_PROFIT_BY_REGION),
    ("top_customers", report_sql.TOP_CUSTOMERS),
    ("build_fact_sales", report_sql.BUILD_FACT_SALES),
    ("order_detail_extract", report_sql.ORDER_DETAIL_EXTRACT),
    ("build_dim_landing_page_utm", report_sql.BUILD_DIM_LANDING_PAGE_UTM),
    ("landing_page_performance", analytics_sql.LANDING_PAGE_PERFORMANCE),
    ("customer_value_summary", analytics_sql.CUSTOMER_VALUE_SUMMARY),
    ("backfill_order_sessions", quality_sql.BACKFILL_ORDER_SESSIONS),
    ("check_foreign_keys", quality_sql.CHECK_FOREIGN_KEYS),
    ("repair_pageview_orphans", quality_sql.REPAIR_PAGEVIEW_ORPHANS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_exact_under_forced_skew_splitting(spark, skewed, skew_settings, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, skewed), duck_for(skewed), sql)


@pytest.mark.parametrize("name", ["build_dim_landing_page_utm", "order_detail_extract"])
def test_skewed_join_is_split(spark, skewed, skew_settings, name):
    from shopstar.plans import warehouse
    from shopstar.sources.tables import read_sources

    src = read_sources(spark, skewed)
    if name == "order_detail_extract":
        df = warehouse.order_detail(
            src["shop_orders"], src["users"], src["website_sessions"], src["website_pageviews"], src["products"],
            src["order_items"],
        )
    else:
        df = warehouse.landing_utm_rows(src["website_pageviews"], src["website_sessions"])
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "skew=true" in final_plan
