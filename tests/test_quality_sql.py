"""Source checks and repairs compared with SQL of their expected results, on regular and odd tables."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.operators import quality_sql

from .compare import assert_same_rows
from .conftest import duck_for

CASES = [
    ("validate_source_schema", quality_sql.VALIDATE_SOURCE_SCHEMA, False),
    ("check_primary_keys", quality_sql.CHECK_PRIMARY_KEYS, False),
    ("check_foreign_keys", quality_sql.CHECK_FOREIGN_KEYS, False),
    ("clean_users", quality_sql.CLEAN_USERS, False),
    ("clean_products", quality_sql.CLEAN_PRODUCTS, False),
    ("source_time_ranges", quality_sql.SOURCE_TIME_RANGES, False),
    ("repair_pageview_orphans", quality_sql.REPAIR_PAGEVIEW_ORPHANS, False),
    ("backfill_order_sessions", quality_sql.BACKFILL_ORDER_SESSIONS, False),
    ("dedupe_pageviews", quality_sql.DEDUPE_PAGEVIEWS, False),
    ("pageview_order_session_sample", quality_sql.PAGEVIEW_ORDER_SESSION_SAMPLE, True),
    ("refund_times_distinct", quality_sql.REFUND_TIMES_DISTINCT, True),
    ("preview_pageviews", quality_sql.PREVIEW_PAGEVIEWS, True),
    ("count_unattributed_orders", quality_sql.COUNT_UNATTRIBUTED_ORDERS, False),
    ("count_orders_without_session", quality_sql.COUNT_ORDERS_WITHOUT_SESSION, False),
    ("users_without_session", quality_sql.USERS_WITHOUT_SESSION, False),
    ("items_matching_orders", quality_sql.ITEMS_MATCHING_ORDERS, False),
    ("order_time_range", quality_sql.ORDER_TIME_RANGE, False),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, request, folder_fixture, name, sql, ordered):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder), sql, ordered=ordered)
