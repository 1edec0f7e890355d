"""Declared schemas, keys, length rules and relations of the shop data.

Every source table is read with an explicit ``StructType``; nothing is inferred.
Ids are 64-bit, times are wall-clock ``TIMESTAMP_NTZ`` and money is ``DECIMAL(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("user_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("billing_city", T.StringType()),
    ("billing_state", T.StringType()),
    ("billing_country", T.StringType()),
)

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("created_at", TS),
)

SHOP_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("created_at", TS),
    ("user_id", T.LongType()),
    ("website_session_id", T.LongType()),
    ("primary_product_id", T.LongType()),
    ("items_purchased", T.IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEMS = _struct(
    ("order_item_id", T.LongType()),
    ("created_at", TS),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEM_REFUNDS = _struct(
    ("order_item_refund_id", T.LongType()),
    ("created_at", TS),
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("return_reason", T.StringType()),
)

WEBSITE_PAGEVIEWS = _struct(
    ("website_pageview_id", T.LongType()),
    ("created_at", TS),
    ("website_session_id", T.LongType()),
    ("pageview_url", T.StringType()),
)

WEBSITE_SESSIONS = _struct(
    ("website_session_id", T.LongType()),
    ("created_at", TS),
    ("user_id", T.LongType()),
    ("is_repeat_session", T.ShortType()),
    ("utm_source", T.StringType()),
    ("utm_campaign", T.StringType()),
    ("utm_content", T.StringType()),
    ("device_type", T.StringType()),
    ("http_referer", T.StringType()),
)

PAGEVIEW_EXPORT_LINES = _struct(
    ("line_id", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

# The seven shop source tables, in landing order.
SOURCES: dict[str, T.StructType] = {
    "users": USERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
}

ALL_TABLES: dict[str, T.StructType] = {**SOURCES, "pageview_export_lines": PAGEVIEW_EXPORT_LINES}

# Primary key of each source: its first column.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {t: (s.fields[0].name,) for t, s in SOURCES.items()}

# Declared maximum text lengths, in characters, of the source columns.
LENGTH_RULES: list[tuple[str, str, int]] = [
    ("website_sessions", "utm_source", 12),
    ("website_sessions", "utm_campaign", 20),
    ("website_sessions", "utm_content", 15),
    ("website_sessions", "device_type", 20),
    ("website_sessions", "http_referer", 30),
    ("users", "first_name", 50),
    ("users", "last_name", 50),
    ("users", "email", 100),
    ("users", "billing_city", 100),
    ("users", "billing_state", 100),
    ("users", "billing_country", 100),
    ("products", "product_name", 255),
    ("website_pageviews", "pageview_url", 500),
]

# Foreign keys of the shop schema: (child table, child column, parent table, parent column).
RELATIONS: list[tuple[str, str, str, str]] = [
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("website_sessions", "user_id", "users", "user_id"),
    ("shop_orders", "user_id", "users", "user_id"),
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("shop_orders", "primary_product_id", "products", "product_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("order_item_refunds", "order_id", "shop_orders", "order_id"),
]

# Warehouse tables.
DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType(), False),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("week", T.IntegerType(), True),
        T.StructField("weekday_name", T.StringType(), True),
        T.StructField("is_weekend", T.IntegerType(), True),
    ]
)

DIM_PRODUCT = _struct(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_description", T.StringType()),
)

DIM_USER = USERS

DIM_LANDING_PAGE = _struct(
    ("landing_page_id", T.LongType()),
    ("pageview_url", T.StringType()),
    ("created_at", TS),
    ("website_session_id", T.LongType()),
)

FACT_PURCHASED_ITEMS = _struct(
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("price_usd", MONEY),
    ("items_purchased", T.IntegerType()),
    ("cogs_usd", MONEY),
    ("order_date", TS),
)

FACT_SALES = _struct(
    ("date", T.DateType()),
    ("product_id", T.LongType()),
    ("user_id", T.LongType()),
    ("website_session_id", T.LongType()),
    ("items_sold", T.LongType()),
    ("revenue", MONEY_SUM),
    ("cogs", MONEY_SUM),
)
