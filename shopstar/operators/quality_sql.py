"""SQL statements of what the source checks and repairs return, in DuckDB's dialect over views named as the tables."""

from __future__ import annotations

_NOT_NULL = [
    ("users", "user_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
    ("order_item_refunds", "order_item_refund_id"),
    ("website_sessions", "website_session_id"),
    ("website_pageviews", "website_pageview_id"),
]
# Declared maximum lengths: table, column, characters.
_LENGTHS = [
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

VALIDATE_SOURCE_SCHEMA = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_bad FROM {t}"
        for t, c in _NOT_NULL
    ]
    + [
        f"SELECT '{t}', '{c}', 'length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {t}"
        for t, c, n in _LENGTHS
    ]
)

_PK = [(t, [c]) for t, c in _NOT_NULL] + [("order_items", ["order_id", "product_id"])]

CHECK_PRIMARY_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"concat_ws(',', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}{chr(39)})' for c in cols)}) AS key_value, "
    f"count(*) AS n_rows FROM {t} GROUP BY {', '.join(cols)} "
    f"HAVING count(*) > 1 OR {' OR '.join(f'{c} IS NULL' for c in cols)}"
    for t, cols in _PK
)

_FK = [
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

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS n_bad FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in _FK
)

_STRIP = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"

CLEAN_USERS = "SELECT DISTINCT user_id, " + ", ".join(
    _STRIP.format(c=c) + f" AS {c}"
    for c in ("first_name", "last_name", "email", "billing_city", "billing_state", "billing_country")
) + " FROM users WHERE user_id IS NOT NULL"

CLEAN_PRODUCTS = (
    "SELECT DISTINCT product_id, " + _STRIP.format(c="product_name") + " AS product_name, created_at "
    "FROM products WHERE product_id IS NOT NULL"
)

SOURCE_TIME_RANGES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(created_at) AS earliest, max(created_at) AS latest FROM {t}"
    for t in ("products", "shop_orders", "order_items", "order_item_refunds", "website_sessions", "website_pageviews")
)

REPAIR_PAGEVIEW_ORPHANS = """
SELECT p.* FROM website_pageviews p
WHERE p.website_session_id IS NULL
   OR EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = p.website_session_id)
"""

BACKFILL_ORDER_SESSIONS = """
SELECT o.order_id, o.created_at, o.user_id,
       coalesce(o.website_session_id, m.lowest) AS website_session_id,
       o.primary_product_id, o.items_purchased, o.price_usd, o.cogs_usd
FROM shop_orders o
LEFT JOIN (SELECT user_id, min(website_session_id) AS lowest FROM website_sessions GROUP BY 1) m
  ON o.user_id = m.user_id
"""

DEDUPE_PAGEVIEWS = "SELECT DISTINCT * FROM website_pageviews"

PAGEVIEW_ORDER_SESSION_SAMPLE = """
SELECT p.website_session_id AS pageview_session_id, o.website_session_id AS order_session_id
FROM website_pageviews p LEFT JOIN shop_orders o ON p.website_session_id = o.website_session_id
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10
"""

REFUND_TIMES_DISTINCT = """
SELECT DISTINCT created_at FROM order_item_refunds WHERE created_at IS NOT NULL ORDER BY 1
"""

PREVIEW_PAGEVIEWS = """
SELECT * FROM website_pageviews ORDER BY website_pageview_id LIMIT 10
"""

COUNT_UNATTRIBUTED_ORDERS = """
SELECT CAST(coalesce(sum(coalesce(k.n, 1)), 0) AS BIGINT) AS n
FROM shop_orders o
LEFT JOIN (SELECT user_id, count(*) AS n FROM website_sessions WHERE user_id IS NOT NULL GROUP BY 1) k
  ON o.user_id = k.user_id
WHERE o.website_session_id IS NULL
"""

COUNT_ORDERS_WITHOUT_SESSION = """
SELECT count(*) AS n FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.user_id = o.user_id)
"""

USERS_WITHOUT_SESSION = """
SELECT DISTINCT user_id FROM shop_orders o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.user_id = o.user_id)
"""

ITEMS_MATCHING_ORDERS = """
SELECT CAST(count(*) AS BIGINT) AS n FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
"""

ORDER_TIME_RANGE = """
SELECT min(created_at) AS earliest, max(created_at) AS latest FROM shop_orders
"""
