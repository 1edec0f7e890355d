"""SQL statements of what the exact analytics jobs return, in DuckDB's dialect over views named as the tables."""

from __future__ import annotations

LANDING_PAGE_PERFORMANCE = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews WHERE website_session_id IS NOT NULL),
ranked AS (
  SELECT website_session_id, pageview_url,
         row_number() OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS rn,
         count(*) OVER (PARTITION BY website_session_id) AS n
  FROM pv
),
entry AS (
  SELECT r.website_session_id, r.pageview_url AS landing_page, r.n
  FROM ranked r JOIN website_sessions s ON r.website_session_id = s.website_session_id
  WHERE r.rn = 1
),
o AS (SELECT website_session_id, count(DISTINCT order_id) AS k FROM shop_orders GROUP BY 1)
SELECT e.landing_page, count(*) AS sessions,
       CAST(count(*) FILTER (WHERE e.n = 1) AS BIGINT) AS bounced_sessions,
       CAST(coalesce(sum(o.k), 0) AS BIGINT) AS orders,
       count(*) FILTER (WHERE e.n = 1) / count(*) AS bounce_rate,
       CAST(coalesce(sum(o.k), 0) AS DOUBLE) / count(*) AS conversion_rate
FROM entry e LEFT JOIN o ON e.website_session_id = o.website_session_id
GROUP BY 1
"""

CHECKOUT_FUNNEL_BY_MONTH = """
WITH p AS (
  SELECT website_session_id, split_part(pageview_url, '?', 1) AS path
  FROM website_pageviews WHERE website_session_id IS NOT NULL AND pageview_url IS NOT NULL
),
f AS (
  SELECT website_session_id,
         max(CASE WHEN path = '/products' THEN 1 ELSE 0 END) AS products,
         max(CASE WHEN starts_with(path, '/product/') THEN 1 ELSE 0 END) AS product_page,
         max(CASE WHEN path = '/cart' THEN 1 ELSE 0 END) AS cart,
         max(CASE WHEN path = '/shipping' THEN 1 ELSE 0 END) AS shipping,
         max(CASE WHEN path IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing,
         max(CASE WHEN path = '/thank-you' THEN 1 ELSE 0 END) AS thank_you
  FROM p GROUP BY 1
)
SELECT strftime(s.created_at, '%Y-%m') AS month, count(*) AS sessions,
       CAST(coalesce(sum(f.products), 0) AS BIGINT) AS products,
       CAST(coalesce(sum(f.product_page), 0) AS BIGINT) AS product_page,
       CAST(coalesce(sum(f.cart), 0) AS BIGINT) AS cart,
       CAST(coalesce(sum(f.shipping), 0) AS BIGINT) AS shipping,
       CAST(coalesce(sum(f.billing), 0) AS BIGINT) AS billing,
       CAST(coalesce(sum(f.thank_you), 0) AS BIGINT) AS thank_you
FROM website_sessions s LEFT JOIN f ON s.website_session_id = f.website_session_id
GROUP BY 1 ORDER BY 1
"""

REFUND_RATE_BY_PRODUCT = """
WITH sold AS (
  SELECT i.* FROM order_items i WHERE i.order_id IN (SELECT order_id FROM shop_orders)
),
flag AS (
  SELECT s.product_id, s.price_usd,
         s.order_item_id IN (SELECT order_item_id FROM order_item_refunds) AS refunded
  FROM sold s
)
SELECT f.product_id, p.product_name, count(*) AS items_sold,
       CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS items_refunded,
       count(*) FILTER (WHERE refunded) / count(*) AS refund_rate,
       CAST(coalesce(sum(f.price_usd) FILTER (WHERE refunded), 0) AS DECIMAL(20,2)) AS refunded_value
FROM flag f LEFT JOIN products p ON f.product_id = p.product_id
GROUP BY 1, 2
"""

CUSTOMER_VALUE_SUMMARY = """
WITH o AS (SELECT * FROM shop_orders WHERE user_id IS NOT NULL),
r AS (
  SELECT o.user_id, count(DISTINCT i.order_item_id) AS n
  FROM order_items i JOIN o ON i.order_id = o.order_id
  WHERE i.order_item_id IN (SELECT order_item_id FROM order_item_refunds)
  GROUP BY 1
)
SELECT o.user_id, count(*) AS orders, min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       CAST(sum(o.price_usd) AS DECIMAL(20,2)) AS revenue, CAST(sum(o.items_purchased) AS BIGINT) AS items,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS refunded_items
FROM o LEFT JOIN r ON o.user_id = r.user_id
GROUP BY 1
"""

CONVERSION_BY_MONTH = """
SELECT strftime(s.created_at, '%Y-%m') AS month, count(*) AS sessions,
       CAST(count(*) FILTER (WHERE c.website_session_id IS NOT NULL) AS BIGINT) AS converted_sessions,
       count(*) FILTER (WHERE c.website_session_id IS NOT NULL) / count(*) AS conversion_rate
FROM website_sessions s
LEFT JOIN (SELECT DISTINCT website_session_id FROM shop_orders) c ON s.website_session_id = c.website_session_id
GROUP BY 1 ORDER BY 1
"""

COHORT_RETENTION = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS m
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
first AS (SELECT user_id, min(m) AS c FROM active GROUP BY 1),
counts AS (
  SELECT strftime(f.c, '%Y-%m') AS cohort_month,
         CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_since_first,
         count(*) AS buyers
  FROM active a JOIN first f ON a.user_id = f.user_id
  GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since_first, c.buyers, s.buyers AS cohort_size,
       c.buyers / s.buyers AS retention_rate
FROM counts c JOIN counts s ON c.cohort_month = s.cohort_month AND s.months_since_first = 0
ORDER BY 1, 2
"""

PAGE_FLOW = """
WITH v AS (
  SELECT DISTINCT website_session_id AS s, created_at, website_pageview_id, split_part(pageview_url, '?', 1) AS page
  FROM website_pageviews WHERE website_session_id IS NOT NULL AND pageview_url IS NOT NULL
),
steps AS (SELECT page, lead(page) OVER (PARTITION BY s ORDER BY created_at, website_pageview_id) AS next_page FROM v)
SELECT page, next_page, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
k AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(ka.n) AS orders_a, any_value(kb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(ka.n) * any_value(kb.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN k ka ON ka.product_id = x.product_id JOIN k kb ON kb.product_id = y.product_id
GROUP BY 1, 2
"""

RECONCILE_ORDERS_WITH_ITEMS = """
SELECT o.order_id, o.items_purchased, count(i.order_item_id) AS items_found, o.price_usd,
       CAST(coalesce(sum(i.price_usd), 0) AS DECIMAL(20,2)) AS items_total,
       CAST(o.price_usd - coalesce(sum(i.price_usd), 0) AS DECIMAL(21,2)) AS difference
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY o.order_id, o.items_purchased, o.price_usd
HAVING o.items_purchased <> count(i.order_item_id) OR o.price_usd <> coalesce(sum(i.price_usd), 0)
"""

ATTRIBUTE_REVENUE_TO_CAMPAIGNS = """
WITH t AS (
  SELECT o.order_id, o.price_usd, s.utm_campaign,
         count(*) OVER (PARTITION BY o.order_id) AS n,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.created_at, s.website_session_id) AS k
  FROM shop_orders o JOIN website_sessions s ON o.user_id = s.user_id AND s.created_at <= o.created_at
)
SELECT utm_campaign, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(price_usd) FILTER (WHERE k = 1), 0) AS DECIMAL(20, 2)) AS first_touch_revenue,
       CAST(coalesce(sum(price_usd) FILTER (WHERE k = n), 0) AS DECIMAL(20, 2)) AS last_touch_revenue,
       sum(CAST(price_usd AS DOUBLE) / n) AS linear_revenue
FROM t GROUP BY 1
"""

SPLIT_SESSIONS_INTO_VISITS = """
WITH once AS (SELECT DISTINCT ON (website_pageview_id) * FROM website_pageviews WHERE website_session_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM once WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)),
numbered AS (
  SELECT *, CAST(sum(opens::INT) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS BIGINT) AS visit_no FROM marked)
SELECT website_session_id, visit_no, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS pageviews,
       first(pageview_url ORDER BY created_at, website_pageview_id) AS entry_page, last(pageview_url ORDER BY created_at, website_pageview_id) AS exit_page
FROM numbered GROUP BY 1, 2
"""
