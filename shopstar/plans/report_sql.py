"""SQL statements of what the reports and builds return, in DuckDB's dialect over views named as the tables.

Each constant states what one job returns, written independently of the DataFrame code, and
the tests compare the two. Money means are rounded half away from zero from integer cents:
``(2 * cents * 10000 + n) // (2 * n)`` micro-dollars for non-negative sums.
"""

from __future__ import annotations

# Shared fragments: exact scale-6 mean of non-negative money and the Monday-first week.
_MEAN6 = (
    "CAST((2 * CAST(({s}) * 100 AS HUGEINT) * 10000 + {n}) // (2 * {n}) AS DECIMAL(38,0))"
    " * CAST(0.000001 AS DECIMAL(38,6))"
)


def _mean6(s: str, n: str) -> str:
    return _MEAN6.format(s=s, n=n)


def _pct2(change: str, prev: str) -> str:
    """change / prev * 100 rounded half away from zero to 2 places, NULL when prev is NULL or 0."""
    a = f"CAST(({change}) * 100 AS HUGEINT) * 10000"
    b = f"CAST(({prev}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN {b} = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * "
        f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) END"
    )


_CALENDAR = """
    d AS date,
    CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST((dayofyear(d) + 9 - (isodow(d) - 1)) // 7 AS INTEGER) AS week,
    dayname(d) AS weekday_name,
    CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
"""

BUILD_DIM_DATE = f"""
SELECT {_CALENDAR}
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM shop_orders WHERE created_at IS NOT NULL)
"""

BUILD_DIM_CALENDAR = f"""
SELECT {_CALENDAR}
FROM (
  SELECT CAST(g AS DATE) AS d
  FROM (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM shop_orders) r,
       generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
)
"""

BUILD_DIM_PRODUCT = """
SELECT DISTINCT product_id, product_name,
       CAST(NULL AS VARCHAR) AS product_category, CAST(NULL AS VARCHAR) AS product_description
FROM products
"""

BUILD_DIM_USER = """
SELECT DISTINCT user_id, first_name, last_name, email,
       CAST(NULL AS VARCHAR) AS billing_city, CAST(NULL AS VARCHAR) AS billing_state,
       CAST(NULL AS VARCHAR) AS billing_country
FROM users
"""

BUILD_DIM_LANDING_PAGE = """
SELECT CAST(row_number() OVER (ORDER BY website_pageview_id) AS BIGINT) AS landing_page_id,
       pageview_url, created_at, website_session_id
FROM website_pageviews
WHERE pageview_url IS NOT NULL
"""

BUILD_DIM_LANDING_PAGE_UTM = """
SELECT CAST(row_number() OVER (ORDER BY p.website_pageview_id) AS BIGINT) AS landing_page_id,
       p.pageview_url, p.created_at, p.website_session_id, s.utm_campaign, s.utm_source
FROM website_pageviews p JOIN website_sessions s ON p.website_session_id = s.website_session_id
WHERE p.pageview_url IS NOT NULL
"""

BUILD_FACT_PURCHASED_ITEMS = """
SELECT i.order_id, i.product_id,
       CAST(sum(i.price_usd) AS DECIMAL(10,2)) AS price_usd,
       CAST(count(*) AS INTEGER) AS items_purchased,
       CAST(sum(i.cogs_usd) AS DECIMAL(10,2)) AS cogs_usd,
       min(o.created_at) AS order_date
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY i.order_id, i.product_id
"""

BUILD_FACT_RETURNED_ITEMS = """
SELECT order_id, product_id, price_usd, 1 AS items_returned, cogs_usd, CAST(created_at AS DATE) AS return_date
FROM order_items
"""

BUILD_FACT_REFUNDED_ITEMS = """
SELECT CAST(row_number() OVER (ORDER BY r.order_item_refund_id) AS BIGINT) AS return_id,
       i.order_id, i.product_id, 1 AS items_returned, r.created_at AS return_date, r.return_reason,
       i.price_usd, i.cogs_usd
FROM order_item_refunds r JOIN order_items i ON r.order_item_id = i.order_item_id
"""

BUILD_FACT_SALES = """
SELECT CAST(o.created_at AS DATE) AS date, i.product_id, o.user_id, o.website_session_id,
       count(*) AS items_sold,
       CAST(sum(i.price_usd) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(i.cogs_usd) AS DECIMAL(20,2)) AS cogs
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.order_item_id NOT IN (SELECT order_item_id FROM order_item_refunds WHERE order_item_id IS NOT NULL)
GROUP BY ALL
"""

BUILD_FACT_RETURNS = """
WITH first AS (SELECT order_item_id, min(created_at) AS refunded_at FROM order_item_refunds GROUP BY 1)
SELECT CAST(f.refunded_at AS DATE) AS date, i.product_id, o.user_id, o.website_session_id,
       count(*) AS items_returned,
       CAST(sum(i.price_usd) AS DECIMAL(20,2)) AS lost_revenue,
       CAST(sum(i.cogs_usd) AS DECIMAL(20,2)) AS cogs
FROM order_items i JOIN first f ON i.order_item_id = f.order_item_id
     JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY ALL
"""

REVENUE_BY_CALENDAR_MONTH = """
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders WHERE created_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_YOY = f"""
WITH y AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_revenue
  FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1
), p AS (
  SELECT year, total_revenue, lag(total_revenue) OVER (ORDER BY year) AS previous_year_revenue FROM y
)
SELECT year, total_revenue, previous_year_revenue,
       CAST(total_revenue - previous_year_revenue AS DECIMAL(21,2)) AS yoy_change,
       {_pct2("total_revenue - previous_year_revenue", "previous_year_revenue")} AS yoy_percentage_change
FROM p ORDER BY year
"""

SALES_PROFIT_BY_REGION = """
SELECT u.billing_state, u.billing_country,
       CAST(sum(o.price_usd) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(o.price_usd - o.cogs_usd) AS DECIMAL(21,2)) AS total_profit
FROM shop_orders o JOIN (SELECT DISTINCT user_id, billing_state, billing_country FROM users) u
  ON o.user_id = u.user_id
GROUP BY 1, 2 ORDER BY total_sales DESC
"""

TOP_RETURN_DATES = """
SELECT CAST(created_at AS DATE) AS return_date, count(order_item_refund_id) AS number_of_returns
FROM order_item_refunds GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 2
"""

SALES_TREND = """
SELECT strftime(created_at, '%Y-%m') AS month_year, CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_sales
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

TOP_CUSTOMERS_WEIGHTED = """
SELECT o.user_id, u.first_name, u.last_name, CAST(year(o.created_at) AS INTEGER) AS year,
       CAST(sum(o.price_usd * o.items_purchased) AS DECIMAL(20,2)) AS total_spent
FROM shop_orders o JOIN (SELECT DISTINCT user_id, first_name, last_name FROM users) u ON o.user_id = u.user_id
GROUP BY 1, 2, 3, 4
ORDER BY total_spent DESC, user_id, year NULLS FIRST LIMIT 5
"""

REFUNDS_BY_WEEKDAY = """
SELECT dayname(created_at) AS day_of_week, count(order_item_refund_id) AS number_of_returns
FROM order_item_refunds
WHERE created_at >= TIMESTAMP '2021-03-01 00:00:00' AND created_at < TIMESTAMP '2021-04-01 00:00:00'
GROUP BY 1 ORDER BY isodow(min(created_at)) % 7
"""

PRODUCT_AVERAGES_WEIGHTED = f"""
SELECT strftime(o.created_at, '%Y-%m') AS month_year, CAST(quarter(o.created_at) AS INTEGER) AS quarter,
       p.product_name,
       {_mean6("sum(o.price_usd * o.items_purchased)", "count(*)")} AS avg_revenue,
       {_mean6("sum(o.cogs_usd)", "count(*)")} AS avg_cogs
FROM shop_orders o JOIN products p ON o.primary_product_id = p.product_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 NULLS FIRST
"""

MONTHLY_AVG_REVENUE_WEIGHTED = f"""
SELECT strftime(created_at, '%Y-%m') AS month_year,
       {_mean6("sum(price_usd * items_purchased)", "count(*)")} AS avg_revenue
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

DAILY_PURCHASES = """
SELECT CAST(created_at AS DATE) AS purchase_date, count(order_id) AS purchase_count
FROM shop_orders
WHERE created_at >= TIMESTAMP '2021-03-01 00:00:00' AND created_at < TIMESTAMP '2021-04-01 00:00:00'
  AND user_id IN (SELECT user_id FROM users)
GROUP BY 1 ORDER BY 1
"""

DAILY_PURCHASES_BY_CITY = """
SELECT CAST(o.created_at AS DATE) AS purchase_date, u.billing_city, count(o.order_id) AS purchase_count
FROM shop_orders o JOIN (SELECT DISTINCT user_id, billing_city FROM users) u ON o.user_id = u.user_id
WHERE o.created_at >= TIMESTAMP '2021-03-01 00:00:00' AND o.created_at < TIMESTAMP '2021-04-01 00:00:00'
  AND u.billing_city IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

ORDERS_BY_PAGE = """
SELECT p.pageview_url, count(DISTINCT o.order_id) AS number_of_orders
FROM website_pageviews p JOIN shop_orders o ON p.website_session_id = o.website_session_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

ORDERS_BY_DEVICE = """
SELECT s.device_type, count(DISTINCT o.order_id) AS number_of_orders
FROM website_sessions s JOIN shop_orders o ON s.user_id = o.user_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

REVENUE_BY_MONTH = """
SELECT CAST(year(created_at) AS INTEGER) AS order_year, CAST(month(created_at) AS INTEGER) AS order_month,
       CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_CHANGE = """
WITH y AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_revenue
  FROM shop_orders GROUP BY 1
)
SELECT year, total_revenue,
       CAST(total_revenue - lag(total_revenue) OVER (ORDER BY year) AS DECIMAL(21,2)) AS revenue_change
FROM y ORDER BY year
"""

SALES_PROFIT_BY_STATE = """
SELECT u.billing_state AS state, u.billing_country AS country,
       CAST(sum(o.price_usd) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(o.price_usd - o.cogs_usd) AS DECIMAL(21,2)) AS total_profit
FROM shop_orders o JOIN (SELECT DISTINCT user_id, billing_state, billing_country FROM users) u
  ON o.user_id = u.user_id
GROUP BY 1, 2 ORDER BY total_sales DESC
"""

TOP_RETURNED_PRODUCTS = """
SELECT p.product_name, CAST(count(*) AS BIGINT) AS total_items_returned,
       CAST(sum(i.price_usd) AS DECIMAL(20,2)) AS lost_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 2
"""

SALES_BY_YEAR_MONTH = """
SELECT strftime(created_at, '%Y-%m') AS year_month, CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_sales
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

TOP_CUSTOMERS = """
SELECT user_id, CAST(year(created_at) AS INTEGER) AS order_year,
       CAST(sum(price_usd) AS DECIMAL(20,2)) AS total_spent
FROM shop_orders GROUP BY 1, 2
ORDER BY total_spent DESC, user_id ASC NULLS FIRST, order_year ASC NULLS FIRST LIMIT 5
"""

RETURNS_BY_WEEKDAY = """
SELECT dayname(CAST(created_at AS DATE)) AS day_of_week, CAST(count(*) AS BIGINT) AS total_returns
FROM order_items
WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
GROUP BY 1 ORDER BY isodow(min(CAST(created_at AS DATE)))
"""

PRODUCT_AVERAGES = f"""
SELECT p.product_name AS product_line, CAST(year(o.created_at) AS INTEGER) AS order_year,
       CAST(month(o.created_at) AS INTEGER) AS order_month, CAST(quarter(o.created_at) AS INTEGER) AS order_quarter,
       {_mean6("sum(o.price_usd)", "count(*)")} AS avg_revenue,
       {_mean6("sum(o.cogs_usd)", "count(*)")} AS avg_cogs
FROM shop_orders o JOIN products p ON o.primary_product_id = p.product_id
GROUP BY 1, 2, 3, 4 ORDER BY 2, 3, 1 NULLS FIRST
"""

MONTHLY_AVERAGES = f"""
SELECT CAST(year(created_at) AS INTEGER) AS order_year, CAST(month(created_at) AS INTEGER) AS order_month,
       {_mean6("sum(price_usd)", "count(*)")} AS avg_revenue,
       {_mean6("sum(cogs_usd)", "count(*)")} AS avg_cogs
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

PURCHASING_CITIES = """
SELECT DISTINCT u.billing_city
FROM users u
WHERE u.user_id IN (
  SELECT user_id FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
)
"""

ORDERS_BY_PAGE_CAMPAIGN = """
SELECT l.pageview_url AS landing_page, s.utm_campaign, s.utm_source, count(DISTINCT o.order_id) AS order_count
FROM shop_orders o
JOIN (SELECT * FROM website_pageviews WHERE pageview_url IS NOT NULL) l
  ON o.website_session_id = l.website_session_id
JOIN website_sessions s ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3 ORDER BY 4 DESC
"""

PRODUCT_SALES_BY_DEVICE = """
SELECT s.device_type, p.product_name, count(*) AS product_sales
FROM shop_orders o
JOIN website_sessions s ON o.website_session_id = s.website_session_id
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 3 DESC
"""

REVENUE_YOY_BY_REGION = f"""
WITH y AS (
  SELECT u.billing_country, u.billing_state, CAST(year(o.created_at) AS INTEGER) AS year,
         CAST(sum(o.price_usd) AS DECIMAL(20,2)) AS total_revenue
  FROM shop_orders o JOIN (SELECT DISTINCT user_id, billing_country, billing_state FROM users) u
    ON o.user_id = u.user_id
  GROUP BY 1, 2, 3
), p AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY billing_country, billing_state ORDER BY year)
         AS previous_year_revenue
  FROM y
)
SELECT billing_country, billing_state, year, total_revenue, previous_year_revenue,
       CAST(total_revenue - previous_year_revenue AS DECIMAL(21,2)) AS yoy_change,
       {_pct2("total_revenue - previous_year_revenue", "previous_year_revenue")} AS yoy_percentage_change
FROM p
"""

PRODUCT_REVENUE_BY_QUARTER = f"""
SELECT p.product_name AS product_line, CAST(year(o.created_at) AS INTEGER) AS year,
       CAST(quarter(o.created_at) AS INTEGER) AS quarter,
       {_mean6("sum(o.price_usd)", "count(*)")} AS avg_revenue
FROM shop_orders o JOIN products p ON o.primary_product_id = p.product_id
GROUP BY 1, 2, 3
"""

TOP_REFUNDED_PRODUCTS_IN_MONTH = """
SELECT p.product_name, CAST(count(*) AS BIGINT) AS total_items_returned,
       CAST(sum(i.price_usd) AS DECIMAL(20,2)) AS lost_revenue
FROM order_item_refunds r
JOIN order_items i ON r.order_item_id = i.order_item_id
JOIN products p ON i.product_id = p.product_id
WHERE r.created_at >= TIMESTAMP '2024-06-01 00:00:00' AND r.created_at < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 2
"""

ORDERS_BY_CAMPAIGN = """
SELECT s.utm_campaign, count(DISTINCT o.order_id) AS order_count
FROM shop_orders o JOIN website_sessions s ON o.website_session_id = s.website_session_id
GROUP BY 1 ORDER BY 2 DESC
"""

CAMPAIGN_DEVICE_PERFORMANCE = """
WITH per_session AS (
  SELECT website_session_id, count(DISTINCT order_id) AS n, sum(price_usd) AS rev
  FROM shop_orders WHERE website_session_id IS NOT NULL GROUP BY 1
)
SELECT s.utm_campaign, s.device_type, count(*) AS sessions,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(p.rev), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(p.n), 0) AS DOUBLE) / count(*) AS conversion_rate
FROM website_sessions s LEFT JOIN per_session p ON s.website_session_id = p.website_session_id
GROUP BY 1, 2
"""

RETURNS_BY_PRODUCT_USER = """
WITH first AS (SELECT order_item_id, min(created_at) AS refunded_at FROM order_item_refunds GROUP BY 1)
SELECT i.product_id, o.user_id, CAST(count(*) AS BIGINT) AS items_returned,
       CAST(sum(i.price_usd) AS DECIMAL(20,2)) AS lost_revenue
FROM order_items i JOIN first f ON i.order_item_id = f.order_item_id
     JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

ORDER_DETAIL_EXTRACT = """
SELECT o.order_id, o.created_at AS order_date, o.user_id, o.website_session_id, o.primary_product_id,
       o.price_usd, o.items_purchased, o.cogs_usd,
       u.first_name, u.last_name, u.email, u.billing_city, u.billing_state, u.billing_country,
       s.is_repeat_session, s.utm_source, s.utm_campaign, s.utm_content, s.device_type, s.http_referer,
       p.pageview_url, pr.product_name, pr.created_at AS product_created_date,
       i.product_id AS item_product_id, i.price_usd AS item_price_usd,
       CAST(month(o.created_at) AS INTEGER) AS month, CAST(quarter(o.created_at) AS INTEGER) AS quarter,
       CAST(year(o.created_at) AS INTEGER) AS year
FROM shop_orders o
JOIN (SELECT DISTINCT * FROM users) u ON o.user_id = u.user_id
JOIN website_sessions s ON o.website_session_id = s.website_session_id
JOIN products pr ON o.primary_product_id = pr.product_id
LEFT JOIN (SELECT DISTINCT * FROM website_pageviews) p ON o.website_session_id = p.website_session_id
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.created_at IS NOT NULL
"""

SLICE_FACT = """
WITH sales AS (
  SELECT CAST(o.created_at AS DATE) AS date, i.product_id, o.user_id, i.price_usd
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE i.order_item_id NOT IN (SELECT order_item_id FROM order_item_refunds)
)
SELECT CAST(year(s.date) AS INTEGER) AS year, p.product_name, u.billing_country,
       count(*) AS items_sold, CAST(sum(s.price_usd) AS DECIMAL(38,2)) AS revenue
FROM sales s
LEFT JOIN (SELECT DISTINCT product_id, product_name FROM products) p ON s.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT user_id, billing_country FROM users) u ON s.user_id = u.user_id
WHERE year(s.date) >= 2022
GROUP BY 1, 2, 3
ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
"""

ORDERS_BY_DEVICE_OWN_SESSION = """
SELECT s.device_type, count(DISTINCT o.order_id) AS number_of_orders
FROM website_sessions s JOIN shop_orders o ON s.website_session_id = o.website_session_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

ORDERS_BY_FIRST_PAGE = """
WITH first AS (
  SELECT website_session_id, pageview_url,
         row_number() OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS rn
  FROM website_pageviews WHERE website_session_id IS NOT NULL
)
SELECT f.pageview_url, count(DISTINCT o.order_id) AS number_of_orders
FROM first f JOIN shop_orders o ON f.website_session_id = o.website_session_id
WHERE f.rn = 1
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

BUILD_SALES_RETURNS_CUBE = f"""
WITH sales AS ({BUILD_FACT_SALES}), returned AS ({BUILD_FACT_RETURNS}),
rows AS (
  SELECT date, product_id, user_id, items_sold, revenue, 0 AS items_returned, 0 AS lost_revenue FROM sales
  UNION ALL SELECT date, product_id, user_id, 0, 0, items_returned, lost_revenue FROM returned),
named AS (
  SELECT r.*, u.billing_country, unnest(['all', strftime(date, '%Y'), strftime(date, '%Y') || '-Q' || quarter(date), strftime(date, '%Y-%m')]) AS period
  FROM rows r LEFT JOIN (SELECT user_id, any_value(billing_country) AS billing_country FROM users GROUP BY 1) u ON r.user_id = u.user_id)
SELECT period, product_id, grouping(billing_country) = 1 AS all_countries, billing_country,
       CAST(sum(items_sold) AS BIGINT) AS items_sold, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(items_returned) AS BIGINT) AS items_returned, CAST(sum(lost_revenue) AS DECIMAL(20,2)) AS lost_revenue
FROM named
GROUP BY GROUPING SETS ((period, product_id, billing_country), (period, product_id), (period, billing_country), (period))
"""
