"""DuckDB reference SQL for the analytics queries with exact results."""

from __future__ import annotations

from tierhouse.functions.sql import (
    CALENDAR,
    DATED_SALES,
    IS_CART,
    count_if,
    decimal,
    folded,
    identifier,
    moment,
    total,
)
from tierhouse.plans.sql import TYPED_PAGE_EVENTS

TOP_PRODUCTS_PER_MARKET = f"""
SELECT market, order_year, (row_number() OVER (
           PARTITION BY market, order_year ORDER BY revenue DESC, product_key))::INTEGER AS place,
       product_key, product_name, revenue, sales_lines
FROM (SELECT market, order_year, product_key, {total("sales_amount")} AS revenue,
             count(*) AS sales_lines
      FROM {DATED_SALES} WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL)
LEFT JOIN stored_products USING (product_key)
QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_key, place, revenue, upto::DECIMAL(28,2) AS cumulative_revenue,
       upto / overall AS cumulative_share,
       CASE WHEN (upto - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS upto,
             sum(revenue) OVER () AS overall
      FROM (SELECT product_key, {total("sales_amount")} AS revenue FROM stored_sales
            WHERE product_key IS NOT NULL GROUP BY 1 HAVING revenue > 0)
      WINDOW best AS (ORDER BY revenue DESC, product_key))
"""

DISCOUNT_BAND_MARGINS = f"""
SELECT department_name,
       CASE WHEN discount_rate IS NULL OR discount_rate < 0 OR discount_rate > 1 THEN 'invalid'
            WHEN discount_rate > 0.15 THEN 'high' WHEN discount_rate > 0.05 THEN 'medium'
            WHEN discount_rate > 0 THEN 'low' ELSE 'none' END AS band,
       count(*) AS sales_lines, {count_if("profit_per_order < 0")} AS loss_lines,
       {total("discount_amount")} AS discounts, {total("item_total")} AS net_revenue,
       {total("profit_per_order")} AS profit, profit / nullif(net_revenue, 0) AS net_margin
FROM stored_sales LEFT JOIN stored_products USING (product_key) GROUP BY 1, 2
"""

ROLLING_PRODUCT_DEMAND = f"""
WITH days AS (
    SELECT product_key, order_date, sum(quantity)::BIGINT AS units FROM {DATED_SALES}
    WHERE product_key IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(if(o.order_date > d.order_date - 7, o.units, 0))::BIGINT AS units_7d,
       sum(if(o.order_date < d.order_date, o.units, 0))::BIGINT AS units_prior_28d,
       d.units >= 10 AND d.units * 28 > units_prior_28d * 3 AS is_spike
FROM days d JOIN days o
     ON o.product_key = d.product_key AND o.order_date BETWEEN d.order_date - 28 AND d.order_date
GROUP BY d.product_key, d.order_date, d.units
"""

_BASKETS = """(
    SELECT DISTINCT order_id, product_key FROM stored_sales
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
)"""
_BASKET_COUNT = f"(SELECT count(DISTINCT order_id) FROM {_BASKETS})"

PRODUCT_BASKET_PAIRS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS orders FROM {_BASKETS})
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * {_BASKET_COUNT} / (orders_a * orders_b) AS lift
FROM (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
             a.orders AS orders_a, b.orders AS orders_b
      FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_key < b.product_key
      GROUP BY ALL)
WHERE pair_orders >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE occurrences AS (
    SELECT order_id, [product_key] AS product_keys FROM {_BASKETS}
    QUALIFY count(*) OVER (PARTITION BY product_key) >= greatest(5, {_BASKET_COUNT} / 100000)
    UNION ALL
    SELECT order_id, list_append(product_keys, product_key)
    FROM occurrences JOIN {_BASKETS} USING (order_id) WHERE product_key > product_keys[-1]
    QUALIFY count(*) OVER (PARTITION BY product_keys, product_key)
            >= greatest(5, {_BASKET_COUNT} / 100000)
)
SELECT product_keys, len(product_keys)::INTEGER AS set_size, count(*) AS orders,
       count(*) / {_BASKET_COUNT} AS support
FROM occurrences GROUP BY product_keys
"""


def _quintile(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM_SCORES = f"""
SELECT *, {_quintile("recency_days DESC")} AS r_score, {_quintile("orders")} AS f_score,
       {_quintile("revenue")} AS m_score
FROM (SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
             count(DISTINCT order_id) AS orders, {total("coalesce(sales_amount, 0)")} AS revenue
      FROM {DATED_SALES} WHERE customer_id IS NOT NULL GROUP BY 1)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, min(month_key) OVER customer AS cohort_month,
           date_diff('month', min(order_date) OVER customer, order_date)::INTEGER AS months_since
    FROM {DATED_SALES} WHERE customer_id IS NOT NULL WINDOW customer AS (PARTITION BY customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1
)
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, {total("sales_amount")} AS revenue
FROM lines JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE accounts AS (
    SELECT {identifier("customer_id")} AS id, {folded("customer_email")} AS email,
           {folded("customer_fname")} AS given, {folded("customer_lname")} AS family,
           {folded("customer_zipcode")} AS zipcode
    FROM order_feed WHERE id IS NOT NULL
), clues AS (
    SELECT * FROM (
        SELECT id, [email] AS clue FROM accounts WHERE contains(email, '@')
        UNION SELECT id, [given, family, zipcode] FROM accounts
        WHERE given <> '' AND family <> '' AND zipcode <> ''
    ) QUALIFY count(*) OVER (PARTITION BY clue) <= 5
), reached AS (
    SELECT DISTINCT id, id AS other FROM accounts
    UNION
    SELECT reached.id, b.id
    FROM reached JOIN clues a ON a.id = reached.other JOIN clues b ON b.clue = a.clue
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

_NOT_CANCELED = "delivery_status IS DISTINCT FROM 'Shipping canceled'"
_DAY_PERCENTILES = ", ".join(
    f"min(days) FILTER (upto * 100 >= size * {percent}) AS p{percent}_days"
    for percent in (50, 90, 99)
)

LANE_SERVICE_LEVELS = f"""
WITH shipped AS (
    SELECT order_id, order_region, shipping_mode, max(days_for_shipping_real) AS days,
           NOT bool_or(days_for_shipping_real > days_for_shipping_scheduled) AS on_time
    FROM stored_sales
    WHERE {_NOT_CANCELED} AND order_id IS NOT NULL AND days_for_shipping_real IS NOT NULL
      AND days_for_shipping_scheduled IS NOT NULL
    GROUP BY ALL
)
SELECT order_region, shipping_mode, count(*) AS shipments, avg(on_time::INTEGER) AS on_time_share,
       {_DAY_PERCENTILES}
FROM (SELECT *, count(*) OVER (lane ORDER BY days) AS upto, count(*) OVER lane AS size
      FROM shipped WINDOW lane AS (PARTITION BY order_region, shipping_mode))
GROUP BY 1, 2
"""

OPEN_SHIPMENT_BACKLOG = f"""
WITH lines AS (SELECT * FROM {DATED_SALES} WHERE {_NOT_CANCELED}), days AS (
    SELECT market, unnest((SELECT list(c) FROM {CALENDAR} c), recursive := true)
    FROM (SELECT DISTINCT market FROM lines)
)
SELECT days.market, days.full_date, count(sales_id) AS open_lines,
       {total("coalesce(sales_amount, 0)")} AS open_value
FROM days LEFT JOIN lines
     ON lines.market IS NOT DISTINCT FROM days.market AND order_date_key <= days.date_key
    AND coalesce(shipping_date_key, 99999999) > days.date_key
GROUP BY 1, 2
"""

_SESSION_EVENTS = f"""(
    SELECT *, (sum(opens) OVER (PARTITION BY ip ORDER BY step))::INTEGER AS session_no
    FROM (SELECT *, {IS_CART} AS is_cart, row_number() OVER visit AS step,
                 if(event_timestamp <= lag(event_timestamp) OVER visit + INTERVAL 30 MINUTE, 0, 1)
                     AS opens
          FROM stored_views WHERE ip IS NOT NULL AND event_timestamp IS NOT NULL
          WINDOW visit AS (PARTITION BY ip ORDER BY event_timestamp, log_id))
)"""

VISITOR_SESSIONS = f"""
SELECT ip, session_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events, {count_if("is_cart")} AS cart_events,
       count(DISTINCT product_key) AS products, first(product_key ORDER BY step) AS entry_product,
       last(product_key ORDER BY step) AS exit_product
FROM {_SESSION_EVENTS} GROUP BY 1, 2
"""

VIEW_TO_CART_FUNNEL = f"""
WITH events AS {_SESSION_EVENTS}, looks AS (
    SELECT * FROM events WHERE NOT is_cart AND product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip, session_no, product_key ORDER BY step) = 1
), waits AS (
    SELECT product_key, (
        SELECT epoch(min(e.event_timestamp) - looks.event_timestamp) FROM events e
        WHERE e.is_cart AND e.ip = looks.ip AND e.session_no = looks.session_no
          AND e.product_key = looks.product_key AND e.step > looks.step) AS wait
    FROM looks
)
SELECT {folded("category_name")} AS category, count(*) AS interests, count(wait) AS conversions,
       conversions / interests AS conversion_rate, avg(wait) AS mean_wait_seconds
FROM waits LEFT JOIN stored_products USING (product_key) GROUP BY 1
"""

VIEWS_BY_SELLING_PRICE = f"""
WITH sales AS (
    SELECT {folded("product_name")} AS name_key, {moment("order_date")} AS sold_at,
           min({decimal("item_price")}) AS price
    FROM order_feed GROUP BY 1, 2 HAVING price IS NOT NULL
)
SELECT e.name_key, price, count(*) AS events, {count_if(IS_CART)} AS cart_events,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM (FROM {TYPED_PAGE_EVENTS} WHERE name_key IS NOT NULL AND event_timestamp IS NOT NULL) e
ASOF LEFT JOIN sales ON sales.name_key = e.name_key AND e.event_timestamp >= sales.sold_at
GROUP BY 1, 2
"""

AUDIT_SAMPLE_LINES = """
SELECT sales_id, order_id, market, order_status, sales_amount,
       count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM stored_sales WINDOW stratum AS (PARTITION BY market, order_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || sales_id)) <= 20
"""

# Weighted edges of the product navigation graph used for PageRank.
PRODUCT_MOVES = """
SELECT source, target, count(*) AS moves FROM (
    SELECT lag(product_key) OVER visit AS source, product_key AS target,
           event_timestamp <= lag(event_timestamp) OVER visit + INTERVAL 30 MINUTE AS is_close
    FROM stored_views
    WHERE ip IS NOT NULL AND event_timestamp IS NOT NULL AND product_key IS NOT NULL
    WINDOW visit AS (PARTITION BY ip ORDER BY event_timestamp, log_id)
)
WHERE is_close AND source <> target GROUP BY ALL
"""

# Exact distinct counts for validating the approximate visitor counts.
EXACT_TRAILING_VISITORS = f"""
WITH seen AS (
    SELECT full_date, ip, count(*) AS events FROM stored_views JOIN {CALENDAR} USING (date_key)
    WHERE ip IS NOT NULL GROUP BY ALL
)
SELECT day AS full_date, sum(events) FILTER (seen.full_date = day) AS events,
       count(DISTINCT ip) FILTER (seen.full_date = day) AS visitors_1d,
       count(DISTINCT ip) FILTER (seen.full_date > day - 7) AS visitors_7d,
       count(DISTINCT ip) AS visitors_30d
FROM (SELECT DISTINCT full_date AS day FROM seen)
JOIN seen ON seen.full_date BETWEEN day - 29 AND day GROUP BY day
"""
