"""DuckDB reference queries for each stream's expected output after all input is processed."""

from __future__ import annotations

from tierhouse.functions.sql import (
    IS_CART,
    count_if,
    decimal,
    identifier,
    moment,
    total,
    trimmed,
)
from tierhouse.plans.sql import (
    VALIDATED_ORDER_LINES,
    STORED_PRODUCT_KEYS,
    TYPED_PAGE_EVENTS,
)

STREAM_ORDER_FILES_TO_BRONZE = f"""
SELECT file_name, {count_if("reason IS NULL")} AS loaded_rows,
       {count_if("reason = 'field_count'")} AS wrong_field_count,
       {count_if("reason = 'too_long'")} AS too_long
FROM {VALIDATED_ORDER_LINES} GROUP BY file_name
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_day, market, count(*) AS sales_lines, {total("amount")} AS revenue
FROM (SELECT DISTINCT {identifier("order_id")} AS id, {identifier("order_item_id")} AS item,
             {moment("order_date")}::DATE AS order_day, {trimmed("market")} AS market,
             {decimal("sales_amount")} AS amount
      FROM order_feed)
WHERE id IS NOT NULL AND item IS NOT NULL AND order_day IS NOT NULL GROUP BY 1, 2
"""

STREAM_CUSTOMER_DIMENSION = f"""
SELECT * FROM (
    SELECT {identifier("customer_id")} AS customer_id, {trimmed("customer_fname")} AS first_name,
           {trimmed("customer_lname")} AS last_name,
           {trimmed("customer_segment")} AS customer_segment,
           {trimmed("customer_city")} AS customer_city,
           {trimmed("customer_state")} AS customer_state,
           {trimmed("customer_zipcode")} AS customer_zipcode,
           {moment("order_date")} AS last_order_at
    FROM order_feed
)
WHERE customer_id IS NOT NULL AND last_order_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_order_at DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, customer_segment DESC NULLS LAST,
    customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, customer_zipcode DESC NULLS LAST
) = 1
"""

STREAM_VIEWS_TO_SILVER = f"""
SELECT product_key, event_timestamp, date_key, event_hour, ip, url
FROM {TYPED_PAGE_EVENTS} LEFT JOIN {STORED_PRODUCT_KEYS} USING (name_key)
"""

STREAM_TRENDING_PRODUCTS = f"""
SELECT date_trunc('day', event_timestamp)::TIMESTAMP
           + to_hours((hour(event_timestamp) // 6 - back) * 6) AS window_start,
       name_key, count(*) AS events, {count_if(IS_CART)} AS cart_events
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {TYPED_PAGE_EVENTS})
WHERE name_key IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2 HAVING events >= 3
"""

STREAM_VISITOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, if(event_timestamp <= lag(event_timestamp) OVER (
        PARTITION BY ip ORDER BY event_timestamp) + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM {TYPED_PAGE_EVENTS} WHERE ip IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT ip, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS events,
       {count_if(IS_CART)} AS cart_events
FROM (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY event_timestamp) AS session FROM marked)
GROUP BY ip, session
"""

STREAM_ABANDONED_VIEWS = f"""
WITH events AS (
    SELECT *, {IS_CART} AS is_cart FROM stored_views
    WHERE ip IS NOT NULL AND product_key IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT look.log_id, look.ip, look.product_key, look.event_timestamp AS looked_at,
       min(cart.event_timestamp) AS carted_at, carted_at IS NULL AS abandoned
FROM (FROM events WHERE NOT is_cart) look
LEFT JOIN (FROM events WHERE is_cart) cart
     ON cart.ip = look.ip AND cart.product_key = look.product_key
    AND cart.event_timestamp >= look.event_timestamp
    AND cart.event_timestamp <= look.event_timestamp + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3, 4
"""
