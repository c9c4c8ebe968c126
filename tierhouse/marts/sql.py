"""DuckDB SQL definitions of the dashboard metrics and marts."""

from __future__ import annotations

from tierhouse.functions.sql import CALENDAR, DATED_SALES, IS_CART, count_if, total
from tierhouse.plans.sql import UPSERT_SALES_FACT

_REVENUE_AND_PROFIT = (
    f"{total('sales_amount')} AS revenue, {total('profit_per_order')} AS profit"
)
_DISTINCT_COUNTS = (
    "count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers"
)
_TILE_METRICS = f"count(*) AS sales_lines, {_REVENUE_AND_PROFIT}, {_DISTINCT_COUNTS}"

HEADLINE_KPIS = f"""
SELECT {_REVENUE_AND_PROFIT}, {_DISTINCT_COUNTS},
       (SELECT count(*) FROM stored_products WHERE is_in_catalog) AS catalog_products
FROM stored_sales
"""

_FILTER_COLUMNS = "market, order_year, customer_segment, shipping_mode"

KPI_CUBE = f"""
SELECT grouping({_FILTER_COLUMNS})::INTEGER AS grouping_id, {_FILTER_COLUMNS}, {_TILE_METRICS}
FROM (SELECT s.*, day.year::INTEGER AS order_year, c.customer_segment
      FROM stored_sales s
      LEFT JOIN {CALENDAR} day ON day.date_key = s.order_date_key
      LEFT JOIN stored_customers c ON c.customer_id = s.customer_id)
GROUP BY CUBE ({_FILTER_COLUMNS}) HAVING count(*) > 0
"""

_YEAR_COLUMNS = ", ".join(
    f"{total(f'if(day.year = {year}, sales_amount, NULL)')} AS revenue_{year}"
    for year in (2015, 2016, 2017, 2018)
)

REVENUE_MATRIX = f"""
SELECT market, {_YEAR_COLUMNS},
       {total("if(day.year IS NULL, sales_amount, NULL)")} AS revenue_undated,
       {total("sales_amount")} AS revenue_total
FROM stored_sales LEFT JOIN {CALENDAR} day ON day.date_key = order_date_key GROUP BY market
"""

DASHBOARD_FILTERED_SLICE = f"""
SELECT month(order_date)::INTEGER AS order_month, {_TILE_METRICS}
FROM {DATED_SALES} JOIN stored_customers USING (customer_id)
WHERE market IN ('Europe', 'LATAM') AND order_year = 2017
  AND customer_segment IN ('Consumer', 'Corporate') AND shipping_mode = 'Standard Class'
GROUP BY 1
"""

SALES_VS_VIEWS_BY_PRODUCT = f"""
WITH keys AS (
    SELECT product_key FROM stored_products UNION SELECT product_key FROM stored_sales
    UNION SELECT product_key FROM stored_views
), sold AS (
    SELECT product_key, count(*) AS n, sum(quantity)::BIGINT AS units, {_REVENUE_AND_PROFIT}
    FROM stored_sales GROUP BY 1
), seen AS (
    SELECT product_key, count(*) AS n, count(DISTINCT ip) AS ips FROM stored_views GROUP BY 1
)
SELECT keys.product_key, product_name, is_in_catalog, coalesce(sold.n, 0) AS sales_lines, units,
       revenue, profit, coalesce(seen.n, 0) AS events, coalesce(ips, 0) AS visitors,
       sales_lines / seen.n AS lines_per_event
FROM keys
LEFT JOIN stored_products p ON p.product_key = keys.product_key
LEFT JOIN sold ON sold.product_key IS NOT DISTINCT FROM keys.product_key
LEFT JOIN seen ON seen.product_key IS NOT DISTINCT FROM keys.product_key
"""

SALES_VS_VIEWS_BY_DAY = f"""
WITH facts AS (
    SELECT * FROM (
        SELECT product_key, order_date_key AS date_key, order_id, sales_amount FROM stored_sales
        UNION ALL BY NAME SELECT product_key, date_key, log_id, ip FROM stored_views
    ) JOIN stored_products USING (product_key) JOIN {CALENDAR} USING (date_key)
), days AS (
    SELECT department_id, unnest((SELECT list(full_date) FROM {CALENDAR})) AS full_date
    FROM stored_departments
)
SELECT department_id, full_date, count(DISTINCT order_id) AS orders,
       {total("coalesce(sales_amount, 0)")} AS revenue, count(log_id) AS events,
       count(DISTINCT ip) AS visitors
FROM days LEFT JOIN facts USING (department_id, full_date) GROUP BY ALL
"""

MART_EXECUTIVE_YEARLY = f"""
WITH years AS (
    SELECT order_year, {_REVENUE_AND_PROFIT}, {_DISTINCT_COUNTS},
           count(DISTINCT customer_id) FILTER (order_year = first_year) AS new_customers
    FROM (SELECT *, min(order_year) OVER (PARTITION BY customer_id) AS first_year
          FROM {DATED_SALES})
    GROUP BY 1
)
SELECT this.*, this.profit / nullif(this.revenue, 0) AS margin,
       this.revenue / nullif(earlier.revenue, 0) - 1 AS revenue_growth
FROM years this LEFT JOIN years earlier ON earlier.order_year = this.order_year - 1
"""

MART_FINANCIAL_MONTHLY = f"""
WITH months AS (
    SELECT market, month_key, {total("sales_amount")} AS revenue,
           {total("discount_amount")} AS discounts, {total("item_total")} AS net_revenue,
           {total("profit_per_order")} AS profit
    FROM {DATED_SALES} GROUP BY ALL
)
SELECT *,
       (SELECT {total("o.revenue")} FROM months o WHERE o.market IS NOT DISTINCT FROM m.market
        AND o.month_key BETWEEN m.month_key // 100 * 100 AND m.month_key) AS revenue_ytd,
       (SELECT o.revenue FROM months o WHERE o.market IS NOT DISTINCT FROM m.market
        AND o.month_key = m.month_key - 100) AS revenue_prior_year
FROM months m
"""

MART_SALES_BY_CATEGORY = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY department_name), 0) AS department_share,
       (rank() OVER (PARTITION BY department_name ORDER BY revenue DESC NULLS LAST))::INTEGER
           AS department_rank
FROM (SELECT department_name, category_name, sum(quantity)::BIGINT AS units, {_REVENUE_AND_PROFIT},
             count(DISTINCT order_id) AS orders, count(DISTINCT product_key) AS products
      FROM stored_sales LEFT JOIN stored_products USING (product_key) GROUP BY ALL)
"""

MART_CUSTOMER_SEGMENTS = f"""
SELECT customer_segment, customer_country, count(*) AS customers, count(orders) AS buyers,
       {count_if("orders >= 2")} AS repeat_buyers, {total("coalesce(spent, 0)")} AS revenue,
       {total("coalesce(earned, 0)")} AS profit, median(spent::DOUBLE) AS median_buyer_revenue
FROM stored_customers LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS orders,
           coalesce(sum(sales_amount), 0) AS spent, sum(profit_per_order) AS earned
    FROM stored_sales GROUP BY 1
) USING (customer_id)
GROUP BY 1, 2
"""

MART_DIGITAL_HOURLY = f"""
SELECT date_key, event_hour, count(*) AS events, {count_if(IS_CART)} AS cart_events,
       count(DISTINCT ip) AS visitors, count(DISTINCT product_key) AS products,
       first(product_key ORDER BY product_rows DESC, product_key) AS top_product_key
FROM (SELECT *, count(product_key) OVER (PARTITION BY date_key, event_hour, product_key)
                    AS product_rows
      FROM stored_views)
GROUP BY 1, 2
"""

MART_SHIPPING_OPERATIONS = f"""
SELECT shipping_mode, delivery_status, {_TILE_METRICS}, avg(late_delivery_risk::INTEGER) AS late_share,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT *, days_for_shipping_real::BIGINT - days_for_shipping_scheduled AS delay
      FROM stored_sales)
GROUP BY 1, 2
"""

_GEOGRAPHY_COLUMNS = "market, order_region, order_country, order_state, order_city"

MART_GEOGRAPHY_ROLLUP = f"""
SELECT (5 - bit_count(grouping({_GEOGRAPHY_COLUMNS})))::INTEGER AS depth, {_GEOGRAPHY_COLUMNS}, {_TILE_METRICS}
FROM stored_sales GROUP BY ROLLUP ({_GEOGRAPHY_COLUMNS}) HAVING count(*) > 0
"""

REFRESH_MONTHLY_MART = f"""
WITH upserted AS ({UPSERT_SALES_FACT}), touched AS (
    SELECT order_date_key FROM upserted WHERE action <> 'kept'
    UNION SELECT order_date_key FROM stored_sales
    WHERE sales_id NOT IN (SELECT previous_id FROM upserted WHERE action = 'kept')
)
SELECT *, month_key IN (
    SELECT date_key // 100 FROM touched JOIN {CALENDAR} ON date_key = order_date_key) AS refreshed
FROM (SELECT date_key // 100 AS month_key, market, count(*) AS sales_lines,
             count(DISTINCT order_id) AS orders, {_REVENUE_AND_PROFIT}
      FROM upserted JOIN {CALENDAR} ON date_key = order_date_key GROUP BY 1, 2)
"""
