"""DuckDB reference queries for the expected output of the maintenance jobs."""

from __future__ import annotations

from tierhouse.functions.sql import CALENDAR, folded, identifier, total
from tierhouse.quality.sql import (
    CHECK_AMOUNT_FORMULAS,
    CHECK_SHIP_BEFORE_ORDER,
    CHECK_UNTRIMMED_TEXT,
)
from tierhouse.schemas import EXPECTED_VALUES

REPAIR_SILVER_TABLES = f"""
WITH merged AS (
    SELECT product_key, first_value(product_key) OVER (
        PARTITION BY {folded("product_name")} ORDER BY is_in_catalog DESC, product_key) AS survivor
    FROM stored_products WHERE product_name IS NOT NULL QUALIFY survivor <> product_key
), doubled AS (
    SELECT sales_id, min(sales_id) OVER (PARTITION BY order_id, order_item_id) AS first_id
    FROM stored_sales WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY first_id <> sales_id
), impossible AS (
    (SELECT sales_id FROM ({CHECK_SHIP_BEFORE_ORDER})
     UNION SELECT sales_id FROM ({CHECK_AMOUNT_FORMULAS}))
    EXCEPT SELECT sales_id FROM doubled
), sales AS (
    SELECT * FROM stored_sales ANTI JOIN doubled USING (sales_id)
    ANTI JOIN impossible USING (sales_id)
)
SELECT table_name, row_key, 'trimmed' AS action, NULL::BIGINT AS kept_key
FROM ({CHECK_UNTRIMMED_TEXT})
UNION SELECT 'stored_products', product_key, 'merged', survivor FROM merged
UNION SELECT 'stored_sales', sales_id, 'relinked', survivor
      FROM stored_sales JOIN merged USING (product_key)
UNION SELECT 'stored_views', log_id, 'relinked', survivor
      FROM stored_views JOIN merged USING (product_key)
UNION SELECT 'stored_sales', sales_id, 'duplicate', first_id FROM doubled
UNION SELECT 'stored_sales', sales_id, 'quarantined', NULL FROM impossible
UNION SELECT 'stored_customers', customer_id, 'inferred', NULL
      FROM sales ANTI JOIN stored_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION SELECT 'stored_products', product_key, 'inferred', NULL
      FROM (SELECT product_key FROM sales UNION SELECT product_key FROM stored_views)
      ANTI JOIN stored_products USING (product_key) WHERE product_key IS NOT NULL
UNION SELECT 'stored_departments', department_id, 'inferred', NULL
      FROM stored_products ANTI JOIN merged USING (product_key)
      ANTI JOIN stored_departments USING (department_id) WHERE department_id IS NOT NULL
"""

ERASE_DELETED_CUSTOMERS = f"""
WITH mentions AS (
    SELECT unnest(list_distinct([{identifier("customer_id")}, {identifier("order_customer_id")}]))
               AS named,
           list_count([customer_id, order_customer_id, customer_fname, customer_lname,
                       customer_email, customer_password, customer_street, customer_city,
                       customer_zipcode]) AS filled
    FROM order_feed
), deleted AS (
    SELECT customer_id, count(*) AS sales_rows, {total("sales_amount")} AS revenue_kept
    FROM stored_sales ANTI JOIN stored_customers USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id, count(named) AS feed_rows, coalesce(sum(filled), 0)::BIGINT AS values_erased,
       sales_rows, revenue_kept, 0::BIGINT AS rows_left
FROM deleted LEFT JOIN mentions ON named = customer_id GROUP BY ALL
"""

EXPORT_GOLD_QUERY = f"""
SELECT s.customer_id AS customer_key, customer_name, year, quarter,
       d.department_id AS department_key, d.department_name, count(*) AS sales_lines,
       count(DISTINCT order_id) AS orders, {total("sales_amount")} AS revenue,
       {total("profit_per_order")} AS profit
FROM stored_sales s
LEFT JOIN (SELECT customer_id, concat(first_name, ' ', last_name) AS customer_name
           FROM stored_customers) c ON c.customer_id = s.customer_id
LEFT JOIN {CALENDAR} ON date_key = order_date_key
LEFT JOIN stored_products p ON p.product_key = s.product_key
LEFT JOIN stored_departments d ON d.department_id = p.department_id
GROUP BY ALL
"""

EXPORT_MARKET_STARS = f"""
SELECT star AS market, dimension, member_key, count(*) AS sales_lines,
       {total("sales_amount")} AS revenue
FROM (
    SELECT star, sales_amount, unnest(['customer', 'product', 'department']) AS dimension,
           unnest([c.customer_id, p.product_key, d.department_id]) AS member_key
    FROM stored_sales s
    JOIN unnest({list(EXPECTED_VALUES["market"])}) stars(star) ON lower(star) = {folded("market")}
    LEFT JOIN stored_customers c ON c.customer_id = s.customer_id
    LEFT JOIN stored_products p ON p.product_key = s.product_key
    LEFT JOIN stored_departments d ON d.department_id = p.department_id
)
GROUP BY ALL
"""
