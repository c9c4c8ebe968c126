"""DuckDB SQL queries that define the expected output of each recipe."""

from __future__ import annotations

from collections.abc import Callable

from tierhouse.functions.sql import (
    CALENDAR,
    DATED_SALES,
    count_if,
    date_key,
    decimal,
    flag,
    folded,
    hour,
    integer,
    moment,
    trimmed,
)
from tierhouse.plans.sql import CUSTOMER_ROWS, PRODUCT_MEMBERS, TYPED_PAGE_EVENTS
from tierhouse.schemas import DIM_DATE, EXPECTED_VALUES, SILVER_TABLES, Table
from tierhouse.sources.sandbox import EXTRACTS

_TABLE_RELATIONS = {table: extract for extract, table in EXTRACTS.items()} | {
    DIM_DATE: CALENDAR
}


def _parsed_values_sql(
    feed: str, columns: str, parse_expr: Callable[[str], str]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name} AS raw, count(*) AS row_count,
                   {parse_expr(name)} AS value
            FROM {feed} GROUP BY {name}""" for name in columns.split()
    )


TRIMMED_CODES = _parsed_values_sql("order_feed", " ".join(EXPECTED_VALUES), trimmed)
PARSED_INTEGERS = _parsed_values_sql(
    "order_feed", "quantity days_for_shipping_real days_for_shipping_scheduled", integer
)
PARSED_HOURS = _parsed_values_sql("access_feed", "event_hour", hour)
PARSED_FLAGS = _parsed_values_sql("order_feed", "late_delivery_risk", flag)
PARSED_AMOUNTS = _parsed_values_sql(
    "order_feed",
    """benefit_per_order sales_per_customer item_price discount_amount sales_amount item_total
       profit_per_order""",
    decimal,
)
PARSED_DECIMAL_COMMAS = f"SELECT * FROM ({PARSED_AMOUNTS}) WHERE contains(raw, ',')"
PARSED_TIMESTAMPS = _parsed_values_sql("access_feed", "event_date", moment)
PARSED_DATES = _parsed_values_sql(
    "order_feed", "order_date shipping_date", lambda c: f"{moment(c)}::DATE"
)
PARSED_DATE_KEYS = (
    f"SELECT * REPLACE ({date_key('value')} AS value) FROM ({PARSED_DATES})"
)

_ORDER_DAYS = f"""(
    SELECT {moment("order_date")}::DATE AS order_day, count(*) AS row_count
    FROM order_feed GROUP BY 1
)"""

ORDER_DAY_PARTS = f"""
SELECT *, year(order_day)::SMALLINT AS year, quarter(order_day)::SMALLINT AS quarter,
       month(order_day)::SMALLINT AS month, day(order_day)::SMALLINT AS day_of_month
FROM {_ORDER_DAYS}
"""

ORDER_DAY_WEEKS = f"""
SELECT *, week(order_day)::SMALLINT AS week_of_year,
       (isodow(order_day) % 7 + 1)::SMALLINT AS day_of_week, isodow(order_day) > 5 AS is_weekend
FROM {_ORDER_DAYS}
"""

ORDER_DAY_NAMES = f"""
SELECT *, monthname(order_day) AS month_name, dayname(order_day) AS day_name FROM {_ORDER_DAYS}
"""

PROMISED_DAYS = f"""
SELECT sales_id, order_date, order_date + days_for_shipping_scheduled AS promised_date
FROM {DATED_SALES}
"""

CUSTOMER_NAME_COUNTS = """
SELECT concat(first_name, ' ', last_name) AS customer_name, count(*) AS row_count
FROM stored_customers GROUP BY 1
"""

_REVERSED_IP_PARTS = (
    "if(len(string_split(ip, '.')) <= 4, list_reverse(string_split(ip, '.')), NULL)"
)
_OCTETS = ", ".join(
    integer(f"nullif(({_REVERSED_IP_PARTS})[{n}], '')") + f" AS piece_{n}"
    for n in (1, 2, 3, 4)
)
IP_OCTETS = f"""
SELECT ip, count(*) AS row_count, {_OCTETS} FROM stored_views GROUP BY ip
"""

FORMULA_DEVIATIONS = """
SELECT abs(sales_amount - product_price::DECIMAL(28,2) * quantity)::DECIMAL(30,2)
           AS sales_amount_gap,
       abs(item_total::DECIMAL(28,2) + discount_amount - sales_amount)::DECIMAL(20,2)
           AS item_total_gap,
       count(*) AS row_count
FROM stored_sales GROUP BY 1, 2
"""

OPEN_STATUS_FLAGS = f"""
SELECT order_status, count(*) AS row_count,
       coalesce({folded("order_status")} IN
                ('pending', 'pending_payment', 'processing', 'on_hold', 'payment_review'), false)
           AS is_open
FROM stored_sales GROUP BY order_status
"""

RELOADED_ACCESS_LOGS = "SELECT * FROM access_feed"

COPIED_TABLES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS target, count(*) AS rows_loaded FROM {relation}"
    for table, relation in _TABLE_RELATIONS.items()
)


def _audit_sql(table: Table) -> str:
    length_checks = [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    null_checks = [f"{f.name} IS NULL" for f in table.fields if f.required] or ["false"]
    return f"""
        SELECT '{table.name}' AS target, count(*) AS row_count,
               {count_if(" OR ".join(length_checks))} AS overlong_rows,
               count(*) - count({table.key}) AS null_keys,
               count(DISTINCT {table.key}) FILTER (holders > 1) AS repeated_keys,
               {count_if(" OR ".join(null_checks))} AS incomplete_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {table.key}) AS holders
              FROM {_TABLE_RELATIONS[table]})"""


CONSTRAINT_AUDIT = " UNION ALL ".join(map(_audit_sql, SILVER_TABLES))

ALL_PRODUCTS = PRODUCT_MEMBERS
SOLD_PRODUCTS = f"SELECT * FROM ({PRODUCT_MEMBERS}) WHERE is_in_catalog"
FEED_CUSTOMERS = f"SELECT * FROM {CUSTOMER_ROWS}"

UNMATCHED_SALES = """
SELECT sales_id, customer_id, product_key FROM stored_sales
WHERE NOT (customer_id IS NOT NULL AND product_key IS NOT NULL)
"""

LATE_OR_UNPROFITABLE_LINES = f"""
SELECT sales_id, order_status, days_for_shipping_real, profit_per_order FROM stored_sales
WHERE {folded("order_status")} <> 'canceled'
  AND (days_for_shipping_real > days_for_shipping_scheduled OR profit_per_order < 0)
"""

ACCESS_LOG_PRODUCTS = f"""
SELECT NULL::BIGINT AS product_card_id, {trimmed("product")} AS product_name,
       NULL::DECIMAL(18,2) AS product_price, NULL::VARCHAR AS product_desc,
       NULL::BIGINT AS category_id, {trimmed("category")} AS category_name,
       NULL::BIGINT AS department_id, {trimmed("department")} AS department_name,
       false AS is_in_catalog
FROM access_feed
QUALIFY row_number() OVER (
    PARTITION BY lower(product_name), lower(category_name), lower(department_name)
    ORDER BY product_name, category_name, department_name) = 1
"""

ORDER_LINES_WITH_PRODUCT_KEYS = f"""
SELECT order_id, order_item_id, product_key
FROM order_feed o
LEFT JOIN stored_products p ON {folded("p.product_name")} = {folded("o.product_name")}
"""

UNMATCHED_PRODUCT_NAMES = f"""
SELECT {folded("product")} AS name_key FROM access_feed WHERE product IS NOT NULL
EXCEPT SELECT {folded("product_name")} FROM stored_products
"""

ORDER_SHIP_WEEKDAY_COUNTS = f"""
SELECT ordered.day_name AS ordered_on, shipped.day_name AS shipped_on, count(*) AS row_count
FROM stored_sales
JOIN {CALENDAR} ordered ON ordered.date_key = order_date_key
JOIN {CALENDAR} shipped ON shipped.date_key = shipping_date_key
GROUP BY ALL
"""

ORDER_DAY_SPINE = f"""
SELECT full_date, coalesce(row_count, 0) AS row_count
FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
                 AS full_date
      FROM {_ORDER_DAYS})
LEFT JOIN {_ORDER_DAYS} ON order_day = full_date
"""

TABLE_ROW_COUNTS = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM {name}) AS {name}" for name in EXTRACTS
)

MARKET_REGIONS = "SELECT market, order_region FROM stored_sales GROUP BY ALL"

LINES_PER_STATUS = """
SELECT market, order_status, count(*) AS row_count FROM stored_sales GROUP BY ALL
"""

DUPLICATE_EVENTS = """
SELECT event_timestamp, ip, url, count(*) AS row_count FROM stored_views GROUP BY ALL
HAVING row_count > 1 OR event_timestamp || ip || url IS NULL
"""

RETURNED_LINES = f"SELECT {count_if('quantity < 0')} AS row_count FROM stored_sales"

EVENT_TIME_RANGE = """
SELECT min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(*) AS row_count
FROM stored_views
"""

FIRST_PURCHASES = """
SELECT DISTINCT ON (customer_id) customer_id, order_date_key, sales_id, product_key, sales_amount
FROM stored_sales WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL
ORDER BY order_date_key, sales_id
"""

EVENTS_IN_TIME_ORDER = f"""
SELECT row_number() OVER (ORDER BY event_timestamp NULLS FIRST, ip NULLS FIRST, url NULLS FIRST)
           AS event_no,
       event_timestamp, ip, url
FROM {TYPED_PAGE_EVENTS}
"""

LARGEST_LINES = """
SELECT sales_id, order_id, sales_amount FROM stored_sales
ORDER BY sales_amount DESC NULLS LAST, sales_id LIMIT 100
"""
