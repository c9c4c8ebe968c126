"""DuckDB SQL equivalents of the data quality queries."""

from __future__ import annotations

from functools import partial

from tierhouse.functions.sql import (
    CALENDAR,
    IS_CART,
    count_if,
    decimal,
    flag,
    folded,
    hour,
    identifier,
    integer,
    moment,
    total,
    trimmed,
)
from tierhouse.plans.sql import (
    INGEST_FIELD_DICTIONARY,
    LINKED_PAGE_EVENTS,
    LINKED_SALES,
    PRODUCT_MEMBERS,
    TYPED_ORDER_LINES,
    TYPED_PAGE_EVENTS,
)
from tierhouse.schemas import ACCESS_LOGS, EXPECTED_VALUES, ORDER_LINES


def _key_violations_sql(relation: str, key: str) -> str:
    key_counts = f"SELECT {key}, count(*) AS row_count FROM {relation} GROUP BY 1"
    return (
        f"SELECT * FROM ({key_counts}) WHERE NOT (row_count = 1 AND {key} IS NOT NULL)"
    )


def _is_untrimmed_sql(name: str) -> str:
    return f"({name} LIKE ' %' OR {name} LIKE '% ')"


def _row_count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


CHECK_KEY_VIOLATIONS = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'feed_line' AS key_name, {identifier("order_id")} AS key_1,
           {identifier("order_item_id")} AS key_2 FROM order_feed
    UNION ALL SELECT 'stored_line', order_id, order_item_id FROM stored_sales
    UNION ALL SELECT 'catalog_card', product_card_id, NULL FROM stored_products WHERE is_in_catalog
)
GROUP BY key_name, key_1, key_2
HAVING row_count > 1 OR key_1 IS NULL OR (key_2 IS NULL AND key_name <> 'catalog_card')
"""

CHECK_UNTRIMMED_TEXT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {key} AS row_key,
               {name} LIKE ' %' AS has_leading, {name} LIKE '% ' AS has_trailing
        FROM {table} WHERE {_is_untrimmed_sql(name)}"""
    for table, key, name in (
        ("stored_customers", "customer_id", "first_name"),
        ("stored_customers", "customer_id", "last_name"),
        ("stored_products", "product_key", "product_name"),
        ("stored_departments", "department_id", "department_name"),
        ("stored_views", "log_id", "url"),
    )
)

CHECK_VALUE_DOMAINS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, min({name}) AS found_value,
               count(DISTINCT {name}) AS spellings, count(*) AS row_count,
               coalesce(bool_or({folded(name)} IN {str(values).lower()}), false) AS is_expected
        FROM {"stored_customers" if name.startswith("customer") else "stored_sales"}
        GROUP BY {folded(name)}""" for name, values in EXPECTED_VALUES.items()
)

CHECK_CATALOG_PRODUCTS = f"""
WITH p AS (
    SELECT *, EXISTS (FROM stored_sales s WHERE s.product_key = this.product_key) AS sold,
           count(product_name) OVER (PARTITION BY {folded("product_name")}) AS namesakes
    FROM stored_products this
)
SELECT product_key, 'no_card_id' AS problem, product_name
FROM p WHERE is_in_catalog AND product_card_id IS NULL
UNION ALL
SELECT product_key, 'log_only_but_sold', product_name FROM p WHERE sold AND NOT is_in_catalog
UNION ALL
SELECT product_key, 'catalog_never_sold', product_name FROM p WHERE is_in_catalog AND NOT sold
UNION ALL
SELECT product_key, 'shared_name', product_name FROM p WHERE namesakes > 1
"""

CHECK_ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{relationship}' AS link, count(*) AS total_rows, count(*) - count(c.{key}) AS null_rows,
               count(c.{key}) - count(p.{key}) AS orphan_rows,
               count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS orphan_keys,
               count(p.{key}) AS matched_rows
        FROM {child} c LEFT JOIN {parent} p ON p.{key} = c.{key}"""
    for relationship, child, parent, key in (
        ("sales_customer", "stored_sales", "stored_customers", "customer_id"),
        ("sales_product", "stored_sales", "stored_products", "product_key"),
        ("view_product", "stored_views", "stored_products", "product_key"),
        (
            "product_department",
            "stored_products",
            "stored_departments",
            "department_id",
        ),
    )
)

CHECK_SHIP_BEFORE_ORDER = f"""
SELECT sales_id, order_id, ordered.full_date AS order_date, shipped.full_date AS shipping_date,
       (ordered.full_date - shipped.full_date)::INTEGER AS days_early
FROM stored_sales
JOIN {CALENDAR} ordered ON ordered.date_key = order_date_key
JOIN {CALENDAR} shipped ON shipped.date_key = shipping_date_key
WHERE days_early > 0
"""

CHECK_AMOUNT_FORMULAS = """
SELECT *, (actual - expected)::DECIMAL(32,2) AS gap FROM (
    SELECT sales_id, 'sales_amount' AS rule_name, sales_amount AS actual,
           (product_price::DECIMAL(28,2) * quantity)::DECIMAL(32,2) AS expected
    FROM stored_sales
    UNION ALL
    SELECT sales_id, 'item_total', item_total,
           (sales_amount::DECIMAL(28,2) - discount_amount)::DECIMAL(32,2)
    FROM stored_sales
)
WHERE gap NOT BETWEEN -0.01 AND 0.01
"""

CHECK_IP_ADDRESSES = f"""
SELECT ip, row_count,
       ip IS NULL OR len(pieces) <> 4 OR pieces[1] = '' OR numbers[1] IS NULL
           OR list_max(numbers) > 255 AS is_invalid
FROM (
    SELECT *, string_split(ip, '.') AS pieces,
           list_transform(pieces, lambda piece: {integer("piece")}) AS numbers
    FROM (SELECT ip, count(*) AS row_count FROM stored_views GROUP BY ip)
)
WHERE ip IS NULL OR NOT regexp_full_match(ip, '([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}')
   OR list_max(numbers) > 255
"""

CHECK_CALENDAR_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{role}' AS date_role, count(*) - count(key) AS null_rows,
               count(key) - count(day) AS outside_rows, count(day) AS covered_rows,
               min(day) AS min_date, max(day) AS max_date,
               count(DISTINCT day)::INTEGER AS days_with_rows,
               greatest(max(step) - 1, 0)::INTEGER AS longest_gap
        FROM (SELECT f.{key} AS key, c.full_date AS day,
                     c.full_date - lag(c.full_date) OVER (ORDER BY c.full_date) AS step
              FROM {table} f LEFT JOIN {CALENDAR} c ON c.date_key = f.{key})"""
    for role, table, key in (
        ("order", "stored_sales", "order_date_key"),
        ("shipping", "stored_sales", "shipping_date_key"),
        ("view", "stored_views", "date_key"),
    )
)

CHECK_ORDER_CONSISTENCY = " UNION ALL ".join(
    f"""SELECT id AS order_id, '{name}' AS column_name, count(DISTINCT {value}) AS variants,
               count(*) AS line_count
        FROM (SELECT *, {identifier("order_id")} AS id FROM order_feed)
        WHERE id IS NOT NULL GROUP BY id HAVING variants > 1"""
    for name, value in (
        ("customer_id", identifier("customer_id")),
        ("order_date", f"{moment('order_date')}::DATE"),
        ("order_status", folded("order_status")),
        ("shipping_mode", folded("shipping_mode")),
        ("market", folded("market")),
    )
)

_PROFILES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name,
               count(*) - count({name}) AS null_count,
               {count_if(f"{trimmed(name)} = ''")} AS blank_count,
               {count_if(f"{trimmed(name)} <> '' AND {_is_untrimmed_sql(name)}")} AS padded_count,
               count(DISTINCT {name}) AS distinct_count, max(length({name}))::INTEGER AS max_length
        FROM {feed}"""
    for feed, table in (("order_feed", ORDER_LINES), ("access_feed", ACCESS_LOGS))
    for name in table.columns
)

PROFILE_FEED_COLUMNS = f"""
SELECT *, table_name = 'order_feed' AND EXISTS (
    FROM ({INGEST_FIELD_DICTIONARY}) WHERE {folded("field_name")} = column_name) AS is_documented
FROM ({_PROFILES})
"""

CAST_LOSS_REPORT = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count({name}) AS filled_count,
               count({name}) - count({parser(name)}) AS lost_count,
               count({parser(name)}) FILTER ({trimmed(name)} = '') AS zeroed_count,
               (SELECT {name} FROM {feed} WHERE {name} IS NOT NULL AND {parser(name)} IS NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_lost_value
        FROM {feed}"""
    for feed, parser, names in (
        ("order_feed", identifier, "order_id order_item_id customer_id department_id"),
        ("order_feed", identifier, "product_card_id product_category_id"),
        (
            "order_feed",
            integer,
            "quantity days_for_shipping_real days_for_shipping_scheduled",
        ),
        ("order_feed", flag, "late_delivery_risk"),
        (
            "order_feed",
            decimal,
            "benefit_per_order sales_per_customer item_price discount_amount",
        ),
        ("order_feed", decimal, "sales_amount item_total profit_per_order"),
        ("order_feed", partial(decimal, size="18,4"), "discount_rate profit_ratio"),
        ("order_feed", partial(decimal, size="9,6"), "latitude longitude"),
        ("order_feed", moment, "order_date shipping_date"),
        ("access_feed", moment, "event_date"),
        ("access_feed", hour, "event_hour"),
    )
    for name in names.split()
)

_PRODUCTS_PER_NAME = f"""(
    SELECT lower(product_name) AS name_key, count(*) AS product_rows
    FROM ({PRODUCT_MEMBERS}) WHERE product_name IS NOT NULL GROUP BY 1
)"""

RECONCILE_BRONZE_SILVER = " UNION ALL ".join(
    f"""SELECT '{label}' AS fact, count(*) AS bronze_rows, {_row_count_sql(fact)} AS silver_rows,
               {count_if("product_rows IS NULL")} AS unmatched_rows,
               {count_if("product_rows > 1")} AS multiplied_rows,
               count(*) = {_row_count_sql(fact)} AS rows_equal, {total(amount)} AS bronze_revenue,
               (SELECT {total(amount)} FROM ({fact})) AS silver_revenue
        FROM {feed} LEFT JOIN {_PRODUCTS_PER_NAME} USING (name_key)"""
    for label, feed, fact, amount in (
        ("sales", TYPED_ORDER_LINES, LINKED_SALES, "sales_amount"),
        ("access", TYPED_PAGE_EVENTS, LINKED_PAGE_EVENTS, "NULL::DECIMAL(18,2)"),
    )
)

PRODUCT_NAME_FANOUT = f"""
SELECT name_key, product_rows, coalesce(lines, 0) AS order_lines, coalesce(seen, 0) AS view_events,
       order_lines * (product_rows - 1) AS extra_sales_rows,
       view_events * (product_rows - 1) AS extra_view_rows,
       (coalesce(revenue, 0) * (product_rows - 1))::DECIMAL(38,2) AS extra_revenue
FROM {_PRODUCTS_PER_NAME}
LEFT JOIN (SELECT name_key, count(*) AS lines, sum(sales_amount) AS revenue
           FROM {TYPED_ORDER_LINES} GROUP BY 1) USING (name_key)
LEFT JOIN (SELECT name_key, count(*) AS seen FROM {TYPED_PAGE_EVENTS} GROUP BY 1) USING (name_key)
WHERE product_rows > 1
"""

LOG_ONLY_PRODUCTS = f"""
SELECT name_key, count(*) AS events, {count_if(IS_CART)} AS cart_events,
       count(DISTINCT ip) AS visitors, min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen
FROM {TYPED_PAGE_EVENTS} ANTI JOIN {TYPED_ORDER_LINES} USING (name_key)
WHERE name_key IS NOT NULL GROUP BY name_key
"""

CHECK_CUSTOMER_KEY = _key_violations_sql("stored_customers", "customer_id")
CHECK_PRODUCT_KEY = _key_violations_sql("stored_products", "product_key")
CHECK_DEPARTMENT_KEY = _key_violations_sql("stored_departments", "department_id")
CHECK_SALES_KEY = _key_violations_sql("stored_sales", "sales_id")
CHECK_LOG_KEY = _key_violations_sql("stored_views", "log_id")


def _untrimmed_rows_sql(table: str, key: str) -> str:
    from_clause = f"FROM ({CHECK_UNTRIMMED_TEXT}) WHERE table_name = '{table}'"
    return f"SELECT DISTINCT row_key AS {key} {from_clause}"


CHECK_CUSTOMER_SPACES = _untrimmed_rows_sql("stored_customers", "customer_id")
CHECK_PRODUCT_SPACES = _untrimmed_rows_sql("stored_products", "product_key")
CHECK_URL_SPACES = _untrimmed_rows_sql("stored_views", "log_id")
CHECK_DEPARTMENT_SPACES = f"""
{_untrimmed_rows_sql("stored_departments", "department_id")}
UNION SELECT department_id FROM stored_products WHERE {_is_untrimmed_sql("department_name")}
"""

CHECK_CUSTOMER_COUNTRIES = "SELECT customer_country FROM stored_customers GROUP BY ALL"
CHECK_DELIVERY_STATUSES = "SELECT delivery_status FROM stored_sales GROUP BY ALL"
CHECK_ORDER_STATUSES = "SELECT order_status FROM stored_sales GROUP BY ALL"

CHECK_CATALOG_CARD_ID = f"""
SELECT product_key FROM ({CHECK_CATALOG_PRODUCTS}) WHERE problem = 'no_card_id'
"""
CHECK_CATALOG_SPLIT = """
SELECT is_in_catalog, count(*) AS product_count FROM stored_products GROUP BY ALL
"""

CHECK_DATE_RANGE = """
SELECT least(min(day), DATE '2015-01-01') AS min_date,
       greatest(max(day), DATE '2018-12-31') AS max_date, max_date - min_date + 1 AS total_days
FROM (SELECT try_strptime(lpad(key::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS day
      FROM (SELECT unnest([order_date_key, shipping_date_key]) AS key FROM stored_sales
            UNION SELECT date_key FROM stored_views)
      WHERE key BETWEEN 10101 AND 99991231)
"""

CHECK_SALES_PRODUCTS = """
SELECT count(*) - count(product_key) AS unmatched_products FROM stored_sales
"""
CHECK_SALES_CUSTOMERS = """
SELECT count(*) - count(customer_id) AS unmatched_customers FROM stored_sales
"""
CHECK_LOG_PRODUCTS = """
SELECT count(*) - count(product_key) AS unmatched_log_products FROM stored_views
"""
CHECK_SALES_FORMULA = f"""
SELECT {count_if("rule_name = 'sales_amount'")} AS sales_formula_mismatches
FROM ({CHECK_AMOUNT_FORMULAS})
"""
CHECK_ITEM_TOTAL = f"""
SELECT {count_if("rule_name = 'item_total'")} AS item_total_mismatches
FROM ({CHECK_AMOUNT_FORMULAS})
"""
CHECK_IPS = f"""
SELECT coalesce(sum(row_count), 0)::BIGINT AS invalid_ips
FROM ({CHECK_IP_ADDRESSES}) WHERE is_invalid
"""
CHECK_SALES_ROW_COUNTS = f"""
SELECT {_row_count_sql("FROM order_feed")} AS bronze_sales_rows,
       {_row_count_sql("FROM stored_sales")} AS silver_sales_rows
"""
CHECK_LOG_ROW_COUNTS = f"""
SELECT {_row_count_sql("FROM access_feed")} AS bronze_log_rows,
       {_row_count_sql("FROM stored_views")} AS silver_log_rows
"""


def _undocumented_count_sql(name: str) -> str:
    return f"""SELECT coalesce(sum(row_count), 0) FROM ({CHECK_VALUE_DOMAINS})
               WHERE column_name = '{name}' AND NOT is_expected"""


_OBSERVED_VALUE_QUERIES = (
    _row_count_sql(CHECK_CUSTOMER_KEY),
    _row_count_sql(CHECK_CUSTOMER_SPACES),
    _undocumented_count_sql("customer_country"),
    _row_count_sql(CHECK_PRODUCT_KEY),
    _row_count_sql(CHECK_CATALOG_CARD_ID),
    _row_count_sql("FROM stored_products WHERE NOT is_in_catalog"),
    _row_count_sql(CHECK_PRODUCT_SPACES),
    _row_count_sql(_key_violations_sql("stored_departments", "department_id")),
    _row_count_sql(_untrimmed_rows_sql("stored_departments", "department_id")),
    _row_count_sql(_key_violations_sql(CALENDAR, "date_key")),
    _row_count_sql(CALENDAR),
    _row_count_sql(CHECK_SALES_KEY),
    CHECK_SALES_PRODUCTS,
    CHECK_SALES_CUSTOMERS,
    _row_count_sql(CHECK_SHIP_BEFORE_ORDER),
    CHECK_SALES_FORMULA,
    CHECK_ITEM_TOTAL,
    _undocumented_count_sql("delivery_status"),
    _undocumented_count_sql("order_status"),
    _row_count_sql(CHECK_LOG_KEY),
    CHECK_LOG_PRODUCTS,
    _row_count_sql(CHECK_URL_SPACES),
    CHECK_IPS,
    f"SELECT bronze_sales_rows - silver_sales_rows FROM ({CHECK_SALES_ROW_COUNTS})",
    f"SELECT bronze_log_rows - silver_log_rows FROM ({CHECK_LOG_ROW_COUNTS})",
)

# The quality report, excluding check names.
CHECK_OUTCOMES = f"""
SELECT *, (CASE check_no WHEN 6 THEN 4 WHEN 11 THEN 1461 ELSE 0 END)::BIGINT AS expected,
       observed = expected AS passed
FROM ({
    " UNION ALL ".join(
        f"SELECT {check_no} AS check_no, ({query})::BIGINT AS observed"
        for check_no, query in enumerate(_OBSERVED_VALUE_QUERIES, start=1)
    )
})
"""


def _drift_sql(kind: str, *columns: str) -> str:
    values = [
        folded(name) if kind == "coded" else f"{name}::DECIMAL(24,4)"
        for name in columns
    ]
    unnested = f"unnest({list(columns)}) AS column_name, unnest([{', '.join(values)}]) AS value"
    window_suffix = "ORDER BY value" if kind == "numeric" else ", value"
    share_template = """sum({0}) OVER (PARTITION BY column_name {1})
               / sum({0}) OVER (PARTITION BY column_name)"""
    return f"""
        SELECT column_name, '{kind}' AS kind, sum(old)::BIGINT AS stored_values,
               sum(new)::BIGINT AS feed_values, sum(old_rows - old)::BIGINT AS stored_nulls,
               sum(new_rows - new)::BIGINT AS feed_nulls,
               if(stored_values > 0 AND feed_values > 0,
                  {"sum(gap) / 2" if kind == "coded" else "max(gap)"}, NULL) AS distance
        FROM (SELECT *, abs({share_template.format("old", window_suffix)} - {share_template.format("new", window_suffix)}) AS gap FROM (
            SELECT column_name, value, count(value) FILTER (held) AS old,
                   count(value) FILTER (NOT held) AS new, {count_if("held")} AS old_rows,
                   {count_if("NOT held")} AS new_rows
            FROM (SELECT true AS held, {unnested} FROM stored_sales
                  UNION ALL SELECT false, {unnested} FROM {TYPED_ORDER_LINES}
                  UNION ALL SELECT NULL, unnest({list(columns)}), NULL)
            GROUP BY ALL))
        GROUP BY column_name"""


_GEOGRAPHY_COLUMNS = ("market", "order_region", "order_country")
_AMOUNT_COLUMNS = (
    "product_price",
    "discount_rate",
    "sales_amount",
    "item_total",
    "profit_per_order",
)
FEED_DRIFT_REPORT = f"""
{_drift_sql("coded", *_GEOGRAPHY_COLUMNS, "shipping_mode", "delivery_status", "order_status")}
UNION ALL {_drift_sql("numeric", "quantity", "days_for_shipping_real", *_AMOUNT_COLUMNS)}
"""
