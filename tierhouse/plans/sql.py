"""DuckDB SQL equivalents of the loads, excluding generated keys, audit timestamps and timings."""

from __future__ import annotations

from collections.abc import Callable

from tierhouse.functions.sql import (
    CALENDAR,
    count_if,
    date_key,
    decimal,
    flag,
    folded,
    hour,
    identifier,
    integer,
    moment,
    trimmed,
)
from tierhouse.schemas import (
    ACCESS_LOGS,
    FIELD_DICTIONARY,
    ORDER_LINES,
    SOURCE_SPECS,
    Table,
)

_CP1252_CODE_POINTS = [
    ord(bytes([b]).decode("cp1252", "ignore") or chr(b)) for b in range(256)
]


def _validated_lines_sql(
    source_table: str, table: Table, split_expr: str = "string_split(line_text, ',')"
) -> str:
    exceeds_max_length = " OR ".join(
        f"length(fields[{n}]) > {field.max_length}"
        for n, field in enumerate(table.fields, start=1)
        if field.max_length
    )
    return f"""(
        WITH decoded AS (
            SELECT file_name, line_no, coalesce(array_to_string(list_transform(
                regexp_extract_all(hex(line_bytes), '..'),
                lambda pair: chr({_CP1252_CODE_POINTS}[('0x' || pair)::INTEGER + 1])), ''), '') AS raw
            FROM {source_table} WHERE line_no <> 1
        ), cut AS (
            SELECT *, if(ends_with(raw, chr(13)), raw[:-2], raw) AS line_text, {split_expr} AS fields
            FROM decoded
        )
        SELECT *, CASE WHEN len(fields) <> {len(table.fields)} THEN 'field_count'
                       WHEN {exceeds_max_length} THEN 'too_long' END AS reason
        FROM cut
    )"""


def _accepted_rows_sql(lines_sql: str, table: Table) -> str:
    fields = (
        f"nullif(fields[{n}], '') AS {name}"
        for n, name in enumerate(table.columns, start=1)
    )
    return f"SELECT {', '.join(fields)} FROM {lines_sql} WHERE reason IS NULL"


def _select_list_sql(transform: Callable[[str], str], *columns: str) -> str:
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def _order_by_sql(direction: str, *sort_keys: str) -> str:
    null_order = "FIRST" if direction == "ASC" else "LAST"
    return "ORDER BY " + ", ".join(
        f"{key} {direction} NULLS {null_order}" for key in sort_keys
    )


VALIDATED_ORDER_LINES = _validated_lines_sql("order_file_lines", ORDER_LINES)
_VALIDATED_ACCESS_LINES = _validated_lines_sql("access_file_lines", ACCESS_LOGS)
_VALIDATED_DICTIONARY_LINES = _validated_lines_sql(
    "dictionary_file_lines",
    FIELD_DICTIONARY,
    """if(contains(line_text, ','),
          [split_part(line_text, ',', 1), substr(line_text, strpos(line_text, ',') + 1)],
          [line_text])""",
)

INGEST_ORDER_FILES = _accepted_rows_sql(VALIDATED_ORDER_LINES, ORDER_LINES)
INGEST_ACCESS_FILES = _accepted_rows_sql(_VALIDATED_ACCESS_LINES, ACCESS_LOGS)
INGEST_FIELD_DICTIONARY = _accepted_rows_sql(
    _VALIDATED_DICTIONARY_LINES, FIELD_DICTIONARY
)

QUARANTINE_FILE_LINES = f"""
SELECT source, file_name, line_no, reason, len(fields)::INTEGER AS field_count, line_text
FROM (SELECT 'orders' AS source, * FROM {VALIDATED_ORDER_LINES}
      UNION ALL SELECT 'access', * FROM {_VALIDATED_ACCESS_LINES}
      UNION ALL SELECT 'dictionary', * FROM {_VALIDATED_DICTIONARY_LINES})
WHERE reason IS NOT NULL
"""

SOURCE_SETTINGS = f"""
SELECT * REPLACE (coalesce(first_row, 2) AS first_row, coalesce(load_type, 'FULL') AS load_type,
                  coalesce(is_header_present, true) AS is_header_present),
       true AS is_active,
       CASE destination_table
           WHEN 'order_lines' THEN (SELECT count(*) FROM ({INGEST_ORDER_FILES}))
           WHEN 'access_logs' THEN (SELECT count(*) FROM ({INGEST_ACCESS_FILES}))
           WHEN 'field_dictionary' THEN (SELECT count(*) FROM ({INGEST_FIELD_DICTIONARY}))
       END AS row_count
FROM source_specs
"""

_LINE_COUNTS = "count(*), count(*) - count(reason), count(reason)"
BRONZE_LOAD_COUNTS = f"""
SELECT 4 AS step_no, 'etl.source_metadata' AS target, count(*) AS rows_read,
       count(*) AS rows_loaded, 0 AS rows_rejected FROM source_specs
UNION ALL SELECT 1, 'bronze.order_lines', {_LINE_COUNTS} FROM {VALIDATED_ORDER_LINES}
UNION ALL SELECT 2, 'bronze.access_logs', {_LINE_COUNTS} FROM {_VALIDATED_ACCESS_LINES}
UNION ALL SELECT 3, 'etl.field_dictionary', {_LINE_COUNTS} FROM {_VALIDATED_DICTIONARY_LINES}
"""


def _constraint_gate_sql(
    target: str,
    rows_sql: str,
    length_limits: dict[str, tuple[str, int]],
    tolerated: int,
) -> str:
    metrics = (
        f"""{{column_name: '{name}', declared_length: {limit},
              longest: coalesce(max(length({expr})) FILTER (complete), 0)::INTEGER,
              overlong_rows: {count_if(f"complete AND length({expr}) > {limit}")}}}"""
        for name, (expr, limit) in length_limits.items()
    )
    return f"""
        SELECT '{target}' AS target, unnest(measures, recursive := true), bad_rows,
               bad_rows <= {tolerated} AS accepted, if(accepted, good_rows, 0) AS published_rows
        FROM (SELECT [{", ".join(metrics)}] AS measures, count(reason) AS bad_rows,
                     count(*) - count(reason) AS good_rows
              FROM (SELECT *, reason IS DISTINCT FROM 'field_count' AS complete FROM {rows_sql}))"""


def _line_constraint_gate_sql(lines_sql: str, table: Table) -> str:
    fields = enumerate(table.fields, start=1)
    length_limits = {
        f.name: (f"fields[{n}]", f.max_length) for n, f in fields if f.max_length
    }
    return _constraint_gate_sql(table.name, lines_sql, length_limits, tolerated=10)


_SPEC_LENGTHS = {
    f.name: (f.name, f.max_length) for f in SOURCE_SPECS.fields if f.max_length
}
_SPEC_TOO_LONG = " OR ".join(
    f"length({name}) > {limit}" for name, limit in _SPEC_LENGTHS.values()
)
_VALIDATED_SPECS = (
    f"(SELECT *, if({_SPEC_TOO_LONG}, 'too_long', NULL) AS reason FROM source_specs)"
)

BRONZE_CONSTRAINT_GATE = f"""
{_line_constraint_gate_sql(VALIDATED_ORDER_LINES, ORDER_LINES)}
UNION ALL {_line_constraint_gate_sql(_VALIDATED_ACCESS_LINES, ACCESS_LOGS)}
UNION ALL {_line_constraint_gate_sql(_VALIDATED_DICTIONARY_LINES, FIELD_DICTIONARY)}
UNION ALL {_constraint_gate_sql("etl.source_metadata", _VALIDATED_SPECS, _SPEC_LENGTHS, tolerated=0)}
"""

MASK_CUSTOMER_EMAILS = f"""
SELECT order_id, order_item_id, customer_id,
       CASE WHEN len(sides) = 2 AND sides[1] <> '' AND sides[2] <> '' THEN '***@' || sides[2]
            WHEN sides IS NOT NULL THEN '***' END AS masked_email
FROM (SELECT *, string_split({folded("customer_email")}, '@') AS sides FROM order_feed)
"""

DEPARTMENT_PAIRS = f"""
SELECT id AS department_id, min(name) AS department_name
FROM (SELECT {identifier("department_id")} AS id, {trimmed("department_name")} AS name
      FROM order_feed)
GROUP BY id, lower(name)
"""

SILVER_DIM_DEPARTMENT = f"""
SELECT * FROM ({DEPARTMENT_PAIRS}) WHERE department_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY department_id) = 1
"""

_ADDRESS_COLUMNS = ("customer_segment", "customer_city", "customer_state")
_CUSTOMER_TEXT_COLUMNS = (*_ADDRESS_COLUMNS, "customer_country", "customer_zipcode")
_CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    *_CUSTOMER_TEXT_COLUMNS,
    "latitude",
    "longitude",
)

CUSTOMER_ROWS = f"""(
    SELECT {identifier("customer_id")} AS customer_id, {trimmed("customer_fname")} AS first_name,
           {trimmed("customer_lname")} AS last_name, {_select_list_sql(trimmed, *_CUSTOMER_TEXT_COLUMNS)},
           {decimal("latitude", "9,6")} AS latitude, {decimal("longitude", "9,6")} AS longitude
    FROM order_feed
)"""

_CUSTOMER_CANDIDATES = f"""(
    SELECT * FROM {CUSTOMER_ROWS}
    QUALIFY row_number() OVER (PARTITION BY customer_id
        {_order_by_sql("ASC", "lower(first_name)", "lower(last_name)", *_CUSTOMER_ATTRIBUTES)}) = 1
)"""

SILVER_DIM_CUSTOMER = (
    f"SELECT * FROM {_CUSTOMER_CANDIDATES} WHERE customer_id IS NOT NULL"
)

_PRODUCT_TEXT_COLUMNS = (
    "product_name",
    "product_desc",
    "category_name",
    "department_name",
)

PRODUCT_MEMBERS = f"""
SELECT * FROM (
    SELECT {identifier("product_card_id")} AS product_card_id,
           {trimmed("product_name")} AS product_name, {decimal("item_price")} AS product_price,
           {trimmed("product_description")} AS product_desc,
           {identifier("product_category_id")} AS category_id,
           {trimmed("category_name")} AS category_name,
           {identifier("department_id")} AS department_id,
           {trimmed("department_name")} AS department_name, true AS is_in_catalog
    FROM order_feed WHERE order_feed.product_card_id IS NOT NULL
    UNION ALL BY NAME
    SELECT {trimmed("product")} AS product_name, {trimmed("category")} AS category_name,
           {trimmed("department")} AS department_name, false AS is_in_catalog
    FROM access_feed
    WHERE product IS NOT NULL
      AND {folded("product")} NOT IN (SELECT {folded("product_name")} FROM order_feed)
)
QUALIFY row_number() OVER (
    PARTITION BY is_in_catalog, product_card_id, product_price, category_id, department_id,
                 {", ".join(f"lower({name})" for name in _PRODUCT_TEXT_COLUMNS)}
    {_order_by_sql("ASC", *_PRODUCT_TEXT_COLUMNS)}) = 1
"""

SILVER_DIM_DATE = f"""
SELECT c.*, count(times.day) AS feed_dates
FROM {CALENDAR} c LEFT JOIN (
    SELECT {moment("order_date")}::DATE AS day FROM order_feed
    UNION ALL SELECT {moment("shipping_date")}::DATE FROM order_feed
    UNION ALL SELECT {moment("event_date")}::DATE FROM access_feed
) times ON times.day = c.full_date
GROUP BY ALL
"""

_SHORT_SALES_TEXT_COLUMNS = (
    "delivery_status",
    "order_status",
    "shipping_mode",
    "market",
    "order_country",
)
_LONG_SALES_TEXT_COLUMNS = ("order_region", "order_state", "order_city")

TYPED_ORDER_LINES = f"""(
    SELECT {_select_list_sql(identifier, "order_id", "order_item_id", "customer_id")},
           {date_key(moment("order_date"))} AS order_date_key,
           {date_key(moment("shipping_date"))} AS shipping_date_key,
           {_select_list_sql(integer, "days_for_shipping_real", "days_for_shipping_scheduled", "quantity")},
           {_select_list_sql(flag, "late_delivery_risk")},
           {_select_list_sql(trimmed, *_SHORT_SALES_TEXT_COLUMNS, *_LONG_SALES_TEXT_COLUMNS, "order_zipcode")},
           {_select_list_sql(decimal, "benefit_per_order", "sales_per_customer", "discount_amount")},
           {_select_list_sql(decimal, "sales_amount", "item_total", "profit_per_order")},
           {decimal("item_price")} AS product_price,
           {decimal("discount_rate", "18,4")} AS discount_rate,
           {decimal("profit_ratio", "18,4")} AS profit_ratio,
           {moment("shipping_date")} AS shipped_at, {folded("product_name")} AS name_key
    FROM order_feed
)"""

TYPED_PAGE_EVENTS = f"""(
    SELECT {moment("event_date")} AS event_timestamp, {date_key(moment("event_date"))} AS date_key,
           {_select_list_sql(hour, "event_hour")}, {_select_list_sql(trimmed, "ip", "url")},
           {folded("product")} AS name_key
    FROM access_feed
)"""

LINKED_SALES = f"""
SELECT o.* EXCLUDE (shipped_at, name_key), p.product_card_id AS matched_card_id,
       p.product_price AS matched_price
FROM {TYPED_ORDER_LINES} o LEFT JOIN ({PRODUCT_MEMBERS}) p ON lower(p.product_name) = o.name_key
"""

LINKED_PAGE_EVENTS = f"""
SELECT e.* EXCLUDE (name_key), p.product_name AS matched_name, p.is_in_catalog AS matched_in_catalog
FROM {TYPED_PAGE_EVENTS} e LEFT JOIN ({PRODUCT_MEMBERS}) p ON lower(p.product_name) = e.name_key
"""

SILVER_LOAD_COUNTS = f"""
SELECT 1 AS step_no, 'silver.dim_department' AS target, count(*) AS rows_loaded,
       (SELECT count(*) FROM ({DEPARTMENT_PAIRS})) - count(*) AS rows_rejected
FROM ({SILVER_DIM_DEPARTMENT})
UNION ALL SELECT 2, 'silver.dim_customer', count(customer_id), count(*) - count(customer_id)
FROM {_CUSTOMER_CANDIDATES}
UNION ALL SELECT 3, 'silver.dim_product', count(*), 0 FROM ({PRODUCT_MEMBERS})
UNION ALL SELECT 4, 'silver.dim_date', count(*), 0 FROM {CALENDAR}
UNION ALL SELECT 5, 'silver.fact_sales', count(*), 0 FROM ({LINKED_SALES})
UNION ALL SELECT 6, 'silver.fact_access_log', count(*), 0 FROM ({LINKED_PAGE_EVENTS})
"""


def _audit_sql(
    target: str,
    rows_sql: str,
    columns_by_limit: dict[int, tuple[str, ...]],
    key: str = "",
) -> str:
    length_checks = [
        f"length({name}) > {limit}"
        for limit, columns in columns_by_limit.items()
        for name in columns
    ]
    duplicates_sql = f"SELECT {key} FROM ({rows_sql}) WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
    return f"""
        SELECT 'silver.{target}' AS target, count(*) AS candidate_rows,
               {count_if(f"{key} IS NULL") if key else 0} AS null_keys,
               {f"(SELECT count(*) FROM ({duplicates_sql}))" if key else 0} AS repeated_keys,
               {count_if(" OR ".join(length_checks) or "false")} AS overlong_rows
        FROM ({rows_sql})"""


_AUDIT_QUERIES = (
    _audit_sql(
        "dim_department", DEPARTMENT_PAIRS, {200: ("department_name",)}, "department_id"
    ),
    _audit_sql(
        "dim_customer",
        _CUSTOMER_CANDIDATES,
        {
            200: ("first_name", "last_name", "customer_city"),
            100: ("customer_segment", "customer_country"),
            50: ("customer_state", "customer_zipcode"),
        },
        "customer_id",
    ),
    _audit_sql(
        "dim_product",
        PRODUCT_MEMBERS,
        {500: ("product_name",), 200: ("category_name", "department_name")},
    ),
    _audit_sql("dim_date", CALENDAR, {}),
    _audit_sql(
        "fact_sales",
        LINKED_SALES,
        {
            100: _SHORT_SALES_TEXT_COLUMNS,
            200: _LONG_SALES_TEXT_COLUMNS,
            50: ("order_zipcode",),
        },
    ),
    _audit_sql("fact_access_log", LINKED_PAGE_EVENTS, {100: ("ip",)}),
)

SILVER_CONSTRAINT_GATE = f"""
WITH verdicts AS (
    SELECT *, null_keys + repeated_keys + overlong_rows = 0 AS accepted
    FROM ({" UNION ALL ".join(_AUDIT_QUERIES)})
)
SELECT *, if(accepted AND (target LIKE 'silver.dim%'
                           OR (SELECT accepted FROM verdicts WHERE target = 'silver.dim_product')),
             candidate_rows, 0) AS published_rows
FROM verdicts
"""

CUSTOMER_MOST_FREQUENT_NAME = f"""
SELECT customer_id, first_name, last_name, name_rows, total_rows, variants
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, lower(first_name), lower(last_name))
                  AS name_rows,
           count(*) OVER customer AS total_rows,
           count(DISTINCT [lower(first_name), lower(last_name)]) OVER customer AS variants
    FROM {CUSTOMER_ROWS} WHERE customer_id IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id)
)
QUALIFY row_number() OVER (PARTITION BY customer_id {
    _order_by_sql("ASC", "-name_rows", "lower(first_name)", "lower(last_name)", *_CUSTOMER_ATTRIBUTES)
}) = 1
"""

_SCD_TRACKED_COLUMNS = (*_ADDRESS_COLUMNS, "customer_zipcode")

CUSTOMER_HISTORY = f"""
WITH seen AS (
    SELECT {identifier("customer_id")} AS customer_id, {_select_list_sql(folded, *_SCD_TRACKED_COLUMNS)},
           {moment("order_date")} AS valid_from
    FROM order_feed
), states AS (
    SELECT *, [{", ".join(_SCD_TRACKED_COLUMNS)}] AS state FROM seen
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from
        {_order_by_sql("DESC", *_SCD_TRACKED_COLUMNS)}) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER versions)::INTEGER AS version_no, {", ".join(_SCD_TRACKED_COLUMNS)},
       valid_from, lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from)
"""

GOLD_DIM_CUSTOMERS = """
SELECT customer_id AS customer_key, first_name, last_name,
       concat(first_name, ' ', last_name) AS customer_name, customer_segment, customer_city AS city,
       customer_state AS state, customer_country AS country, customer_zipcode AS zipcode,
       latitude, longitude
FROM stored_customers
"""

GOLD_DIM_PRODUCTS = """
SELECT * EXCLUDE (dwh_create_date)
         RENAME (product_card_id AS product_id, product_desc AS product_description)
FROM stored_products
"""

GOLD_DIM_DEPARTMENTS = """
SELECT department_id AS department_key, department_name FROM stored_departments
"""

_GOLD_CALENDAR = f"SELECT * RENAME (full_date AS date) FROM {CALENDAR}"

GOLD_DIM_DATES = f"""
SELECT c.*, count(s.sales_id) AS sales_lines
FROM ({_GOLD_CALENDAR}) c LEFT JOIN stored_sales s ON s.order_date_key = c.date_key GROUP BY ALL
"""

GOLD_FACT_SALES = """
SELECT * EXCLUDE (sales_id, dwh_create_date)
         RENAME (order_id AS order_number, order_item_id AS line_item_number,
                 customer_id AS customer_key)
FROM stored_sales
"""

GOLD_FACT_ACCESS_LOGS = """
SELECT * EXCLUDE (dwh_create_date) RENAME (event_hour AS hour) FROM stored_views
"""

_GOLD_VIEW_QUERIES = {
    "dim_customers": GOLD_DIM_CUSTOMERS,
    "dim_products": GOLD_DIM_PRODUCTS,
    "dim_departments": GOLD_DIM_DEPARTMENTS,
    "dim_dates": _GOLD_CALENDAR,
    "fact_sales": GOLD_FACT_SALES,
    "fact_access_logs": GOLD_FACT_ACCESS_LOGS,
}

PUBLISH_GOLD_VIEWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, column_name, (SELECT count(*) FROM ({query})) AS row_count,
               filled_count
        FROM (SELECT count(COLUMNS(*)) FROM ({query}))
        UNPIVOT (filled_count FOR column_name IN (COLUMNS(*)))"""
    for name, query in _GOLD_VIEW_QUERIES.items()
)

GOLD_SALES_STAR = f"""
SELECT s.sales_id, s.order_id AS order_number, c.customer_name, c.customer_segment, p.product_name,
       p.category_name, p.is_in_catalog, d.department_name, ordered.full_date AS order_date,
       ordered.week_of_year::INTEGER AS order_week, ordered.is_weekend AS ordered_on_weekend,
       shipped.full_date AS shipping_date, shipped.day_name AS shipping_day_name,
       s.market, s.shipping_mode, s.quantity, s.sales_amount, s.profit_per_order
FROM stored_sales s
LEFT JOIN ({GOLD_DIM_CUSTOMERS}) c ON c.customer_key = s.customer_id
LEFT JOIN stored_products p ON p.product_key = s.product_key
LEFT JOIN stored_departments d ON d.department_id = p.department_id
LEFT JOIN {CALENDAR} ordered ON ordered.date_key = s.order_date_key
LEFT JOIN {CALENDAR} shipped ON shipped.date_key = s.shipping_date_key
"""

_CUSTOMER_CHANGED = " OR ".join(
    f"new.{name} IS DISTINCT FROM old.{name}" for name in _CUSTOMER_ATTRIBUTES
)

MERGE_CUSTOMER_DIMENSION = f"""
WITH new AS ({SILVER_DIM_CUSTOMER})
SELECT new.*, CASE WHEN old.customer_id IS NULL THEN 'inserted'
                   WHEN {_CUSTOMER_CHANGED} THEN 'updated' ELSE 'unchanged' END AS action
FROM new LEFT JOIN stored_customers old ON old.customer_id = new.customer_id
UNION ALL
SELECT * EXCLUDE (dwh_create_date), 'unchanged'
FROM stored_customers ANTI JOIN new USING (customer_id)
"""

_PRODUCT_OUTPUT_COLUMNS = (
    "product_card_id",
    "product_name",
    "product_price",
    "category_name",
    "is_in_catalog",
)

MERGED_PRODUCTS = f"""
WITH new AS (
    SELECT *, lower(product_name) AS name_key FROM ({PRODUCT_MEMBERS}) WHERE name_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_key
        {_order_by_sql("DESC", "product_price", "product_card_id", "product_name", "category_name")}
    ) = 1
), old AS (
    SELECT *, {folded("product_name")} AS name_key FROM stored_products
)
SELECT old.product_key AS previous_key,
       {", ".join(f"if(new.is_in_catalog, new.{n}, old.{n}) AS {n}" for n in _PRODUCT_OUTPUT_COLUMNS)},
       if(new.is_in_catalog, 'promoted', 'unchanged') AS action
FROM old LEFT JOIN new
     ON new.name_key = old.name_key AND new.is_in_catalog AND NOT old.is_in_catalog
UNION ALL
SELECT NULL, {", ".join(_PRODUCT_OUTPUT_COLUMNS)}, 'inserted' FROM new ANTI JOIN old USING (name_key)
"""

# Map each normalized product name to a single stored product key (the lowest).
STORED_PRODUCT_KEYS = f"""(
    SELECT {folded("product_name")} AS name_key, min(product_key) AS product_key
    FROM stored_products GROUP BY 1
)"""

_TIEBREAKER_COLUMNS = (
    "order_status",
    "sales_amount",
    "profit_per_order",
    "quantity",
    "order_date_key",
    "customer_id",
    "product_key",
    "market",
)
_SALES_LINE_COLUMNS = """order_id, order_item_id, customer_id, product_key, order_date_key, shipping_date_key,
           order_status, market, quantity, sales_amount, profit_per_order"""

UPSERT_SALES_FACT = f"""
WITH winners AS (
    SELECT * FROM {TYPED_ORDER_LINES} LEFT JOIN {STORED_PRODUCT_KEYS} USING (name_key)
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
        {_order_by_sql("DESC", "shipped_at", *_TIEBREAKER_COLUMNS)}) = 1
), earlier AS (
    SELECT order_id, order_item_id, min(sales_id) AS previous_id FROM stored_sales GROUP BY ALL
)
SELECT previous_id, {_SALES_LINE_COLUMNS}, if(previous_id IS NULL, 'inserted', 'replaced') AS action
FROM winners LEFT JOIN earlier USING (order_id, order_item_id)
UNION ALL
SELECT sales_id, {_SALES_LINE_COLUMNS}, 'kept' FROM stored_sales ANTI JOIN winners USING (order_id, order_item_id)
"""

APPEND_NEW_PAGE_EVENTS = f"""
WITH events AS (
    SELECT event_timestamp, ip, url, {count_if("held")} AS stored, {count_if("NOT held")} AS sent
    FROM (SELECT event_timestamp, ip, url, false AS held FROM {TYPED_PAGE_EVENTS}
          UNION ALL
          SELECT event_timestamp, {_select_list_sql(trimmed, "ip", "url")}, true FROM stored_views)
    GROUP BY ALL
)
SELECT event_timestamp::DATE AS event_day, sum(stored)::BIGINT AS stored_rows,
       sum(sent)::BIGINT AS feed_rows, sum(greatest(sent - stored, 0))::BIGINT AS appended_rows,
       sum(greatest(sent, stored))::BIGINT AS final_rows
FROM events GROUP BY 1
"""
