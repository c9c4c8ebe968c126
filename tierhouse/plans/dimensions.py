"""Build the star schema's dimension tables from the raw feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_from_key,
    is_calendar_key,
)
from tierhouse.functions.measures import row_count
from tierhouse.functions.parsing import as_id, as_time
from tierhouse.functions.text import folded
from tierhouse.operators.conform import drop_unreadable, union_by_name, typed_columns
from tierhouse.operators.joins import unknown_members
from tierhouse.operators.keys import surrogate_keys
from tierhouse.operators.survivorship import (
    deduplicate_normalized,
    first_per_key,
    last_per_key,
    most_frequent_per_key,
)
from tierhouse.operators.windows import Lead, Lag, RunningSum, ordered_scan
from tierhouse.schemas import DIM_CUSTOMER, DIM_DEPARTMENT, DIM_PRODUCT
from tierhouse.sources.scratch import materialize

# Dimension column -> source column in the feed.
DEPARTMENT_SOURCES = {
    "department_id": "department_id",
    "department_name": "department_name",
}
CUSTOMER_SOURCES = {
    "customer_id": "customer_id",
    "first_name": "customer_fname",
    "last_name": "customer_lname",
    "customer_segment": "customer_segment",
    "customer_city": "customer_city",
    "customer_state": "customer_state",
    "customer_country": "customer_country",
    "customer_zipcode": "customer_zipcode",
    "latitude": "latitude",
    "longitude": "longitude",
}
CATALOG_SOURCES = {
    "product_card_id": "product_card_id",
    "product_name": "product_name",
    "product_price": "item_price",
    "product_desc": "product_description",
    "category_id": "product_category_id",
    "category_name": "category_name",
    **DEPARTMENT_SOURCES,
}
LOG_ONLY_SOURCES = {
    "product_name": "product",
    "category_name": "category",
    "department_name": "department",
}

# A change in any of these columns starts a new version in the customer history.
TRACKED_COLUMNS = (
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_zipcode",
)


def distinct_dimension_attributes(orders: DataFrame) -> DataFrame:
    """Return the distinct combinations of department and product attributes in the order feed."""
    return orders.select(*CATALOG_SOURCES.values()).distinct()


def department_members(orders: DataFrame) -> DataFrame:
    """Return the order feed's distinct department (id, name) pairs, without validating the key."""
    # Feed values are highly repetitive, so deduplicate before parsing any strings.
    raw_df = orders.select(*DEPARTMENT_SOURCES.values()).distinct()
    return deduplicate_normalized(
        raw_df.select(typed_columns(DIM_DEPARTMENT, DEPARTMENT_SOURCES))
    )


def department_candidates(orders: DataFrame) -> DataFrame:
    """Return departments, with a rejection ``reason`` if the id is null or has multiple names."""
    departments_df = department_members(orders)
    name_counts_df = departments_df.groupBy("department_id").agg(row_count("names"))
    reason = F.expr(
        "CASE WHEN department_id IS NULL THEN 'null_key' WHEN names > 1 THEN 'repeated_key' END"
    )
    return (
        departments_df.join(name_counts_df, "department_id", "left")
        .withColumn("reason", reason)
        .drop("names")
    )


def customer_rows(orders: DataFrame) -> DataFrame:
    """Select each order line's customer attributes. Email, password and street are not read."""
    return orders.select(typed_columns(DIM_CUSTOMER, CUSTOMER_SOURCES))


def customer_candidates(orders: DataFrame) -> DataFrame:
    """Keep the first row per customer id, ordered by name. A null id gets a rejection ``reason``."""
    name_order = [folded("first_name"), folded("last_name")]
    deduplicated_df = first_per_key(customer_rows(orders), ["customer_id"], name_order)
    return deduplicated_df.withColumn(
        "reason", F.expr("if(customer_id IS NULL, 'null_key', NULL)")
    )


def sold_product_names(orders: DataFrame) -> DataFrame:
    """Return the ``name_key`` (normalized product name) of each order line."""
    return orders.select(folded("product_name").alias("name_key"))


def catalog_products(orders: DataFrame) -> DataFrame:
    """Return sold products deduplicated on all attributes, so two prices produce two rows."""
    with_card_id_df = orders.filter("product_card_id IS NOT NULL")
    raw_df = with_card_id_df.select(*CATALOG_SOURCES.values()).distinct()
    products_df = deduplicate_normalized(
        raw_df.select(typed_columns(DIM_PRODUCT, CATALOG_SOURCES))
    )
    return products_df.withColumn("is_in_catalog", F.lit(True))


def viewed_products(access: DataFrame) -> DataFrame:
    """Return the distinct (name, category, department) combinations in the access log."""
    raw_df = access.select(*LOG_ONLY_SOURCES.values()).distinct()
    return deduplicate_normalized(
        raw_df.select(typed_columns(DIM_PRODUCT, LOG_ONLY_SOURCES))
    )


def product_members(
    orders: DataFrame, access: DataFrame, ignore_nulls: bool = False
) -> DataFrame:
    """Union catalog products with those named only in the access log, without surrogate keys.

    An order line with a null product name could match any product, so it excludes all log-only
    products unless ``ignore_nulls`` is set.
    """
    viewed_df = viewed_products(access).withColumn("name_key", folded("product_name"))
    unsold_df = unknown_members(
        viewed_df, sold_product_names(orders), "name_key", ignore_nulls
    )
    log_only_df = unsold_df.drop("name_key").withColumn("is_in_catalog", F.lit(False))
    return union_by_name([catalog_products(orders), log_only_df])


def dim_product(
    orders: DataFrame, access: DataFrame, ignore_nulls: bool = False
) -> DataFrame:
    """Assign a surrogate ``product_key`` to each row of :func:`product_members`."""
    return surrogate_keys(
        materialize(product_members(orders, access, ignore_nulls)), "product_key"
    )


def required_calendar_range(
    sales_df: DataFrame, page_events_df: DataFrame
) -> DataFrame:
    """Return the calendar's bounds and length, extended to cover every valid date in the facts."""
    sales_date_keys_expr = (
        "explode(array(order_date_key, shipping_date_key)) AS date_key"
    )
    date_keys_df = union_by_name(
        [sales_df.selectExpr(sales_date_keys_expr), page_events_df.select("date_key")]
    )
    valid_date = F.when(
        is_calendar_key("date_key", date.min, date.max), date_from_key("date_key")
    )
    return date_keys_df.agg(
        F.least(F.min(valid_date), F.lit(CALENDAR_START)).alias("min_date"),
        F.greatest(F.max(valid_date), F.lit(CALENDAR_END)).alias("max_date"),
    ).withColumn("total_days", F.expr("datediff(max_date, min_date) + 1L"))


def most_frequent_customer_names(orders: DataFrame) -> DataFrame:
    """Return each customer's most frequent name across order lines, with conflict statistics."""
    customers_df = drop_unreadable(customer_rows(orders), "customer_id")
    resolved_df = most_frequent_per_key(
        customers_df, ["customer_id"], ["first_name", "last_name"]
    )
    return resolved_df.withColumnRenamed("winning_rows", "name_rows")


def customer_versions(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension from the order lines.

    A version starts whenever the normalized segment or address differs from that at the customer's
    previous order timestamp. Ties on timestamp are resolved by keeping the greatest state.
    """
    states_df = orders.select(
        as_id("customer_id").alias("customer_id"),
        as_time("order_date").alias("valid_from"),
        F.struct(*(folded(name).alias(name) for name in TRACKED_COLUMNS)).alias(
            "state"
        ),
    )
    dedup_keys = ("customer_id", "valid_from")
    history_df = materialize(
        last_per_key(drop_unreadable(states_df, *dedup_keys), dedup_keys)
    )

    lagged_df = ordered_scan(
        history_df, ["customer_id"], ["valid_from"], before=Lag("state")
    )
    changes_df = materialize(
        lagged_df.filter("state IS DISTINCT FROM before").drop("before")
    )
    versions_df = ordered_scan(
        changes_df,
        ["customer_id"],
        ["valid_from"],
        version_no=RunningSum(F.lit(1)),
        valid_to=Lead("valid_from"),
    )
    return versions_df.selectExpr(
        "customer_id",
        "int(version_no) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
