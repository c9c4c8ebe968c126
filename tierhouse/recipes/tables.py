"""Everyday questions about the warehouse's tables, each answered with a single operator."""

from __future__ import annotations

from dataclasses import asdict, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import CALENDAR_END, CALENDAR_START, calendar
from tierhouse.functions.measures import row_count
from tierhouse.functions.parsing import as_date
from tierhouse.functions.text import folded
from tierhouse.operators.conform import conform
from tierhouse.operators.constraints import ConstraintAudit, audit, key_violations
from tierhouse.operators.joins import role_playing_join, unknown_members
from tierhouse.operators.keys import ordered_keys
from tierhouse.operators.survivorship import first_per_key
from tierhouse.plans import dimensions, facts
from tierhouse.plans.refresh import copy_tables
from tierhouse.quality.reconciliation import compare_counts
from tierhouse.schemas import ACCESS_LOGS, DIM_PRODUCT, LOAD_TIME, SILVER_TABLES, Table
from tierhouse.session import create_literal_df, run_concurrently
from tierhouse.sources.sandbox import EXTRACTS, Sandbox, ScratchWarehouse
from tierhouse.sources.scratch import materialize_with_metrics


def reloaded_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze access log table with the same feed to show an idempotent reload."""
    warehouse = Sandbox(spark, data_dir)
    warehouse.replace(ACCESS_LOGS.name, warehouse.access_feed)
    return warehouse.access_feed


def copied_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the extracts into a new warehouse and return bronze and silver row counts per table."""
    load_log_df = copy_tables(Sandbox(spark, data_dir), ScratchWarehouse(spark))
    return load_log_df.select("target", "rows_loaded")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and length violations in each silver table."""
    warehouse = Sandbox(spark, data_dir)

    def audit_table(table: Table) -> dict[str, object]:
        return {
            "target": table.name,
            **asdict(audit(warehouse.read(table.name), table)),
        }

    metrics_ddl = ", ".join(f"{field.name} bigint" for field in fields(ConstraintAudit))
    audits = run_concurrently(spark, audit_table, SILVER_TABLES)
    report_df = create_literal_df(spark, audits, f"target string, {metrics_ddl}")
    return report_df.withColumnRenamed("rows", "row_count")


def stamped_products(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Return sold products with the default catalog flag and the load timestamp populated."""
    sold_df = dimensions.catalog_products(Sandbox(spark, data_dir).order_feed).drop(
        "is_in_catalog"
    )
    return conform(sold_df, DIM_PRODUCT, loaded_at=loaded_at).drop(DIM_PRODUCT.key)


def feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer of each order line, using the dimension's column names and types."""
    return dimensions.customer_rows(Sandbox(spark, data_dir).order_feed)


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with a null product key or customer ID."""
    sales_df = Sandbox(spark, data_dir).sales.select(
        "sales_id", "customer_id", "product_key"
    )
    return sales_df.filter("customer_id IS NULL OR product_key IS NULL")


def late_or_unprofitable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-canceled sales lines that shipped late or have a negative profit."""
    return (
        Sandbox(spark, data_dir)
        .sales.filter(folded("order_status") != "canceled")
        .filter(
            "days_for_shipping_real > days_for_shipping_scheduled OR profit_per_order < 0"
        )
        .select(
            "sales_id", "order_status", "days_for_shipping_real", "profit_per_order"
        )
    )


def access_log_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform access log products to the product schema, filling missing columns with nulls."""
    viewed_df = dimensions.viewed_products(Sandbox(spark, data_dir).access_feed)
    conformed_df = conform(
        viewed_df.withColumn("is_in_catalog", F.lit(False)), DIM_PRODUCT
    )
    return conformed_df.drop(DIM_PRODUCT.key, LOAD_TIME)


def order_lines_with_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to product keys by name, with one row per matching product."""
    warehouse = Sandbox(spark, data_dir)
    lines_df = warehouse.order_feed.select("order_id", "order_item_id", "product_name")
    return facts.with_product_key(
        lines_df, "product_name", facts.product_keys(warehouse.products)
    )


def unmatched_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access log product names that have no match in the product dimension."""
    warehouse = Sandbox(spark, data_dir)
    viewed_df = warehouse.access_feed.select(
        folded("product").alias("name_key")
    ).distinct()
    return unknown_members(
        viewed_df, facts.product_keys(warehouse.products), "name_key"
    )


def order_ship_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines by order weekday and shipping weekday."""
    warehouse = Sandbox(spark, data_dir)
    roles = {
        "order_date_key": {"day_name": "ordered_on"},
        "shipping_date_key": {"day_name": "shipped_on"},
    }
    joined_df = role_playing_join(
        warehouse.sales, warehouse.calendar, "date_key", roles, "inner"
    )
    return joined_df.groupBy("ordered_on", "shipped_on").agg(row_count())


def order_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per day over the feed's date range, filling missing days with zero."""
    order_date = as_date("order_date").alias("full_date")
    daily_counts_df = (
        Sandbox(spark, data_dir).order_feed.groupBy(order_date).agg(row_count())
    )
    daily_counts_df, bounds = materialize_with_metrics(
        daily_counts_df,
        F.min("full_date").alias("first"),
        F.max("full_date").alias("last"),
    )
    spine_df = calendar(
        spark, bounds["first"] or CALENDAR_END, bounds["last"] or CALENDAR_START
    )
    return (
        spine_df.select("full_date")
        .join(daily_counts_df, "full_date", "left")
        .fillna(0)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with one row count column per feed and stored table."""
    warehouse = Sandbox(spark, data_dir)
    return compare_counts(
        **{name: warehouse.read(table.name) for name, table in EXTRACTS.items()}
    )


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct market and region pairs."""
    return Sandbox(spark, data_dir).sales.select("market", "order_region").distinct()


def sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order feed's products, ignoring case and surrounding spaces."""
    return dimensions.catalog_products(Sandbox(spark, data_dir).order_feed)


def lines_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines by market and order status."""
    return (
        Sandbox(spark, data_dir)
        .sales.groupBy("market", "order_status")
        .agg(row_count())
    )


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page event keys (timestamp, IP, URL) that are duplicated or contain a null."""
    return key_violations(
        Sandbox(spark, data_dir).views, ["event_timestamp", "ip", "url"]
    )


def returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines that are returns (negative quantity)."""
    return Sandbox(spark, data_dir).sales.filter("quantity < 0").agg(row_count())


def event_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest page event timestamps and the total event count."""
    return Sandbox(spark, data_dir).views.selectExpr(
        "min(event_timestamp) AS first_event",
        "max(event_timestamp) AS last_event",
        "count(*) AS row_count",
    )


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest sales line for each customer."""
    columns = [
        "customer_id",
        "order_date_key",
        "sales_id",
        "product_key",
        "sales_amount",
    ]
    sales_df = Sandbox(spark, data_dir).sales.select(columns).dropna(subset=columns[:2])
    return first_per_key(sales_df, ["customer_id"], ["order_date_key", "sales_id"])


def events_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the access feed's page events from 1, ordered by timestamp, IP and URL."""
    sort_cols = ["event_timestamp", "ip", "url"]
    events_df = facts.typed_page_events(Sandbox(spark, data_dir).access_feed).select(
        sort_cols
    )
    return ordered_keys(events_df, "event_no", sort_cols)


def largest_lines(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` sales lines by sales amount."""
    sales_df = Sandbox(spark, data_dir).sales.select(
        "sales_id", "order_id", "sales_amount"
    )
    return sales_df.orderBy(F.desc_nulls_last("sales_amount"), "sales_id").limit(count)


def all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of sold and log-only products, before surrogate keys are assigned."""
    warehouse = Sandbox(spark, data_dir)
    return dimensions.product_members(warehouse.order_feed, warehouse.access_feed)
