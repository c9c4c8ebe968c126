"""Load jobs exposed as functions of (spark, data_dir).

Each function runs its job in a sandbox over the data directory and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.measures import count_or_zero, sum_money_measures, row_count
from tierhouse.functions.parsing import as_date
from tierhouse.marts import monthly
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.plans import bronze, dimensions, gold, incremental, silver
from tierhouse.plans.gate import load_bronze_strictly
from tierhouse.plans.outcomes import LoadOutcome, outcome_report
from tierhouse.plans.refresh import full_refresh, merge_delivery
from tierhouse.plans.runs import Run
from tierhouse.schemas import (
    DIM_DATE,
    FACT_ACCESS_LOG,
    FACT_SALES,
    LOAD_TIME,
    REJECTED_LINES,
    SOURCE_METADATA,
)
from tierhouse.sources.delivery import (
    ACCESS,
    DICTIONARY,
    ORDERS,
    SOURCES,
    Delivery,
    Source,
)
from tierhouse.sources.sandbox import Sandbox, ScratchWarehouse
from tierhouse.sources.scratch import scratch_scope


def _ingest(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    warehouse = ScratchWarehouse(spark)
    bronze.load_source(
        warehouse, source, Delivery.from_extracts(spark, data_dir).lines(source)
    )
    return warehouse.read(source.table.name).selectExpr(*source.table.columns)


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files and return the raw order table. Malformed lines are quarantined."""
    return _ingest(spark, data_dir, ORDERS)


def ingest_access_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access-log files and return the raw access table. Malformed lines are quarantined."""
    return _ingest(spark, data_dir, ACCESS)


def ingest_field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the field dictionary, splitting each line at the first comma into name and description."""
    return _ingest(spark, data_dir, DICTIONARY)


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected input line with its location and rejection reason."""
    read_lines = Delivery.from_extracts(spark, data_dir).lines
    rejected_df = union_by_name(
        bronze.rejected_lines(source, read_lines(source)) for source in SOURCES
    )
    return (
        ScratchWarehouse(spark)
        .replace(REJECTED_LINES.name, rejected_df)
        .drop("line_bytes")
    )


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source registry with each source's settings, audit columns and accepted row count."""
    warehouse = ScratchWarehouse(spark)
    delivery = Delivery.from_extracts(spark, data_dir)
    accepted_by_source = {
        source: bronze.accepted_rows(source, delivery.lines(source))
        for source in SOURCES
    }
    bronze.write_source_registry(warehouse, delivery.specs, accepted_by_source)
    return warehouse.read(SOURCE_METADATA.name)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full bronze load and return its run log."""
    warehouse = ScratchWarehouse(spark)
    stages = bronze.bronze_steps(warehouse, Delivery.from_extracts(spark, data_dir))
    log_df = Run(warehouse).execute(stages)
    return log_df.select(
        "step_no", "target", "rows_read", "rows_loaded", "rows_rejected", "seconds"
    )


def bronze_constraint_gate(
    spark: SparkSession, data_dir: str, tolerated: int = 10
) -> DataFrame:
    """Validate input values against declared lengths and report whether each table was accepted."""
    delivery = Delivery.from_extracts(spark, data_dir)
    return load_bronze_strictly(ScratchWarehouse(spark), delivery, tolerated)


def mask_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a PII-masked copy of the order feed and return each line's masked email."""
    warehouse = Sandbox(spark, data_dir)
    masked_df = bronze.without_personal_data(warehouse.order_feed)
    return warehouse.replace(bronze.MASKED_ORDER_LINES, masked_df).selectExpr(
        "order_id", "order_item_id", "customer_id", "customer_email AS masked_email"
    )


def silver_dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the department dimension, excluding members that violate its key constraint."""
    warehouse = Sandbox(spark, data_dir)
    silver.load_departments(warehouse)
    return warehouse.departments.drop(LOAD_TIME)


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, taking each customer's attributes from one cleansed feed row."""
    warehouse = Sandbox(spark, data_dir)
    silver.load_customers(warehouse)
    return warehouse.customers.drop(LOAD_TIME)


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension from sold products and products seen only in the access log."""
    warehouse = Sandbox(spark, data_dir, layers=["bronze"])
    silver.load_products(warehouse)
    return warehouse.products.drop(LOAD_TIME)


def silver_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of the feeds' order, shipping and event timestamps."""
    warehouse = Sandbox(spark, data_dir)
    silver.load_calendar(warehouse)
    timestamps_df = union_by_name(
        [
            warehouse.order_feed.selectExpr(
                "explode(array(order_date, shipping_date)) AS moment"
            ),
            warehouse.access_feed.selectExpr("event_date AS moment"),
        ]
    )
    daily_counts_df = timestamps_df.groupBy(as_date("moment").alias("full_date")).agg(
        row_count("feed_dates")
    )
    return warehouse.calendar.join(daily_counts_df, "full_date", "left").select(
        *DIM_DATE.columns, count_or_zero("feed_dates").alias("feed_dates")
    )


def silver_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact with the card id and price of each row's matched product."""
    warehouse = Sandbox(spark, data_dir, layers=["bronze"])
    silver.load_products(warehouse)
    silver.load_sales(warehouse)
    products_df = warehouse.products.selectExpr(
        "product_key",
        "product_card_id AS matched_card_id",
        "product_price AS matched_price",
    )
    return lookup(warehouse.sales, products_df, ["product_key"]).selectExpr(
        "sales_id", *FACT_SALES.attributes, "matched_card_id", "matched_price"
    )


def silver_fact_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page-event fact with the name and catalog flag of each row's matched product."""
    warehouse = Sandbox(spark, data_dir, layers=["bronze"])
    silver.load_products(warehouse)
    silver.load_views(warehouse)
    products_df = warehouse.products.selectExpr(
        "product_key",
        "product_name AS matched_name",
        "is_in_catalog AS matched_in_catalog",
    )
    return lookup(warehouse.views, products_df, ["product_key"]).selectExpr(
        "log_id", *FACT_ACCESS_LOG.attributes, "matched_name", "matched_in_catalog"
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full silver load and return its run log."""
    warehouse = Sandbox(spark, data_dir)
    log_df = Run(warehouse).execute(silver.build_silver_stages(warehouse))
    return log_df.select("step_no", "target", "rows_loaded", "rows_rejected", "seconds")


def silver_constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict silver load and return each table's validation result and published row count."""
    return silver.load_silver_strict(
        Sandbox(spark, data_dir, layers=["bronze"])
    ).selectExpr(
        "target",
        "rows AS candidate_rows",
        "null_keys",
        "repeated_keys",
        "overlong_rows",
        "accepted",
        "if(published, rows, 0) AS published_rows",
    )


def customer_most_frequent_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent name across their order lines."""
    return dimensions.most_frequent_customer_names(Sandbox(spark, data_dir).order_feed)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and address history with validity periods (SCD type 2)."""
    return silver.load_customer_history(Sandbox(spark, data_dir))


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with reporting column names and a full name."""
    return gold.DIM_CUSTOMERS.of(Sandbox(spark, data_dir))


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with reporting column names."""
    return gold.DIM_PRODUCTS.of(Sandbox(spark, data_dir))


def gold_dim_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments with reporting column names."""
    return gold.DIM_DEPARTMENTS.of(Sandbox(spark, data_dir))


def gold_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with reporting column names and sales line counts by order date."""
    warehouse = Sandbox(spark, data_dir)
    sales_by_date = warehouse.sales.groupBy(F.col("order_date_key").alias("date_key"))
    dates_df = gold.DIM_DATES.of(warehouse).join(
        sales_by_date.agg(row_count("sales_lines")), "date_key", "left"
    )
    return dates_df.fillna(0, ["sales_lines"])


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with reporting column names."""
    return gold.FACT_SALES.of(Sandbox(spark, data_dir))


def gold_fact_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page events with reporting column names."""
    return gold.FACT_ACCESS_LOGS.of(Sandbox(spark, data_dir))


def gold_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line joined to its customer, product, department and both dates."""
    return gold.sales_star(Sandbox(spark, data_dir))


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six gold views and return the total and non-null row counts for each column."""
    warehouse = Sandbox(spark, data_dir)
    silver.load_calendar(warehouse)
    gold.publish_views(warehouse)

    def count_non_nulls(name: str, view_df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count(`{column}`)" for column in view_df.columns
        )
        return (
            view_df.selectExpr("count(*) AS row_count", f"map({map_entries}) AS filled")
            .selectExpr("row_count", "explode(filled) AS (column_name, filled_count)")
            .selectExpr(
                f"'{name}' AS view_name", "column_name", "row_count", "filled_count"
            )
        )

    return union_by_name(
        count_non_nulls(name, df)
        for name, df in gold.published_views(warehouse).items()
    )


def merge_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order feed into the customer dimension and return each row with its merge action."""
    warehouse = Sandbox(spark, data_dir)
    return incremental.merge_customers(warehouse, warehouse.order_feed).rows.drop(
        LOAD_TIME
    )


def merge_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into the product dimension and return each row with its merge action."""
    warehouse = Sandbox(spark, data_dir)
    result = incremental.merge_products(
        warehouse, warehouse.order_feed, warehouse.access_feed
    )
    return result.rows.selectExpr(
        "product_key",
        "if(action = 'inserted', NULL, product_key) AS previous_key",
        "product_card_id",
        "product_name",
        "product_price",
        "category_name",
        "is_in_catalog",
        "action",
    )


def upsert_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the sales fact and return each row with its merge action."""
    warehouse = Sandbox(spark, data_dir)
    with scratch_scope():
        changes = incremental.plan_sales_upsert(warehouse, warehouse.order_feed)
        result = incremental.upsert_sales(warehouse, changes)
    return result.rows.selectExpr(
        "if(action = 'inserted', NULL, sales_id) AS previous_id",
        "order_id",
        "order_item_id",
        "customer_id",
        "product_key",
        "order_date_key",
        "shipping_date_key",
        "order_status",
        "market",
        "quantity",
        "sales_amount",
        "profit_per_order",
        "action",
    )


def append_new_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new page events and return daily counts of existing, incoming, appended and final rows."""
    warehouse = Sandbox(spark, data_dir)
    existing_df = warehouse.views
    feed_df = warehouse.access_feed
    incremental.append_views(warehouse, feed_df)

    event_day = F.expr("date(event_timestamp) AS event_day")
    dfs_by_side = {
        "stored": existing_df.select(event_day),
        "feed": feed_df.select(as_date("event_date").alias("event_day")),
        "final": warehouse.views.select(event_day),
    }
    days_df = union_by_name(
        df.withColumn("side", F.lit(side)) for side, df in dfs_by_side.items()
    )
    count_exprs = (
        F.expr(f"count_if(side = '{side}') AS {side}_rows") for side in dfs_by_side
    )
    return (
        days_df.groupBy("event_day")
        .agg(*count_exprs)
        .withColumn("appended_rows", F.expr("final_rows - stored_rows"))
        .select("event_day", "stored_rows", "feed_rows", "appended_rows", "final_rows")
    )


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two deliveries in sequence and return load metrics per delivery and table."""
    warehouse = Sandbox(spark, data_dir, layers=["silver"])
    monthly.rebuild(warehouse)

    outcomes = []
    for delivery_no, prefix in enumerate(["", "next_"], start=1):
        log_df = merge_delivery(
            warehouse, Delivery.from_extracts(spark, data_dir, prefix)
        )
        for step in log_df.collect():
            outcomes.append(
                LoadOutcome(delivery_no, step, warehouse.existing(step.target))
            )
    return outcome_report(spark, outcomes)
