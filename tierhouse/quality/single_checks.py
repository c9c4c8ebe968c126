"""Standalone versions of the quality report's checks, as functions of (spark, data_dir).

Each check scans only the data it needs, which is useful when investigating a single failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tierhouse.functions.measures import row_count
from tierhouse.functions.web import is_invalid_ip, is_well_formed_ip
from tierhouse.operators.constraints import key_violations
from tierhouse.plans import dimensions
from tierhouse.quality import rules
from tierhouse.quality.reconciliation import compare_counts
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    Table,
)
from tierhouse.sources.sandbox import Sandbox


def _find_untrimmed_rows(rows: DataFrame, table: Table) -> DataFrame:
    return rows.filter(rules.has_untrimmed_text(table)).select(table.key)


def _count_where(rows: DataFrame, condition: Column | str, name: str) -> DataFrame:
    return rows.filter(condition).agg(row_count(name))


def check_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer IDs."""
    return key_violations(Sandbox(spark, data_dir).customers, [DIM_CUSTOMER.key])


def check_customer_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose first or last name has leading or trailing spaces."""
    return _find_untrimmed_rows(Sandbox(spark, data_dir).customers, DIM_CUSTOMER)


def check_customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer countries, as stored."""
    return Sandbox(spark, data_dir).customers.select("customer_country").distinct()


def check_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate product keys."""
    return key_violations(Sandbox(spark, data_dir).products, [DIM_PRODUCT.key])


def check_catalog_card_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog products with a null card ID."""
    return (
        Sandbox(spark, data_dir)
        .products.filter(rules.is_missing_card_id())
        .select(DIM_PRODUCT.key)
    )


def check_catalog_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog products and log-only products."""
    products = Sandbox(spark, data_dir).products
    return products.groupBy("is_in_catalog").agg(row_count("product_count"))


def check_product_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose name has leading or trailing spaces."""
    return _find_untrimmed_rows(Sandbox(spark, data_dir).products, DIM_PRODUCT)


def check_department_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate department IDs."""
    return key_violations(Sandbox(spark, data_dir).departments, [DIM_DEPARTMENT.key])


def check_department_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments with an untrimmed name in either the department or product dimension."""
    sandbox = Sandbox(spark, data_dir)
    departments = sandbox.departments.unionByName(
        sandbox.products.select(DIM_DEPARTMENT.columns)
    )
    return _find_untrimmed_rows(departments, DIM_DEPARTMENT).distinct()


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date, end date and day count of a calendar covering all fact dates."""
    sandbox = Sandbox(spark, data_dir)
    return dimensions.required_calendar_range(sandbox.sales, sandbox.views)


def check_sales_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate sales IDs."""
    return key_violations(Sandbox(spark, data_dir).sales, [FACT_SALES.key])


def check_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines with a null product key."""
    return _count_where(
        Sandbox(spark, data_dir).sales, "product_key IS NULL", "unmatched_products"
    )


def check_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines with a null customer ID."""
    return _count_where(
        Sandbox(spark, data_dir).sales, "customer_id IS NULL", "unmatched_customers"
    )


def check_sales_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales amounts that deviate from price times quantity by more than a cent."""
    is_mismatch = rules.violates_formula("sales_amount")
    return _count_where(
        Sandbox(spark, data_dir).sales, is_mismatch, "sales_formula_mismatches"
    )


def check_item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item totals that deviate from sales amount minus discount by more than a cent."""
    is_mismatch = rules.violates_formula("item_total")
    return _count_where(
        Sandbox(spark, data_dir).sales, is_mismatch, "item_total_mismatches"
    )


def check_delivery_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct delivery statuses in the sales fact, as stored."""
    return Sandbox(spark, data_dir).sales.select("delivery_status").distinct()


def check_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order statuses in the sales fact, as stored."""
    return Sandbox(spark, data_dir).sales.select("order_status").distinct()


def check_log_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate page event IDs."""
    return key_violations(Sandbox(spark, data_dir).views, [FACT_ACCESS_LOG.key])


def check_log_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page events with a null product key."""
    return _count_where(
        Sandbox(spark, data_dir).views, "product_key IS NULL", "unmatched_log_products"
    )


def check_url_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page events whose URL has leading or trailing spaces."""
    return _find_untrimmed_rows(Sandbox(spark, data_dir).views, FACT_ACCESS_LOG)


def check_ips(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count page events with an invalid IP address, using lenient or strict validation."""
    is_invalid = ~is_well_formed_ip() if strict else is_invalid_ip()
    return _count_where(Sandbox(spark, data_dir).views, is_invalid, "invalid_ips")


def check_sales_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between the order feed and the sales fact."""
    sandbox = Sandbox(spark, data_dir)
    return compare_counts(
        bronze_sales_rows=sandbox.order_feed, silver_sales_rows=sandbox.sales
    )


def check_log_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between the access feed and the access log fact."""
    sandbox = Sandbox(spark, data_dir)
    return compare_counts(
        bronze_log_rows=sandbox.access_feed, silver_log_rows=sandbox.views
    )
