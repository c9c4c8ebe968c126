"""Maintenance job entry points taking (spark, data_dir). Each runs in a sandbox of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.measures import sum_money_measures, row_count
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.plans import gold, silver
from tierhouse.schemas import EXPECTED_VALUES, TOTAL
from tierhouse.sources.sandbox import EXTRACTS, Sandbox
from tierhouse.sources.scratch import create_scratch_folder
from tierhouse.upkeep import erasure, exports, repair

CUSTOMER_QUARTERS = """
SELECT s.customer_key, c.customer_name, t.year, t.quarter, d.department_key, d.department_name,
       count(*) AS sales_lines, count(DISTINCT s.order_number) AS orders,
       sum(s.sales_amount) AS revenue, sum(s.profit_per_order) AS profit
FROM fact_sales s
LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
LEFT JOIN dim_dates t ON t.date_key = s.order_date_key
LEFT JOIN dim_products p ON p.product_key = s.product_key
LEFT JOIN dim_departments d ON d.department_key = p.department_id
GROUP BY ALL
"""


def repair_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the silver tables and return a log of every row updated, removed or inserted."""
    extract_by_table = {table.name: extract for extract, table in EXTRACTS.items()}
    return repair.repair(Sandbox(spark, data_dir)).replace(
        extract_by_table, subset=["table_name"]
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' PII, unlink their sales, and return one receipt per customer."""
    warehouse = Sandbox(spark, data_dir)
    return erasure.erase_customers(warehouse, erasure.find_deleted_customers(warehouse))


def export_gold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold sales totals by customer, quarter and department, and read the export back."""
    warehouse = Sandbox(spark, data_dir)
    silver.load_calendar(warehouse)
    location = create_scratch_folder(spark, "exports").path
    return spark.read.parquet(
        exports.export_query(warehouse, CUSTOMER_QUARTERS, location)
    )


def export_market_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each market and return its line count and revenue per customer, product and department."""
    location = create_scratch_folder(spark, "exports").path
    markets = EXPECTED_VALUES["market"]
    market_paths = exports.export_market_stars(
        Sandbox(spark, data_dir), markets, location
    )

    def join_dimension(
        totals_df: DataFrame, view: gold.View, join_key: str, *extra_columns: str
    ) -> DataFrame:
        dimension_df = exports.union_star_tables(spark, market_paths, view)
        primary_key = F.col(dimension_df.columns[0])
        dimension_df = dimension_df.select(
            "star",
            primary_key.alias(join_key),
            primary_key.alias("member_key"),
            *extra_columns,
        )
        return lookup(totals_df.drop("member_key"), dimension_df, ["star", join_key])

    def aggregate_sales_by(key: str) -> DataFrame:
        sales = exports.union_star_tables(spark, market_paths, gold.FACT_SALES)
        return sales.groupBy("star", key).agg(
            row_count("sales_lines"), *sum_money_measures("revenue")
        )

    product_totals = join_dimension(
        aggregate_sales_by("product_key"),
        gold.DIM_PRODUCTS,
        "product_key",
        "department_id",
    )
    totals_by_dimension = {
        "customer": join_dimension(
            aggregate_sales_by("customer_key"), gold.DIM_CUSTOMERS, "customer_key"
        ),
        "product": product_totals,
        "department": join_dimension(
            product_totals, gold.DIM_DEPARTMENTS, "department_id"
        ),
    }
    combined_df = union_by_name(
        df.withColumn("dimension", F.lit(name))
        for name, df in totals_by_dimension.items()
    )
    return combined_df.groupBy(
        F.col("star").alias("market"), "dimension", "member_key"
    ).agg(
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )
