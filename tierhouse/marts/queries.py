"""Dashboard metric and mart queries, exposed as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import CALENDAR_END
from tierhouse.marts import dashboard, extract, monthly, traffic
from tierhouse.marts.build import rebuild_mart
from tierhouse.marts.dashboard import Filters
from tierhouse.plans.incremental import plan_sales_upsert
from tierhouse.sources.sandbox import Sandbox

DEFAULT_SLICE = Filters(
    market=("Europe", "LATAM"),
    order_year=(2017,),
    customer_segment=("Consumer", "Corporate"),
    shipping_mode=("Standard Class",),
)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and counts of orders, customers and catalog products."""
    warehouse = Sandbox(spark, data_dir)
    return dashboard.headline_metrics(warehouse.sales, warehouse.products)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, orders and customers for every combination of the four filters."""
    warehouse = Sandbox(spark, data_dir)
    return dashboard.filter_cube(warehouse.sales, warehouse.customers)


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into one row per market and one column per year."""
    return dashboard.revenue_by_year(Sandbox(spark, data_dir).sales)


def dashboard_filtered_slice(
    spark: SparkSession, data_dir: str, filters: Filters = DEFAULT_SLICE
) -> DataFrame:
    """Return monthly metrics for one selection of the four filters."""
    warehouse = Sandbox(spark, data_dir)
    return dashboard.monthly_slice(warehouse.sales, warehouse.customers, filters)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the dataset for the dashboard's nine modules, role views and filters."""
    warehouse = Sandbox(spark, data_dir)
    extract.export_dashboard(warehouse)
    return warehouse.read(extract.DASHBOARD_EXTRACT)


def sales_vs_views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales with page traffic for each product."""
    warehouse = Sandbox(spark, data_dir)
    return traffic.by_product(warehouse.sales, warehouse.views, warehouse.products)


def sales_vs_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales with page traffic for each department on every calendar day."""
    warehouse = Sandbox(spark, data_dir)
    return traffic.by_department_and_day(
        warehouse.sales, warehouse.views, warehouse.products, warehouse.departments
    )


def mart_executive_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, profit, growth and new customers."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_executive_yearly")


def mart_financial_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, discounts, net revenue and profit per market and month."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_financial_monthly")


def mart_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category, with its revenue share and rank within the department."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_sales_by_category")


def mart_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, buyers, repeat buyers and customer value per segment and country."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_customer_segments")


def mart_digital_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page events, visitors and the most viewed product per day and hour."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_digital_hourly")


def mart_shipping_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, late delivery rate and delay per shipping mode and delivery status."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_shipping_operations")


def mart_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by market, region, country, state and city, including a grand total."""
    return rebuild_mart(Sandbox(spark, data_dir), "gold.mart_geography_rollup")


def refresh_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly revenue mart for an upsert of the order feed and return it."""
    warehouse = Sandbox(spark, data_dir)
    monthly.rebuild(warehouse, CALENDAR_END)
    changes = plan_sales_upsert(warehouse, warehouse.order_feed, monthly.SOURCE_COLUMNS)
    refreshed_months = monthly.refresh(warehouse, changes, CALENDAR_END)
    mart = warehouse.read(monthly.MONTHLY_REVENUE)
    return mart.withColumn("refreshed", F.col("month_key").isin(refreshed_months))
