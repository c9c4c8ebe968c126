"""Analytics query entry points, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import customers, estimates, products, shipping, visitors
from tierhouse.sources.sandbox import Sandbox


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each market and year."""
    warehouse = Sandbox(spark, data_dir)
    return products.get_top_products(warehouse.sales, warehouse.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.assign_abc_classes(Sandbox(spark, data_dir).sales)


def discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and count of loss-making lines per department and discount band."""
    warehouse = Sandbox(spark, data_dir)
    return products.summarize_discount_bands(warehouse.sales, warehouse.products)


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units and rolling totals per product, with demand spikes flagged."""
    return products.compute_rolling_demand(Sandbox(spark, data_dir).sales)


def product_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    return products.find_product_pairs(Sandbox(spark, data_dir).sales)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent product itemsets, of any size."""
    return products.find_frequent_itemsets(Sandbox(spark, data_dir).sales)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with a purchase."""
    return customers.compute_rfm_scores(Sandbox(spark, data_dir).sales)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(Sandbox(spark, data_dir).sales)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts in the order feed by resolved customer identity."""
    return customers.resolve_identities(Sandbox(spark, data_dir).order_feed)


def lane_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time rate and shipping-time percentiles per destination region and shipping mode."""
    return shipping.compute_service_levels(Sandbox(spark, data_dir).sales)


def open_shipment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of unshipped order lines per market and calendar day."""
    return shipping.compute_open_backlog(Sandbox(spark, data_dir).sales)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's sessions, with entry and exit products."""
    return visitors.sessions(Sandbox(spark, data_dir).views)


def view_to_cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-session view-to-cart conversion rate per category."""
    warehouse = Sandbox(spark, data_dir)
    return visitors.compute_cart_funnel(warehouse.views, warehouse.products)


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the visitor navigation graph."""
    return visitors.compute_navigation_pagerank(Sandbox(spark, data_dir).views)


def views_by_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and cart events by product and its last selling price as of the event."""
    warehouse = Sandbox(spark, data_dir)
    return visitors.aggregate_traffic_by_price(
        warehouse.order_feed, warehouse.access_feed
    )


def approx_visitor_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 30-day distinct visitors from stored sketches."""
    warehouse = Sandbox(spark, data_dir)
    sketches = estimates.daily_visitor_sketches(warehouse.views)
    return estimates.estimate_trailing_visitors(
        warehouse.replace(estimates.DAILY_VISITOR_SKETCHES, sketches)
    )


def approx_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers for every filter combination from stored sketches."""
    warehouse = Sandbox(spark, data_dir)
    sketches = estimates.sales_cell_sketches(warehouse.sales, warehouse.customers)
    return estimates.estimate_cube(
        warehouse.replace(estimates.SALES_CELL_SKETCHES, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 90th and 99th percentiles of order value per market."""
    return estimates.estimate_order_value_quantiles(Sandbox(spark, data_dir).sales)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent IP addresses and products in the raw access log."""
    return estimates.find_heavy_hitters(Sandbox(spark, data_dir).access_feed)


def audit_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of sales lines, stratified by market and order status."""
    return estimates.draw_audit_sample(Sandbox(spark, data_dir).sales)
