"""Streaming jobs exposed as ``(spark, data_dir)`` query functions.

Each function streams an extract into an empty warehouse, waits until all input is processed and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.conform import union_by_name
from tierhouse.schemas import FACT_ACCESS_LOG, FILE_LINES, ORDER_LINES, REJECTED_LINES
from tierhouse.sources.delimited import TOO_LONG, WRONG_FIELD_COUNT
from tierhouse.sources.delivery import LINE_EXTRACTS, ORDERS
from tierhouse.sources.sandbox import (
    EXTRACTS,
    Sandbox,
    ScratchWarehouse,
    get_extract_path,
)
from tierhouse.streaming import orders, views
from tierhouse.streaming.sinks import read_file_stream


def _read_extract_stream(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    return read_file_stream(
        spark, get_extract_path(data_dir, extract), EXTRACTS[extract].schema
    )


def stream_order_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order file's lines loaded into bronze and its quarantined lines by reason."""
    warehouse = ScratchWarehouse(spark)
    lines_df = read_file_stream(
        spark, get_extract_path(data_dir, LINE_EXTRACTS[ORDERS]), FILE_LINES
    )
    orders.ingest_lines(warehouse, ORDERS, lines_df).awaitTermination()
    loaded_df = warehouse.read(ORDER_LINES.name).select("file_name")
    return (
        union_by_name([loaded_df, warehouse.read(REJECTED_LINES.name)])
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
            F.count_if(F.col("reason") == WRONG_FIELD_COUNT).alias("wrong_field_count"),
            F.count_if(F.col("reason") == TOO_LONG).alias("too_long"),
        )
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and revenue per day and market, deduplicating redelivered lines."""
    warehouse = ScratchWarehouse(spark)
    feed_df = _read_extract_stream(spark, data_dir, "order_feed")
    orders.track_daily_revenue(warehouse, feed_df).awaitTermination()
    return orders.DAILY_REVENUE.read(warehouse)


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, segment and address as of their latest order."""
    warehouse = ScratchWarehouse(spark)
    feed_df = _read_extract_stream(spark, data_dir, "order_feed")
    orders.track_customers(warehouse, feed_df).awaitTermination()
    return orders.CURRENT_CUSTOMERS.read(warehouse)


def stream_views_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page-event fact table by joining the access stream to the stored products."""
    warehouse = ScratchWarehouse(spark)
    feed_df = _read_extract_stream(spark, data_dir, "access_feed")
    views.append_to_fact(
        warehouse, feed_df, Sandbox(spark, data_dir).products
    ).awaitTermination()
    return warehouse.views.select(FACT_ACCESS_LOG.attributes)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with three or more page events in a sliding one-day window."""
    warehouse = ScratchWarehouse(spark)
    feed_df = _read_extract_stream(spark, data_dir, "access_feed")
    views.track_trends(warehouse, feed_df).awaitTermination()
    return views.get_trending_products(warehouse)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw access log by visitor, including sessions that are still open."""
    warehouse = ScratchWarehouse(spark)
    feed_df = _read_extract_stream(spark, data_dir, "access_feed")
    views.track_sessions(warehouse, feed_df).awaitTermination()
    return views.SESSIONS.read(warehouse)


def stream_abandoned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored view to the next cart event within 30 minutes, or flag it as abandoned."""
    warehouse = ScratchWarehouse(spark)
    events_df = _read_extract_stream(spark, data_dir, "stored_views")
    views.track_looks(warehouse, events_df).awaitTermination()
    return views.get_view_outcomes(warehouse)
