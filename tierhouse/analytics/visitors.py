"""Clickstream analytics: sessions, the view-to-cart funnel, navigation and traffic by price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import minutes_interval, seconds_between
from tierhouse.functions.measures import distinct, safe_divide, row_count
from tierhouse.functions.parsing import as_decimal, as_time
from tierhouse.functions.text import folded
from tierhouse.functions.web import is_cart_event
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.graph import pagerank
from tierhouse.operators.joins import lookup
from tierhouse.operators.sessions import with_sessions
from tierhouse.operators.windows import LastNonNull, Lag, ordered_scan
from tierhouse.sources.scratch import materialize

# Inactivity timeout: a longer gap between a visitor's consecutive events ends the session.
SESSION_GAP_MINUTES = 30


def _event_sort_key() -> Column:
    """Return a key that sorts events by timestamp, breaking ties by arrival order."""
    return F.struct("event_timestamp", "log_id")


def sessionize_events(
    views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add ``is_cart`` and ``session_no`` to page events, dropping null IPs and timestamps."""
    events = views.filter("ip IS NOT NULL AND event_timestamp IS NOT NULL").select(
        "ip",
        "event_timestamp",
        "log_id",
        "product_key",
        is_cart_event().alias("is_cart"),
    )
    return with_sessions(events, "ip", "event_timestamp", gap_minutes)


def sessions(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Summarize each visitor session: time range, activity counts, and entry and exit products."""
    return (
        sessionize_events(views, gap_minutes)
        .groupBy("ip", "session_no")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            row_count("events"),
            F.count_if("is_cart").alias("cart_events"),
            *distinct("products"),
            F.min_by("product_key", _event_sort_key()).alias("entry_product"),
            F.max_by("product_key", _event_sort_key()).alias("exit_product"),
        )
    )


def compute_cart_funnel(views: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the in-session view-to-cart conversion rate and mean time to cart per category."""
    funnel_keys = ["ip", "session_no", "product_key"]
    events = materialize(sessionize_events(views).filter("product_key IS NOT NULL"))
    first_views = (
        events.filter("NOT is_cart")
        .groupBy(funnel_keys)
        .agg(F.min(_event_sort_key()).alias("look"))
    )
    seconds_to_cart = seconds_between(
        F.col("look.event_timestamp"), F.col("event_timestamp")
    )
    conversions = (
        lookup(events.filter("is_cart"), first_views, funnel_keys, "inner")
        .filter(_event_sort_key() > F.col("look"))
        .groupBy(funnel_keys)
        .agg(F.min(seconds_to_cart).alias("wait"))
    )
    product_totals = (
        union_by_name([first_views, conversions])
        .groupBy("product_key")
        .agg(
            F.count("look").alias("interests"),
            F.count("wait").alias("conversions"),
            F.sum("wait").alias("waited"),
        )
    )
    return (
        product_totals.join(products, "product_key", "left")
        .groupBy(folded("category_name").alias("category"))
        .agg(
            F.sum("interests").alias("interests"),
            F.sum("conversions").alias("conversions"),
            safe_divide(F.sum("conversions"), F.sum("interests")).alias(
                "conversion_rate"
            ),
            safe_divide(F.sum("waited"), F.sum("conversions")).alias(
                "mean_wait_seconds"
            ),
        )
    )


def compute_navigation_pagerank(
    views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute product PageRank over the graph of visitors' product-to-product transitions."""
    events = views.select("ip", "event_timestamp", "log_id", "product_key").filter(
        "ip IS NOT NULL AND event_timestamp IS NOT NULL AND product_key IS NOT NULL"
    )
    previous_event = Lag(F.struct("event_timestamp", "product_key"))
    edges = (
        ordered_scan(
            events, ["ip"], ["event_timestamp", "log_id"], before=previous_event
        )
        .filter("before.product_key != product_key")
        .filter(
            F.expr("event_timestamp - before.event_timestamp")
            <= minutes_interval(gap_minutes)
        )
        .selectExpr("before.product_key AS source", "product_key AS target")
        .groupBy("source", "target")
        .agg(row_count("weight"))
    )
    scores = pagerank(events.selectExpr("product_key AS node"), materialize(edges))
    return scores.toDF("product_key", "moves_in", "moves_out", "score")


def aggregate_traffic_by_price(orders: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Aggregate page events by product name and the latest selling price as of each event.

    The as-of join unions sales and events into one timeline per product and forward-fills the
    price. If several sales share a timestamp, the lowest price is used.
    """
    sales = orders.select(
        folded("product_name").alias("name_key"),
        as_time("order_date").alias("moment"),
        as_decimal("item_price").alias("sold_for"),
    )
    events = access_logs.select(
        folded("product").alias("name_key"),
        as_time("event_date").alias("moment"),
        is_cart_event().alias("is_cart"),
    )
    timeline = materialize(
        union_by_name([sales, events])
        .groupBy("name_key", "moment")
        .agg(
            F.min("sold_for").alias("sold_for"),
            F.count("is_cart").alias("events"),
            F.count_if("is_cart").alias("cart_events"),
        )
    ).filter("name_key IS NOT NULL AND moment IS NOT NULL")
    return (
        ordered_scan(timeline, ["name_key"], ["moment"], price=LastNonNull("sold_for"))
        .filter("events > 0")
        .groupBy("name_key", "price")
        .agg(
            F.sum("events").alias("events"),
            F.sum("cart_events").alias("cart_events"),
            F.min("moment").alias("first_seen"),
            F.max("moment").alias("last_seen"),
        )
    )
