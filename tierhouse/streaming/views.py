"""Streaming jobs for page events: fact loading, trends, sessions and abandoned views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.analytics.visitors import SESSION_GAP_MINUTES
from tierhouse.functions.dates import minutes_interval
from tierhouse.functions.measures import row_count
from tierhouse.functions.parsing import as_time
from tierhouse.functions.text import folded
from tierhouse.functions.web import is_cart_event
from tierhouse.operators.conform import conform, drop_unreadable
from tierhouse.operators.keys import get_max_key
from tierhouse.operators.sessions import merge_spans, period_spans
from tierhouse.operators.windows import LastNonNull, ordered_scan
from tierhouse.plans import facts
from tierhouse.schemas import FACT_ACCESS_LOG
from tierhouse.sources.warehouse import DEFAULT_PARTITION, Warehouse
from tierhouse.streaming.sinks import Batch, LiveTable, create_if_missing, start

TREND_WINDOW, TREND_SLIDE = "24 hours", "6 hours"
CART_WAIT_MINUTES = 30

_COUNTS = ("events", "cart_events")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _COUNTS)
    return counts.groupBy("window_start", "name_key").agg(*totals)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, "ip", SESSION_GAP_MINUTES, _COUNTS)


def _match_views_to_carts(events: DataFrame) -> DataFrame:
    # In reverse chronological order, the last cart event seen is the first one after the view.
    event_time = F.col("event_timestamp")
    sort_keyed_df = events.withColumns(
        {
            "time_left": F.expr("TIMESTAMP_NTZ'9999-12-31'") - event_time,
            "is_look": ~F.col("is_cart"),
        }
    )
    matched_df = ordered_scan(
        sort_keyed_df,
        ["ip", "product_key"],
        ["time_left", "is_look", "log_id"],
        next_cart=LastNonNull(F.when(F.col("is_cart"), event_time)),
    )
    carted_at = F.when(
        F.col("next_cart") - event_time <= minutes_interval(CART_WAIT_MINUTES),
        F.col("next_cart"),
    )
    return matched_df.withColumn("carted_at", carted_at).select(events.columns)


PRODUCT_WINDOWS = LiveTable(
    "etl.live_product_windows", _sum_window_counts, "window_start"
)
SESSIONS = LiveTable("etl.live_sessions", _merge_sessions, "started_at")
VIEWS_AND_CARTS = LiveTable(
    "etl.live_looks_and_carts", _match_views_to_carts, "event_timestamp"
)


def _build_event_count_columns() -> list[Column]:
    return [row_count("events"), F.count_if("is_cart").alias("cart_events")]


def _parse_events(access: DataFrame, key_column: Column) -> DataFrame:
    event_time = as_time("event_date").alias("moment")
    events_df = access.select(key_column, event_time, is_cart_event().alias("is_cart"))
    return drop_unreadable(events_df, *events_df.columns)


def append_to_fact(
    warehouse: Warehouse,
    access: DataFrame,
    products_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Parse each incoming event, look up its product key and append it to the page-event fact."""
    table = FACT_ACCESS_LOG.name

    def write_batch(batch: Batch) -> None:
        if not batch.is_new_to(table):
            return
        # The last ID is stored in the commit metadata to avoid scanning the fact table per batch.
        snapshot = warehouse.snapshot(table)
        recorded_version, last_id = snapshot.notes.get("last_log_id", (None, 0))
        if snapshot.parts and recorded_version != snapshot.version:
            last_id = get_max_key(warehouse.views, "log_id")

        events_df = facts.fact_access_log(
            batch.rows, products_df, "smallest", start=last_id + 1
        )
        staged = warehouse.stage(table, conform(events_df, FACT_ACCESS_LOG))
        last_id += staged.read(warehouse.spark).count()
        metadata = {**batch.note, "last_log_id": (snapshot.version + 1, last_id)}
        warehouse.publish(
            table,
            staged.part(DEFAULT_PARTITION, f"{batch.stream}@{batch.number}"),
            (),
            metadata,
        )

    create_if_missing(warehouse, table, FACT_ACCESS_LOG.schema)
    return start(warehouse, "page_events", access, write_batch, every)


def track_trends(
    warehouse: Warehouse, access: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per product in 24-hour windows that slide every six hours."""
    events_df = _parse_events(access, folded("product").alias("name_key"))

    def count_by_window(df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval, so only counts are replicated into the four windows.
        counts_df = df.groupBy(F.window("moment", TREND_SLIDE), "name_key").agg(
            *_build_event_count_columns()
        )
        counts_df = counts_df.select(
            F.col("window.start").alias("moment"), "name_key", *_COUNTS
        )
        window = F.window("moment", TREND_WINDOW, TREND_SLIDE)
        return counts_df.select(
            window["start"].alias("window_start"), "name_key", *_COUNTS
        )

    def write_batch(batch: Batch) -> None:
        PRODUCT_WINDOWS.add(batch, count_by_window(batch.rows))

    create_if_missing(
        warehouse, PRODUCT_WINDOWS.name, count_by_window(events_df).schema
    )
    return start(warehouse, "product_windows", events_df, write_batch, every)


def get_trending_products(warehouse: Warehouse, min_events: int = 3) -> DataFrame:
    """Return the product windows from :func:`track_trends` with at least ``min_events`` events."""
    return PRODUCT_WINDOWS.read(warehouse).filter(F.col("events") >= min_events)


def track_sessions(
    warehouse: Warehouse, access: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain visitor ``SESSIONS``, merging sessions when a late event closes their gap."""
    events_df = _parse_events(access, F.trim("ip").alias("ip"))

    def build_session_spans(df: DataFrame) -> DataFrame:
        spans_df = period_spans(
            df, "ip", "moment", SESSION_GAP_MINUTES, _build_event_count_columns()
        )
        return spans_df.select("ip", "started_at", "ended_at", *_COUNTS)

    def write_batch(batch: Batch) -> None:
        SESSIONS.add(batch, build_session_spans(batch.rows))

    create_if_missing(warehouse, SESSIONS.name, build_session_spans(events_df).schema)
    return start(warehouse, "sessions", events_df, write_batch, every)


def track_looks(
    warehouse: Warehouse, views: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match each product view in a stream of typed page events to the next cart event."""
    events_df = (
        views.dropna(subset=["ip", "product_key", "event_timestamp"])
        .select(
            "log_id",
            "ip",
            "product_key",
            "event_timestamp",
            is_cart_event().alias("is_cart"),
        )
        .withColumn("carted_at", F.lit(None).cast("timestamp_ntz"))
    )

    def write_batch(batch: Batch) -> None:
        VIEWS_AND_CARTS.add(batch, batch.rows)

    create_if_missing(warehouse, VIEWS_AND_CARTS.name, events_df.schema)
    return start(warehouse, "looks", events_df, write_batch, every)


def get_view_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each view from :func:`track_looks` with its cart time and current abandoned flag."""
    views_df = VIEWS_AND_CARTS.read(warehouse).filter("NOT is_cart")
    return views_df.selectExpr(
        "log_id",
        "ip",
        "product_key",
        "event_timestamp AS looked_at",
        "carted_at",
        "carted_at IS NULL AS abandoned",
    )
