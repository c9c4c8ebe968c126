"""Build the sales and page-event fact tables from the raw feeds.

Nothing is filtered, merged or recomputed: every feed row becomes a fact row, and unparseable values
become null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_key
from tierhouse.functions.parsing import as_time
from tierhouse.functions.text import folded
from tierhouse.operators.conform import typed_columns
from tierhouse.operators.constraints import key_violations
from tierhouse.operators.joins import fits_broadcast, lookup
from tierhouse.operators.keys import surrogate_keys
from tierhouse.schemas import FACT_ACCESS_LOG, FACT_SALES, STORAGE_MONTH, Table
from tierhouse.sources.scratch import materialize

DuplicateNamePolicy = Literal["all", "smallest", "error"]

# Natural keys: expected to be unique for order lines, and usually unique for page events.
ORDER_LINE_KEY = ["order_id", "order_item_id"]
VISIT_KEY = ["event_timestamp", "ip"]

# The date key that determines each fact table's storage month.
DAY_KEYS = {FACT_SALES: "order_date_key", FACT_ACCESS_LOG: "date_key"}

_DERIVED_SALES_COLUMNS = ("product_key", "order_date_key", "shipping_date_key")

# Fact column -> source column in the feed.
SALES_SOURCES = {
    name: "item_price" if name == "product_price" else name
    for name in FACT_SALES.attributes
    if name not in _DERIVED_SALES_COLUMNS
}
VIEW_SOURCES = {
    "event_timestamp": "event_date",
    "event_hour": "event_hour",
    "ip": "ip",
    "url": "url",
}


def order_block() -> Column:
    """Bucket consecutive order ids. Ids increase over time, so a delivery spans few buckets."""
    return F.shiftright("order_id", 10)


def product_keys(
    products: DataFrame, shared_names: DuplicateNamePolicy = "all"
) -> DataFrame:
    """Build the (name_key, product_key) lookup table used to join feed rows to products.

    Feeds identify products by name only. For duplicate names, ``"all"`` keeps every match, which
    fans out the join; ``"smallest"`` keeps the lowest key; ``"error"`` raises ``ValueError``.
    """
    lookup_df = products.select(folded("product_name").alias("name_key"), "product_key")
    lookup_df = lookup_df.filter("name_key IS NOT NULL")
    if shared_names == "smallest":
        return lookup_df.groupBy("name_key").agg(
            F.min("product_key").alias("product_key")
        )
    if shared_names == "error" and (
        duplicate := key_violations(lookup_df, ["name_key"]).first()
    ):
        raise ValueError(
            f"{duplicate.row_count} products are named {duplicate.name_key!r}"
        )
    return lookup_df


def with_product_key(
    feed_df: DataFrame, name_col: str, lookup_df: DataFrame
) -> DataFrame:
    """Replace the product name with its key from :func:`product_keys`, or null if unmatched."""
    normalized_df = feed_df.withColumn("name_key", folded(name_col)).drop(name_col)
    return lookup(normalized_df, lookup_df, ["name_key"]).drop("name_key")


def typed_order_lines(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast order lines to the sales fact's types; add ``ordered_at``, ``shipped_at`` and date keys.

    Columns in ``keep`` are passed through unchanged.
    """
    typed_df = orders.select(
        *keep,
        *typed_columns(FACT_SALES, SALES_SOURCES),
        as_time("order_date").alias("ordered_at"),
        as_time("shipping_date").alias("shipped_at"),
    )
    return typed_df.withColumns(
        {
            "order_date_key": _to_date_key("ordered_at"),
            "shipping_date_key": _to_date_key("shipped_at"),
        }
    )


def typed_page_events(access: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast page events to the access fact's types and add ``date_key``.

    The hour is read from the feed, not derived from the timestamp.
    """
    typed_df = access.select(*keep, *typed_columns(FACT_ACCESS_LOG, VIEW_SOURCES))
    return typed_df.withColumn("date_key", _to_date_key("event_timestamp"))


def linked_order_lines(
    orders: DataFrame, products: DataFrame, shared_names: DuplicateNamePolicy = "all"
) -> DataFrame:
    """Look up the ``product_key`` for each row of :func:`typed_order_lines`."""
    typed_df = typed_order_lines(orders, keep=["product_name"])
    return with_product_key(
        typed_df, "product_name", product_keys(products, shared_names)
    )


def linked_page_events(
    access: DataFrame, products: DataFrame, shared_names: DuplicateNamePolicy = "all"
) -> DataFrame:
    """Look up the ``product_key`` for each row of :func:`typed_page_events`."""
    typed_df = typed_page_events(access, keep=["product"])
    return with_product_key(typed_df, "product", product_keys(products, shared_names))


def fact_sales(
    orders: DataFrame,
    products: DataFrame,
    shared_names: DuplicateNamePolicy = "all",
    start: int = 1,
) -> DataFrame:
    """Build the sales fact, keyed from ``start`` and clustered by the order's ``storage_month``."""
    order_lines_df = linked_order_lines(orders, products, shared_names)
    return _assign_surrogate_keys(
        _materialize_if_shuffled(order_lines_df, products),
        FACT_SALES,
        ORDER_LINE_KEY,
        start,
    )


def fact_access_log(
    access: DataFrame,
    products: DataFrame,
    shared_names: DuplicateNamePolicy = "all",
    start: int = 1,
) -> DataFrame:
    """Build the page-event fact, keyed from ``start`` and clustered by ``storage_month``."""
    events_df = linked_page_events(access, products, shared_names)
    return _assign_surrogate_keys(
        _materialize_if_shuffled(events_df, products), FACT_ACCESS_LOG, VISIT_KEY, start
    )


def _materialize_if_shuffled(joined_df: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize the product join if it needs a shuffle, since key assignment takes two passes."""
    lookup_df = products.selectExpr("product_name", "product_key")
    return joined_df if fits_broadcast(lookup_df) else materialize(joined_df)


def _assign_surrogate_keys(
    typed_df: DataFrame, fact: Table, hash_cols: list[str], start: int
) -> DataFrame:
    # The date key was just derived from a timestamp, so it is either a valid date or null.
    month_expr = f"coalesce(int({DAY_KEYS[fact]} DIV 100), 0) AS {STORAGE_MONTH}"
    fact_df = typed_df.selectExpr(*fact.attributes, month_expr)
    return surrogate_keys(
        fact_df, fact.key, start, hash_of=hash_cols, cluster_by=STORAGE_MONTH
    )


def _to_date_key(timestamp_col: str) -> Column:
    return date_key(F.col(timestamp_col))
