"""Reconciliation of the source feeds against the fact tables.

Feeds join to products by name, so every discrepancy traces back to a product name that either
matches multiple products or matches no sold product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import count_or_zero, row_count
from tierhouse.functions.parsing import as_decimal, as_time
from tierhouse.functions.text import folded
from tierhouse.functions.web import is_cart_event
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.fuzzy import find_fuzzy_matches
from tierhouse.operators.joins import lookup, unknown_members
from tierhouse.plans.dimensions import sold_product_names
from tierhouse.schemas import AMOUNT, TOTAL
from tierhouse.sources.scratch import materialize


def compare_counts(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's row count, using the keywords as column names."""
    (first_name, first_df), *other_tables = tables.items()
    counts = (df.agg(row_count()).scalar().alias(name) for name, df in other_tables)
    return first_df.agg(row_count(first_name)).select(first_name, *counts)


def _aggregate_by_name(feed: DataFrame, name_column: str, amount: Column) -> DataFrame:
    return feed.groupBy(folded(name_column).alias("name_key")).agg(
        row_count("rows"), F.sum(amount).alias("revenue")
    )


def _count_products_per_name(products: DataFrame) -> DataFrame:
    names = products.select(folded("product_name").alias("name_key")).dropna()
    return names.groupBy("name_key").agg(row_count("product_rows"))


def _null_amount() -> Column:
    return F.lit(None).cast(AMOUNT)


def reconcile(
    orders: DataFrame,
    access: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    views: DataFrame,
) -> DataFrame:
    """Compare feed and fact row counts and revenue, counting unmatched and fanned-out feed rows."""
    products_per_name = _count_products_per_name(products)

    def union_layer_metrics(
        label: str, feed: DataFrame, fact: DataFrame, amount: Column
    ) -> DataFrame:
        bronze = feed.join(products_per_name, "name_key", "left")
        silver = fact.agg(row_count("fact_rows"), F.sum(amount).alias("fact_revenue"))
        return union_by_name([bronze, silver]).withColumn("fact", F.lit(label))

    orders_by_name = _aggregate_by_name(
        orders, "product_name", as_decimal("sales_amount")
    )
    layer_metrics = [
        union_layer_metrics("sales", orders_by_name, sales, F.col("sales_amount")),
        union_layer_metrics(
            "access",
            _aggregate_by_name(access, "product", _null_amount()),
            views,
            _null_amount(),
        ),
    ]
    return (
        union_by_name(layer_metrics)
        .groupBy("fact")
        .agg(
            F.expr("coalesce(sum(rows), 0) AS bronze_rows"),
            F.expr("sum(fact_rows) AS silver_rows"),
            F.expr(
                "coalesce(sum(rows) FILTER (WHERE product_rows IS NULL), 0) AS unmatched_rows"
            ),
            F.expr(
                "coalesce(sum(rows) FILTER (WHERE product_rows > 1), 0) AS multiplied_rows"
            ),
            F.expr("coalesce(sum(rows), 0) = sum(fact_rows) AS rows_equal"),
            F.sum("revenue").cast(TOTAL).alias("bronze_revenue"),
            F.sum("fact_revenue").cast(TOTAL).alias("silver_revenue"),
        )
    )


def compute_name_fanout(
    orders: DataFrame, access: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the extra fact rows and revenue from join fan-out on each duplicate product name."""
    orders_by_name = _aggregate_by_name(
        orders, "product_name", as_decimal("sales_amount")
    )
    views_by_name = access.groupBy(folded("product").alias("name_key")).agg(
        row_count("view_events")
    )
    return (
        _count_products_per_name(products)
        .filter("product_rows > 1")
        .join(
            orders_by_name.withColumnRenamed("rows", "order_lines"), "name_key", "left"
        )
        .join(views_by_name, "name_key", "left")
        .fillna(0, ["order_lines", "view_events"])
        .selectExpr(
            "name_key",
            "product_rows",
            "order_lines",
            "view_events",
            "order_lines * (product_rows - 1) AS extra_sales_rows",
            "view_events * (product_rows - 1) AS extra_view_rows",
            "CAST(coalesce(revenue, 0) * (product_rows - 1) AS DECIMAL(38,2)) AS extra_revenue",
        )
    )


def find_unsold_names(orders: DataFrame, access: DataFrame) -> DataFrame:
    """Return the distinct ``name_key`` values in the access log that match no order line."""
    viewed_names = access.select(folded("product").alias("name_key")).distinct()
    return unknown_members(
        viewed_names, sold_product_names(orders), "name_key", ignore_nulls=True
    )


def summarize_unsold_traffic(orders: DataFrame, access: DataFrame) -> DataFrame:
    """Aggregate events, cart events, visitors and first and last event times per unsold name."""
    events = access.withColumn("name_key", folded("product"))
    return (
        lookup(
            events,
            materialize(find_unsold_names(orders, access)),
            ["name_key"],
            "left_semi",
        )
        .withColumn("seen_at", as_time("event_date"))
        .groupBy("name_key")
        .agg(
            row_count("events"),
            F.count_if(is_cart_event()).alias("cart_events"),
            F.count_distinct(F.trim("ip")).alias("visitors"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def suggest_names(orders: DataFrame, access: DataFrame) -> DataFrame:
    """Return the closest sold name (edit distance <= 2) and candidate count per unsold name."""
    unsold_names = materialize(find_unsold_names(orders, access))
    best_matches = (
        find_fuzzy_matches(unsold_names, sold_product_names(orders).dropna().distinct())
        .groupBy(F.col("probe").alias("name_key"))
        .agg(
            F.min(F.struct("distance", "known")).alias("best"), row_count("candidates")
        )
    )
    return unsold_names.join(best_matches, "name_key", "left").select(
        "name_key",
        F.col("best.known").alias("suggested_name"),
        "best.distance",
        count_or_zero("candidates").alias("candidates"),
    )
