"""Business measure definitions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.schemas import TOTAL

# Measure name -> sales fact column to sum. Revenue is before discounts.
MONEY_MEASURES = {
    "revenue": "sales_amount",
    "discounts": "discount_amount",
    "net_revenue": "item_total",
    "profit": "profit_per_order",
}

# Measure name -> fact column whose distinct non-null values are counted.
DISTINCT_MEASURES = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_key",
    "visitors": "ip",
}


def row_count(name: str = "row_count") -> Column:
    """Return the group's row count, aliased as ``name``."""
    return F.count(F.lit(1)).alias(name)


def sum_money_measures(*names: str) -> list[Column]:
    """Return exact sums of the named monetary measures, or null for groups with no values."""
    return [F.sum(MONEY_MEASURES[name]).alias(name) for name in names]


def distinct(*names: str) -> list[Column]:
    """Return exact distinct counts for the named measures."""
    return [F.count_distinct(DISTINCT_MEASURES[name]).alias(name) for name in names]


def sales_measures() -> list[Column]:
    """Return the standard dashboard aggregates: lines, revenue, profit, orders and customers."""
    return [
        row_count("sales_lines"),
        *sum_money_measures("revenue", "profit"),
        *distinct("orders", "customers"),
    ]


def count_or_zero(count: Column | str) -> Column:
    """Coalesce a null count to 0."""
    return F.coalesce(count, F.lit(0))


def total_or_zero(total: Column | str) -> Column:
    """Coalesce a null monetary total to 0 and cast the result to ``TOTAL``."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
