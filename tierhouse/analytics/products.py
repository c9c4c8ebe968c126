"""Product analytics: revenue rankings, discount margins, demand and market basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_key, year_from_key
from tierhouse.functions.measures import (
    count_or_zero,
    sum_money_measures,
    safe_divide,
    row_count,
)
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tierhouse.operators.survivorship import top_per_key
from tierhouse.operators.windows import RunningSum, GroupTotal, ordered_scan
from tierhouse.schemas import TOTAL

SPIKE_MIN_UNITS = 10
SPIKE_FACTOR = 3


def get_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per market and year, breaking ties by smallest key."""
    totals = (
        filter_dated_sales(sales)
        .filter("product_key IS NOT NULL AND sales_amount IS NOT NULL")
        .groupBy(
            "market", year_from_key("order_date_key").alias("order_year"), "product_key"
        )
        .agg(*sum_money_measures("revenue"), row_count("sales_lines"))
    )
    ranked = top_per_key(
        totals, ["market", "order_year"], [F.desc("revenue"), "product_key"], top_n
    )
    return ranked.join(products, "product_key", "left").select(
        "market",
        "order_year",
        "place",
        "product_key",
        "product_name",
        "revenue",
        "sales_lines",
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        sales.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(*sum_money_measures("revenue"))
        .filter("revenue > 0")
        .withColumn("descending", -F.col("revenue"))
    )
    ranked = ordered_scan(
        product_revenue,
        [],
        ["descending", "product_key"],
        place=RunningSum(F.lit(1)),
        upto=RunningSum("revenue"),
        total=GroupTotal("revenue"),
    )
    preceding_revenue_x100 = (F.col("upto") - F.col("revenue")) * 100
    total_revenue = F.col("total")
    return ranked.select(
        "product_key",
        "place",
        "revenue",
        F.col("upto").cast(TOTAL).alias("cumulative_revenue"),
        safe_divide(F.col("upto"), total_revenue).alias("cumulative_share"),
        F.when(preceding_revenue_x100 < total_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def summarize_discount_bands(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the margin and count of loss-making lines per department and discount band.

    Sales are pre-aggregated to at most five rows per product before the product join.
    """
    band = F.expr("""CASE WHEN discount_rate = 0 THEN 'none'
                WHEN discount_rate BETWEEN 0 AND 0.05 THEN 'low'
                WHEN discount_rate BETWEEN 0.05 AND 0.15 THEN 'medium'
                WHEN discount_rate BETWEEN 0.15 AND 1 THEN 'high'
                ELSE 'invalid' END AS band""")
    amount_cols = ("discounts", "net_revenue", "profit")
    product_totals = sales.groupBy("product_key", band).agg(
        row_count("sales_lines"),
        F.expr("count_if(profit_per_order < 0) AS loss_lines"),
        *sum_money_measures(*amount_cols),
    )
    return (
        product_totals.join(products, "product_key", "left")
        .groupBy("department_name", "band")
        .agg(
            *(F.sum(name).alias(name) for name in ("sales_lines", "loss_lines")),
            *(F.sum(name).cast(TOTAL).alias(name) for name in amount_cols),
        )
        .withColumn("net_margin", safe_divide(F.col("profit"), F.col("net_revenue")))
    )


def compute_rolling_demand(sales: DataFrame) -> DataFrame:
    """Return daily units per product, with trailing 7-day and prior 28-day totals.

    A day is a spike if units are at least ten and exceed three times the prior 28-day daily mean.
    Pre-aggregating to one row per product and day prevents hot keys from skewing the window.
    """
    daily_units = (
        filter_dated_sales(sales)
        .filter("product_key IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("product_key", "order_date_key")
        .agg(F.sum("quantity").alias("units"))
        .select(
            "product_key", date_from_key("order_date_key").alias("order_date"), "units"
        )
        .withColumn("day", F.unix_date("order_date"))
    )
    window = Window.partitionBy("product_key").orderBy("day")
    rolling_sums = {
        "units_7d": F.sum("units").over(window.rangeBetween(-6, 0)),
        "units_prior_28d": count_or_zero(
            F.sum("units").over(window.rangeBetween(-28, -1))
        ),
    }
    is_spike = (
        f"units >= {SPIKE_MIN_UNITS} AND units * 28 > {SPIKE_FACTOR} * units_prior_28d"
    )
    return (
        daily_units.withColumns(rolling_sums)
        .withColumn("is_spike", F.expr(is_spike))
        .drop("day")
    )


def find_product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in ``min_orders`` or more orders, with confidence and lift."""
    baskets = Baskets.of(sales, "order_id", "product_key")
    return frequent_pairs(baskets, min_orders).selectExpr(
        "item AS product_a",
        "partner AS product_b",
        "baskets AS pair_orders",
        "item_baskets AS orders_a",
        "partner_baskets AS orders_b",
        "baskets / item_baskets AS confidence_ab",
        "baskets / partner_baskets AS confidence_ba",
        f"double(baskets) * {baskets.count} / (double(item_baskets) * partner_baskets) AS lift",
    )


def find_frequent_itemsets(
    sales: DataFrame, min_orders: int = 5, support_divisor: int = 100_000
) -> DataFrame:
    """Return all frequent product itemsets.

    Each must appear in at least ``min_orders`` orders and have support >= ``1 / support_divisor``.
    """
    baskets = Baskets.of(sales, "order_id", "product_key")
    min_support_count = max(min_orders, math.ceil(baskets.count / support_divisor))
    return frequent_sets(baskets, min_support_count).selectExpr(
        "items AS product_keys",
        "size(items) AS set_size",
        "baskets AS orders",
        f"try_divide(baskets, {baskets.count}) AS support",
    )
