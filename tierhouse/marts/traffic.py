"""Marts that combine sales with page traffic.

Each fact table is aggregated to a common grain first. A row-level join would fan out, pairing
every sale of a product with every view of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_key, explode_date_range
from tierhouse.functions.measures import (
    distinct,
    sum_money_measures,
    safe_divide,
    row_count,
    total_or_zero,
)
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup


def by_product(sales: DataFrame, views: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and traffic for every product key in any input; null keys share one row."""
    sales_agg = sales.groupBy("product_key").agg(
        row_count("sales_lines"),
        F.sum("quantity").alias("units"),
        *sum_money_measures("revenue", "profit"),
    )
    views_agg = views.groupBy("product_key").agg(
        row_count("events"), *distinct("visitors")
    )
    measures = [*sales_agg.columns[1:], *views_agg.columns[1:]]
    return (
        union_by_name([sales_agg, views_agg, products.select("product_key")])
        .groupBy("product_key")
        .agg(*(F.max(name).alias(name) for name in measures))
        .fillna(0, ["sales_lines", "events", "visitors"])
        .join(products, "product_key", "left")
        .select("product_key", "product_name", "is_in_catalog", *measures)
        .withColumn(
            "lines_per_event", safe_divide(F.col("sales_lines"), F.col("events"))
        )
    )


def by_department_and_day(
    sales: DataFrame, views: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Aggregate sales and traffic by department and calendar day, zero-filling inactive days."""
    grain = ["department_id", "date_key"]
    dept_lookup = products.select("product_key", "department_id").filter(
        "department_id IS NOT NULL"
    )
    sales_agg = (
        lookup(sales, dept_lookup, ["product_key"], "inner")
        .withColumnRenamed("order_date_key", "date_key")
        .groupBy(grain)
        .agg(*distinct("orders"), *sum_money_measures("revenue"))
    )
    views_agg = (
        lookup(views, dept_lookup, ["product_key"], "inner")
        .groupBy(grain)
        .agg(row_count("events"), *distinct("visitors"))
    )
    return (
        departments.select("department_id", explode_date_range().alias("full_date"))
        .withColumn("date_key", date_key(F.col("full_date")))
        .join(sales_agg, grain, "left")
        .join(views_agg, grain, "left")
        .fillna(0, ["orders", "events", "visitors"])
        .withColumn("revenue", total_or_zero("revenue"))
        .drop("date_key")
    )
