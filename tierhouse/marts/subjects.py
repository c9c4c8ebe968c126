"""One mart per dashboard module. Pass ``Filters.sales(...)`` as ``sales`` for a filtered mart.

Window functions here run over small aggregates, bounded by the calendar or the category list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import CALENDAR_YEARS, month_from_key, year_from_key
from tierhouse.functions.measures import (
    distinct,
    sum_money_measures,
    safe_divide,
    row_count,
    sales_measures,
    total_or_zero,
)
from tierhouse.functions.web import is_cart_event
from tierhouse.marts.dashboard import filter_dated_sales, sales_subtotals
from tierhouse.operators.joins import join_null_safe, lookup
from tierhouse.operators.rollups import rollup_levels
from tierhouse.operators.windows import order_statistics
from tierhouse.schemas import TOTAL
from tierhouse.sources.scratch import materialize

DESTINATION_HIERARCHY = (
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
)


def executive_yearly(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, orders, customers, new customers, margin and growth by year."""
    lines = filter_dated_sales(sales).withColumn(
        "order_year", year_from_key("order_date_key")
    )
    totals = lines.groupBy("order_year").agg(
        *sum_money_measures("revenue", "profit"), *distinct("orders")
    )
    # Encode active years as a bitmask so each customer is shuffled as one narrow row.
    year_bit = f"shiftleft(1L, order_year - {CALENDAR_YEARS[0]})"
    customer_counts = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr(f"bit_or({year_bit}) AS years"),
            F.min("order_year").alias("first_year"),
        )
        .withColumn("order_year", F.explode(F.lit(list(CALENDAR_YEARS))))
        .groupBy("order_year")
        .agg(
            F.expr(f"count_if((years & {year_bit}) != 0) AS customers"),
            F.expr("count_if(first_year = order_year) AS new_customers"),
        )
    )
    prior_year_revenue = F.max("revenue").over(
        Window.orderBy("order_year").rangeBetween(-1, -1)
    )
    return (
        totals.join(customer_counts, "order_year", "left")
        .fillna(0, ["customers", "new_customers"])
        .withColumn("margin", safe_divide(F.col("profit"), F.col("revenue")))
        .withColumn(
            "revenue_growth", safe_divide(F.col("revenue"), prior_year_revenue) - 1
        )
    )


def financial_monthly(sales: DataFrame) -> DataFrame:
    """Aggregate financials by market and month, with year-to-date and prior-year revenue."""
    monthly = (
        filter_dated_sales(sales)
        .groupBy("market", month_from_key("order_date_key").alias("month_key"))
        .agg(*sum_money_measures("revenue", "discounts", "net_revenue", "profit"))
    )
    prior_year_window = (
        Window.partitionBy("market").orderBy("month_key").rangeBetween(-100, -100)
    )
    ytd_window = Window.partitionBy("market", F.expr("month_key DIV 100")).orderBy(
        "month_key"
    )
    comparison = monthly.withColumn(
        "revenue_prior_year", F.max("revenue").over(prior_year_window)
    )
    revenue_ytd = F.sum("revenue").over(ytd_window).cast(TOTAL).alias("revenue_ytd")
    return comparison.select(*monthly.columns, revenue_ytd, "revenue_prior_year")


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product category, with revenue share and rank within the department."""
    product_categories = products.select(
        "product_key", "department_name", "category_name"
    )
    category_sales = (
        lookup(sales, product_categories, ["product_key"])
        .groupBy("department_name", "category_name")
        .agg(
            F.sum("quantity").alias("units"),
            *sum_money_measures("revenue", "profit"),
            *distinct("orders", "products"),
        )
    )
    dept_window = Window.partitionBy("department_name")
    return category_sales.withColumns(
        {
            "department_share": safe_divide(
                F.col("revenue"), F.sum("revenue").over(dept_window)
            ),
            "department_rank": F.rank().over(
                dept_window.orderBy(F.desc_nulls_last("revenue"))
            ),
        }
    )


def customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer and buyer metrics, including median revenue, by segment and country."""
    group_cols = ["customer_segment", "customer_country"]
    buyers = sales.groupBy("customer_id").agg(
        total_or_zero(F.sum("sales_amount")).alias("revenue"),
        *sum_money_measures("profit"),
        F.expr("min(order_id) < max(order_id) AS came_back"),
    )
    profiles = customers.select("customer_id", *group_cols).join(
        buyers, "customer_id", "left"
    )
    profiles = materialize(profiles.drop("customer_id"))

    totals = profiles.groupBy(group_cols).agg(
        row_count("customers"),
        F.count("revenue").alias("buyers"),
        F.count_if("came_back").alias("repeat_buyers"),
        total_or_zero(F.sum("revenue")).alias("revenue"),
        total_or_zero(F.sum("profit")).alias("profit"),
    )
    bounds = order_statistics(
        profiles,
        group_cols,
        "revenue",
        lower=lambda count: F.shiftright(count + 1, 1),
        upper=lambda count: F.shiftright(count, 1) + 1,
    )
    medians = bounds.selectExpr(
        *group_cols, "double((lower + upper) / 2) AS median_buyer_revenue"
    )
    return join_null_safe(totals, medians, group_cols, "left")


def digital_hourly(views: DataFrame) -> DataFrame:
    """Return hourly event, cart event, visitor and product counts, and the most viewed product."""
    grain = ["date_key", "event_hour"]
    traffic = views.groupBy(grain).agg(
        row_count("events"),
        F.count_if(is_cart_event()).alias("cart_events"),
        *distinct("visitors"),
    )
    product_stats = (
        views.filter("product_key IS NOT NULL")
        .groupBy(*grain, "product_key")
        .count()
        .groupBy(grain)
        .agg(
            row_count("products"),
            F.expr(
                "min_by(product_key, struct(-count, product_key)) AS top_product_key"
            ),
        )
    )
    return join_null_safe(traffic, product_stats, grain, "left").fillna(0, ["products"])


def shipping_operations(sales: DataFrame) -> DataFrame:
    """Aggregate volume, late delivery rate and delay by shipping mode and delivery status."""
    delay = F.expr("bigint(days_for_shipping_real) - days_for_shipping_scheduled")
    return sales.groupBy("shipping_mode", "delivery_status").agg(
        *sales_measures(),
        F.expr("avg(int(late_delivery_risk)) AS late_share"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by destination, with ``depth`` from the grand total (0) to the city (5)."""
    subtotals = sales_subtotals(
        sales, DESTINATION_HIERARCHY, rollup_levels(DESTINATION_HIERARCHY)
    )
    depth = len(DESTINATION_HIERARCHY) - F.bit_count("grouping_id")
    return subtotals.select(depth.alias("depth"), "*").drop("grouping_id")
