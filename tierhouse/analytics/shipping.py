"""Shipping analytics: service levels and open order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import (
    CALENDAR_END,
    date_key,
    explode_date_range,
    date_to_key,
)
from tierhouse.functions.measures import count_or_zero, row_count, total_or_zero
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import join_null_safe
from tierhouse.operators.windows import histogram_statistics, percentile_rank
from tierhouse.sources.scratch import materialize

CANCELED = "Shipping canceled"
LANE_COLUMNS = ["order_region", "shipping_mode"]


def _exclude_canceled(sales: DataFrame) -> DataFrame:
    return sales.filter(~F.col("delivery_status").eqNullSafe(CANCELED))


def compute_service_levels(sales: DataFrame) -> DataFrame:
    """Return the shipment count, on-time rate and exact percentiles of shipping days per lane.

    A lane is a region and shipping mode, and a shipment is an order's lines on one lane. Its
    duration is the maximum over its lines, and it is on time only if every line is.
    """
    shipments = (
        _exclude_canceled(sales)
        .dropna(
            subset=["order_id", "days_for_shipping_real", "days_for_shipping_scheduled"]
        )
        .groupBy("order_id", *LANE_COLUMNS)
        .agg(
            F.max("days_for_shipping_real").alias("days"),
            F.expr(
                "every(days_for_shipping_real <= days_for_shipping_scheduled) AS on_time"
            ),
        )
    )
    histogram = materialize(
        shipments.groupBy(*LANE_COLUMNS, "days").agg(
            row_count(), F.count_if("on_time").alias("on_time")
        )
    )
    on_time_rates = histogram.groupBy(LANE_COLUMNS).agg(
        F.expr("sum(row_count) AS shipments"),
        F.expr("sum(on_time) / sum(row_count) AS on_time_share"),
    )
    ranks = {f"p{percent}_days": percentile_rank(percent) for percent in (50, 90, 99)}
    return join_null_safe(
        on_time_rates,
        histogram_statistics(histogram, LANE_COLUMNS, "days", **ranks),
        LANE_COLUMNS,
    )


def compute_open_backlog(sales: DataFrame) -> DataFrame:
    """Return the count and value of unshipped order lines per market and calendar day.

    Each line adds a positive delta on its order date key and a negative delta on its shipping date
    key. A running sum of the deltas avoids a range join between lines and calendar days.
    """
    deltas = (
        _exclude_canceled(filter_dated_sales(sales))
        .selectExpr(
            "market",
            "sales_amount",
            "order_date_key AS opened",
            f"""greatest(order_date_key, least(shipping_date_key, {date_to_key(CALENDAR_END) + 1}))
                AS closed""",
        )
        .selectExpr(
            "market", "sales_amount", "stack(2, opened, 1, closed, -1) AS (key, sign)"
        )
        .groupBy("market", "key", "sign")
        .agg(
            F.expr("sign * count(*) AS lines"),
            F.expr("sign * sum(sales_amount) AS value"),
        )
    )
    deltas = materialize(deltas)
    date_spine = (
        deltas.select("market").distinct().withColumn("full_date", explode_date_range())
    )
    cumulative_window = Window.partitionBy("market").orderBy("key")
    return (
        union_by_name(
            [deltas, date_spine.withColumn("key", date_key(F.col("full_date")))]
        )
        .select(
            "market",
            "full_date",
            count_or_zero(F.sum("lines").over(cumulative_window)).alias("open_lines"),
            total_or_zero(F.sum("value").over(cumulative_window)).alias("open_value"),
        )
        .filter("full_date IS NOT NULL")
    )
