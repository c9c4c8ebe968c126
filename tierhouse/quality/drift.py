"""Measure distribution drift between a new order feed and the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.text import folded
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.windows import RunningSum, GroupTotal, ordered_scan
from tierhouse.plans.facts import typed_order_lines
from tierhouse.session import create_literal_df
from tierhouse.sources.scratch import materialize, scratch_scope
from tierhouse.sources.warehouse import Warehouse

DRIFT_REPORT = "etl.feed_drift"

CATEGORICAL_COLUMNS = "market order_region order_country shipping_mode delivery_status order_status".split()
NUMERIC_COLUMNS = [
    *("quantity", "days_for_shipping_real", "product_price", "discount_rate"),
    *("sales_amount", "item_total", "profit_per_order"),
]

_SIDES = ("stored", "feed")


def compute_drift(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each side's non-null and null counts and the exact drift distance (0 to 1) per column.

    Categorical columns use total variation distance and numeric columns use Kolmogorov-Smirnov
    distance. Both come from one histogram, which is scanned in ranges to handle any cardinality.
    """
    sides = zip(_SIDES, (sales, typed_order_lines(orders)))
    value_dfs = [_values(df).withColumn(side, F.lit(True)) for side, df in sides]
    column_rows = (
        {"column_name": name} for name in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    )
    value_dfs.append(
        create_literal_df(sales.sparkSession, column_rows, "column_name string")
    )
    histogram = union_by_name(value_dfs).groupBy("column_name", "code", "number")
    histogram = histogram.agg(*(F.count(side).alias(side) for side in _SIDES))
    is_not_null = F.expr("code IS NOT NULL OR number IS NOT NULL")
    histogram = materialize(histogram.withColumn("known", is_not_null))

    non_null_counts = {side: F.expr(f"if(known, {side}, 0)") for side in _SIDES}
    window_aggs = {
        f"{side}_upto": RunningSum(count) for side, count in non_null_counts.items()
    }
    window_aggs |= {
        f"{side}_values": GroupTotal(count) for side, count in non_null_counts.items()
    }
    cumulative_counts = ordered_scan(
        histogram, ["column_name"], ["code", "number"], **window_aggs
    )

    def abs_diff_sql(suffix: str) -> str:
        proportions = (f"try_divide({side}{suffix}, {side}_values)" for side in _SIDES)
        return f"abs({' - '.join(proportions)})"

    is_categorical = F.col("column_name").isin(CATEGORICAL_COLUMNS)
    total_variation = F.expr(
        f"least(sum({abs_diff_sql('')}) FILTER (WHERE known) / 2, 1)"
    )
    distance = F.when(is_categorical, total_variation).otherwise(
        F.expr(f"max({abs_diff_sql('_upto')})")
    )
    kind = F.when(is_categorical, "coded").otherwise("numeric").alias("kind")
    return cumulative_counts.groupBy(
        "column_name", kind, "stored_values", "feed_values"
    ).agg(
        *(F.expr(f"sum(if(known, 0, {side})) AS {side}_nulls") for side in _SIDES),
        F.when(F.expr("stored_values > 0 AND feed_values > 0"), distance).alias(
            "distance"
        ),
    )


@scratch_scope()
def write_drift_report(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Compare a raw order feed with the stored sales and overwrite the drift report table."""
    return warehouse.replace(DRIFT_REPORT, compute_drift(warehouse.sales, orders))


def _values(df: DataFrame) -> DataFrame:
    stack_rows = [
        f"'{name}', {name}, CAST(NULL AS decimal(22,4))" for name in CATEGORICAL_COLUMNS
    ]
    stack_rows += [
        f"'{name}', string(NULL), CAST({name} AS decimal(22,4))"
        for name in NUMERIC_COLUMNS
    ]
    df = df.select(
        *(folded(name).alias(name) for name in CATEGORICAL_COLUMNS), *NUMERIC_COLUMNS
    )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    return df.selectExpr(f"{stack_expr} AS (column_name, code, number)")
