"""Approximate analytics that trade a small, bounded error for speed: sketches and audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_key, is_calendar_key
from tierhouse.functions.measures import sum_money_measures, row_count
from tierhouse.functions.text import folded
from tierhouse.marts.dashboard import FILTER_ATTRIBUTES, Filters, with_filter_attributes
from tierhouse.operators.joins import join_null_safe
from tierhouse.operators.rollups import expand_grouping_sets, cube_levels
from tierhouse.operators.survivorship import top_per_key
from tierhouse.schemas import TOTAL

DAILY_VISITOR_SKETCHES = "gold.daily_visitor_sketches"
SALES_CELL_SKETCHES = "gold.sales_cell_sketches"

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
_MAX_EXACT_DOUBLE = 10**13

# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
MAX_TRACKED_ITEMS = 2000
_MERGE_BUCKETS = 256


def _estimate_distinct(sketch_col: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL sketch of visitors for each calendar day."""
    # Hash IP addresses first because the sketch ignores empty strings.
    visitor_sketch = F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_BITS).alias("visitors")
    return (
        views.filter(F.col("ip").isNotNull() & is_calendar_key("date_key"))
        .groupBy("date_key")
        .agg(row_count("events"), visitor_sketch)
        .select(date_from_key("date_key").alias("full_date"), "events", "visitors")
    )


def estimate_trailing_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct visitors in each day's trailing windows, using only the daily sketches."""
    age = F.col("age")
    return (
        sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(F.date_add("full_date", age).alias("full_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("events"))).alias("events"),
            *(
                _estimate_distinct(F.when(age < days, F.col("visitors"))).alias(
                    f"visitors_{days}d"
                )
                for days in window_days
            ),
        )
        .filter("events IS NOT NULL")
    )


def sales_cell_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate exact totals and HLL sketches of orders and customers by the filter attributes."""
    return (
        with_filter_attributes(sales, customers)
        .groupBy(*FILTER_ATTRIBUTES)
        .agg(
            row_count("sales_lines"),
            *sum_money_measures("revenue"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def _cell_merge_aggregates() -> list[Column]:
    return [
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        _estimate_distinct("orders").alias("approx_orders"),
        _estimate_distinct("customers").alias("approx_customers"),
    ]


def estimate_cube(cell_sketches: DataFrame) -> DataFrame:
    """Estimate KPIs for every filter combination, using only :func:`sales_cell_sketches` output."""
    expanded = expand_grouping_sets(
        cell_sketches, FILTER_ATTRIBUTES, cube_levels(FILTER_ATTRIBUTES)
    )
    return expanded.groupBy("grouping_id", *FILTER_ATTRIBUTES).agg(
        *_cell_merge_aggregates()
    )


def estimate_slice(cell_sketches: DataFrame, filters: Filters) -> DataFrame:
    """Estimate KPIs for the cube cells matching ``filters``, e.g. two markets over three years."""
    return filters.keep(cell_sketches).agg(*_cell_merge_aggregates())


def estimate_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of net order value for each market."""
    order_values = (
        sales.filter("order_id IS NOT NULL AND item_total IS NOT NULL")
        .groupBy("market", "order_id")
        .agg(*sum_money_measures("net_revenue"))
    )
    fractions = [percent / 100 for percent in percentiles]
    estimates = F.percentile_approx("net_revenue", fractions, QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    quantiles = (
        order_values.groupBy("market")
        .agg(row_count("orders"), percentile_map.alias("by_percent"))
        .select("market", "orders", F.explode("by_percent").alias("pct", "estimate"))
        .withColumn("as_double", F.col("estimate").cast("double"))
    )
    # The sketch stores doubles, which lose cent precision for very large values, so join back
    # to recover the exact decimals.
    large_values = (
        order_values.filter(F.abs("net_revenue") >= _MAX_EXACT_DOUBLE)
        .groupBy("market", F.col("net_revenue").cast("double").alias("as_double"))
        .agg(F.min("net_revenue").alias("exact"))
    )
    return join_null_safe(
        quantiles, large_values, ["market", "as_double"], "left"
    ).selectExpr("market", "pct", "orders", "coalesce(exact, estimate) AS order_value")


def find_heavy_hitters(access_log: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the IP addresses and products estimated to be in at least ``min_share`` of log rows.

    Runs in one pass without shuffling raw values: tasks emit fixed-size sketches, which are merged
    in two stages. The default threshold includes all items at 1% or more and none below 0.5%.
    """
    item_cols = [F.trim("ip").alias("ip"), folded("product").alias("product")]
    values = access_log.unpivot([], item_cols, "kind", "value").filter(
        "value IS NOT NULL"
    )
    partial_sketches = values.groupBy(
        "kind", F.spark_partition_id() % _MERGE_BUCKETS
    ).agg(
        row_count("rows"),
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    top_k = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS})) AS (hitter, approx_rows)"
    return merged_sketches.selectExpr("kind", top_k, "total_rows").filter(
        F.col("approx_rows") >= min_share * F.col("total_rows")
    )


def draw_audit_sample(sales: DataFrame, rows_per_stratum: int = 20) -> DataFrame:
    """Return a deterministic, weighted sample of sales lines stratified by market and order status.

    Selects the smallest SHA-256 digests of ``audit:<sales_id>``, so the sample can be reproduced
    independently. The weights scale each stratum's sample to its full row count.
    """
    strata_cols = ["market", "order_status"]
    sampling_hash = F.expr("sha2('audit:' || sales_id, 256)")
    sample = top_per_key(sales, strata_cols, [sampling_hash], rows_per_stratum)
    weights = sales.groupBy(strata_cols).agg(
        F.expr(f"count(*) / least(count(*), {rows_per_stratum}) AS weight")
    )
    return join_null_safe(sample, weights, strata_cols).select(
        "sales_id", "order_id", *strata_cols, "sales_amount", "weight"
    )
