"""Forecast daily units sold per department.

A single department's daily series is too noisy to fit on its own, so the model is top-down::

    forecast = recent daily total * seasonal change * weekday index * the department's share

The first three factors are estimated from data pooled across all departments.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_key, explode_date_range, date_to_key
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.models.artifacts import write_report
from tierhouse.operators.joins import lookup
from tierhouse.sources.scratch import materialize, scratch_scope
from tierhouse.sources.warehouse import Warehouse

FORECAST = "gold.department_demand_forecast"
LAST_TRAINING_DAY = date(2018, 3, 3)
HORIZON_DAYS = 28

_YEAR_DAYS = 52 * 7
_SHARE_HALF_LIFE_DAYS = 90

# Additive smoothing: units added to both sides of a ratio so sparse data gives a factor near 1.
_SEASON_PRIOR_UNITS = 500
_WEEKDAY_PRIOR_UNITS = 20


def daily_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units by department and calendar day, omitting days without sales."""
    dept_lookup = products.select("product_key", "department_id").filter(
        "department_id IS NOT NULL"
    )
    return (
        lookup(
            filter_dated_sales(sales).filter("quantity IS NOT NULL"),
            dept_lookup,
            ["product_key"],
            "inner",
        )
        .groupBy("department_id", "order_date_key")
        .agg(F.sum("quantity").alias("units"))
        .select(
            "department_id", date_from_key("order_date_key").alias("full_date"), "units"
        )
    )


def _capped_units(busy_day: float) -> Column:
    """Clip outliers at plus or minus twice the department's ``busy_day`` quantile of abs(units)."""
    limit = 2 * F.percentile(F.abs("units"), busy_day).over(
        Window.partitionBy("department_id")
    )
    return F.greatest(-limit, F.least("units", limit))


def _sum_units_where(condition: Column) -> Column:
    return F.greatest(F.sum(F.when(condition, F.col("units"))), F.lit(0))


def _recency_weighted_units() -> Column:
    """Sum non-negative units with exponential decay by age."""
    return F.expr(f"sum(greatest(units, 0) * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS}))")


def _seasonal_change() -> Column:
    """Return prior years' ratio of units in the four weeks after the cutoff to the four before."""
    years_back = F.round(F.col("age") / _YEAR_DAYS)
    days_before = F.col("age") - years_back * _YEAR_DAYS
    has_history = (years_back > 0) & (
        years_back * _YEAR_DAYS + HORIZON_DAYS - 1 <= F.col("oldest")
    )
    units_before = _sum_units_where(
        has_history & days_before.between(0, HORIZON_DAYS - 1)
    )
    units_after = _sum_units_where(has_history & days_before.between(-HORIZON_DAYS, -1))
    return (units_after + _SEASON_PRIOR_UNITS) / (units_before + _SEASON_PRIOR_UNITS)


def forecast(
    daily: DataFrame, last_day: date, busy_day: float | None = None
) -> DataFrame:
    """Compute ``forecast_units`` for the four weeks after ``last_day``, ignoring later data.

    ``baseline_units`` is the department's daily mean over the last four training weeks. Outliers
    are clipped only if ``busy_day`` is set to a quantile, such as 0.98; the cap is twice its value.
    """
    training = daily.withColumn("age", F.datediff(F.lit(last_day), "full_date")).filter(
        "age >= 0"
    )
    history = training.withColumn("sold", F.col("units"))
    if busy_day is not None:
        history = history.withColumn("units", _capped_units(busy_day))
    weekday = F.weekday("full_date")
    weekday_sums = (
        _sum_units_where(weekday == day) + _WEEKDAY_PRIOR_UNITS for day in range(7)
    )
    pooled = history.withColumn("oldest", history.agg(F.max("age")).scalar()).agg(
        _sum_units_where(F.col("age") < HORIZON_DAYS)
        / HORIZON_DAYS
        * _seasonal_change(),
        F.array(*weekday_sums),
        _recency_weighted_units(),
    )
    level, weekday_units, total_weight = pooled.collect()[0]
    weekday_forecasts = [
        level * 7 * units / sum(weekday_units) for units in weekday_units
    ]

    departments = history.groupBy("department_id").agg(
        (_recency_weighted_units() / (total_weight or 1.0)).alias("share"),
        F.expr(
            f"sum(if(age < {HORIZON_DAYS}, sold, 0)) / {HORIZON_DAYS} AS baseline_units"
        ),
    )
    forecast_dates = explode_date_range(
        last_day + timedelta(1), last_day + timedelta(HORIZON_DAYS)
    )
    return departments.withColumn("full_date", forecast_dates).select(
        "department_id",
        "full_date",
        (F.col("share") * F.lit(weekday_forecasts)[weekday]).alias("forecast_units"),
        "baseline_units",
    )


@scratch_scope()
def backtest(
    warehouse: Warehouse,
    last_day: date = LAST_TRAINING_DAY,
    busy_day: float | None = None,
) -> DataFrame:
    """Write the forecast with actuals, and report the model and baseline squared errors."""
    horizon_end = date_to_key(last_day + timedelta(HORIZON_DAYS))
    sales = warehouse.sales.filter(F.col("order_date_key") <= horizon_end)
    daily = materialize(daily_units(sales, warehouse.products))
    forecast_vs_actual = (
        forecast(daily, last_day, busy_day)
        .join(daily, ["department_id", "full_date"], "left")
        .withColumn("actual_units", F.expr("coalesce(units, 0)"))
        .select(
            "department_id",
            "full_date",
            "actual_units",
            "forecast_units",
            "baseline_units",
        )
    )
    stored = warehouse.replace(FORECAST, forecast_vs_actual)
    errors = stored.selectExpr(
        "sum(actual_units) AS actual_units",
        "sum(pow(actual_units - forecast_units, 2)) AS model_error",
        "sum(pow(actual_units - baseline_units, 2)) AS baseline_error",
    )
    write_report(warehouse, FORECAST, errors)
    return stored.drop("baseline_units")
