"""Predict at order time whether an order line will be delivered late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_to_key
from tierhouse.functions.measures import row_count
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.models import classifier
from tierhouse.models.artifacts import load_model, save_model, write_report
from tierhouse.operators.conform import union_by_name
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import Warehouse

MODEL = "gold.late_delivery_model"
SCORES = "gold.late_delivery_scores"
HOLD_OUT_FROM = date(2017, 7, 1)

# All features are available at order time.
_FEATURES = {
    "shipping_mode": "shipping_mode",
    "market": "market",
    "region": "order_region",
    "promised_days": "string(days_for_shipping_scheduled)",
    "month": "string(order_date_key DIV 100 % 100)",
}

# Lateness is correlated within an order, so the effective sample size is below the line count.
_PRIOR_VARIANCE = 0.1


def _with_features(sales: DataFrame) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return sales.selectExpr("sales_id", "late_delivery_risk", *feature_exprs)


def train(warehouse: Warehouse, sales: DataFrame) -> None:
    """Fit the model on labelled order lines and save it."""
    examples = _with_features(sales)
    model = classifier.fit(
        examples, list(_FEATURES), "late_delivery_risk", _PRIOR_VARIANCE
    )
    save_model(warehouse, MODEL, model)


def score(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return each order line's features and its ``late_probability`` from the saved model."""
    model = load_model(warehouse, MODEL)
    return classifier.with_probability(_with_features(sales), model, "late_probability")


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute mean squared error for the model and a baseline of late rates by shipping mode."""
    label = F.col("late_delivery_risk").cast("int")
    late_rates = training.groupBy("shipping_mode").agg(F.avg(label).alias("past_share"))
    held_out = scored.filter(label.isNotNull()).groupBy("shipping_mode")
    held_out = held_out.agg(
        row_count("lines"),
        F.sum(label).alias("late"),
        F.sum((label - F.col("late_probability")) ** 2).alias("error"),
    )
    by_mode = union_by_name([late_rates, held_out]).groupBy("shipping_mode")
    by_mode = by_mode.agg(
        *(F.max(c).alias(c) for c in ("past_share", "lines", "late", "error"))
    )
    baseline_prediction = F.coalesce("past_share", training.agg(F.avg(label)).scalar())
    return by_mode.withColumn("guess", baseline_prediction).agg(
        F.expr("coalesce(sum(lines), 0) AS held_out_lines"),
        F.expr("sum(error) / sum(lines) AS model_error"),
        F.expr(
            """sum(late * pow(1 - guess, 2) + (lines - late) * pow(guess, 2)) / sum(lines)
               AS baseline_error"""
        ),
    )


@scratch_scope()
def backtest(warehouse: Warehouse, hold_out_from: date = HOLD_OUT_FROM) -> DataFrame:
    """Train on lines before ``hold_out_from``, score the rest, and write scores and metrics."""
    lines = filter_dated_sales(warehouse.sales)
    is_training = F.col("order_date_key") < date_to_key(hold_out_from)
    train(warehouse, lines.filter(is_training))
    scored = warehouse.replace(SCORES, score(warehouse, lines.filter(~is_training)))
    write_report(warehouse, MODEL, evaluate(scored, lines.filter(is_training)))
    return scored.select("sales_id", "late_delivery_risk", "late_probability")
