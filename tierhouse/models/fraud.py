"""Score orders for suspected fraud using features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.parsing import as_id, as_time
from tierhouse.functions.text import folded, is_one_of
from tierhouse.models import classifier
from tierhouse.models.artifacts import load_model, save_model, write_report
from tierhouse.operators.windows import RunningSum, ordered_scan
from tierhouse.sources.scratch import materialize, scratch_scope
from tierhouse.sources.warehouse import Warehouse

MODEL = "gold.fraud_model"
SCORES = "gold.fraud_scores"
HOLD_OUT_FROM = date(2018, 10, 1)
FRAUD_STATUS = "SUSPECTED_FRAUD"

_ORDER_FEATURES = ("payment_type", "shipping_mode", "market")
_FEATURES = (*_ORDER_FEATURES, "quarter_of_day")


def build_order_features(order_feed: DataFrame) -> DataFrame:
    """Build ``ordered_at``, ``is_fraud`` and features for each order with a valid id and time."""
    return (
        order_feed.groupBy(as_id("order_id").alias("order_id"))
        .agg(
            F.min(as_time("order_date")).alias("ordered_at"),
            F.bool_or(is_one_of("order_status", [FRAUD_STATUS])).alias("is_fraud"),
            *(F.max(folded(name)).alias(name) for name in _ORDER_FEATURES),
        )
        .filter("order_id IS NOT NULL AND ordered_at IS NOT NULL")
        .withColumn("quarter_of_day", F.expr("string(hour(ordered_at) DIV 6)"))
    )


def train(warehouse: Warehouse, orders: DataFrame) -> None:
    """Fit the model on the output of :func:`build_order_features` and save it."""
    save_model(warehouse, MODEL, classifier.fit(orders, _FEATURES, "is_fraud"))


def score(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Compute each order's ``fraud_score`` using the saved model."""
    scored = classifier.with_probability(
        orders, load_model(warehouse, MODEL), "fraud_score"
    )
    return scored.drop(*_FEATURES)


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a fraudulent order scores above a legitimate one."""
    curve = scored.groupBy("fraud_score").agg(
        F.expr("count_if(is_fraud) AS frauds"),
        F.expr("count_if(NOT is_fraud) AS honest"),
    )
    curve = ordered_scan(curve, [], ["fraud_score"], honest_upto=RunningSum("honest"))
    return curve.withColumn("outscored", F.expr("honest_upto - honest / 2")).agg(
        F.expr("coalesce(sum(frauds + honest), 0) AS held_out_orders"),
        F.expr("coalesce(sum(frauds), 0) AS held_out_frauds"),
        F.expr("""try_divide(sum(frauds * outscored), double(sum(frauds)) * sum(honest))
               AS area_under_curve"""),
    )


@scratch_scope()
def backtest(warehouse: Warehouse, hold_out_from: date = HOLD_OUT_FROM) -> DataFrame:
    """Train on orders before ``hold_out_from``, score the rest, and write scores and metrics."""
    orders = materialize(build_order_features(warehouse.order_feed))
    is_training = F.col("ordered_at").cast("date") < F.lit(hold_out_from)
    train(warehouse, orders.filter(is_training))
    scored = warehouse.replace(SCORES, score(warehouse, orders.filter(~is_training)))
    write_report(warehouse, MODEL, evaluate(scored))
    return scored
