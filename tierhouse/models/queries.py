"""Entry points for the predictive jobs, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.models import demand, fraud, late_delivery, recommendations, segments
from tierhouse.sources.sandbox import Sandbox


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late delivery probability of each line ordered from July 2017 onward."""
    return late_delivery.backtest(Sandbox(spark, data_dir))


def fraud_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score for each order in the feed placed from October 2018 onward."""
    return fraud.backtest(Sandbox(spark, data_dir))


def department_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units by department for the last 28 days of March 2018."""
    return demand.backtest(Sandbox(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with purchases to one of five behavioural segments."""
    return segments.cluster_customers(Sandbox(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding those they bought before October 2017."""
    return recommendations.backtest(Sandbox(spark, data_dir))
