"""Test models for holdout performance against baselines, data leakage and edge-case input."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import area_under_curve
from tests.support import (
    assert_records_equal,
    assert_rows_equal,
    write_data_dir,
    collect_records,
    run_sql,
    settings,
)
from tierhouse.analytics.sql import CUSTOMER_RFM_SCORES
from tierhouse.functions.sql import DATED_SALES, folded, identifier, moment
from tierhouse.models import (
    demand,
    fraud,
    late_delivery,
    queries,
    recommendations,
    segments,
)
from tierhouse.models.artifacts import report_table_name
from tierhouse.schemas import FACT_SALES, ORDER_LINES
from tierhouse.sources.sandbox import Sandbox

PURCHASES = f"""
    SELECT DISTINCT customer_id, product_key, order_date_key < 20171001 AS is_past
    FROM {DATED_SALES} WHERE customer_id IS NOT NULL AND product_key IS NOT NULL"""


@pytest.fixture(params=["sf0.1", "sf0.01", "odd"])
def data_dir(request):
    """Return each available test data directory. Tests use looser thresholds on smaller datasets."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


def test_late_delivery_model_beats_the_shipping_mode_baseline(
    spark, data_dir, large_dir
):
    warehouse = Sandbox(spark, data_dir)
    scores = {row.sales_id: row for row in late_delivery.backtest(warehouse).collect()}
    holdout = run_sql(
        data_dir,
        f"""SELECT sales_id, late_delivery_risk::INTEGER AS late, avg(late)
                FILTER (order_date_key < 20170701) OVER (PARTITION BY shipping_mode) AS share
            FROM {DATED_SALES} QUALIFY order_date_key >= 20170701""",
    )
    assert scores.keys() == {row["sales_id"] for row in holdout}
    labelled = [row for row in holdout if row["late"] is not None]
    model_error = np.mean(
        [(r["late"] - scores[r["sales_id"]].late_probability) ** 2 for r in labelled]
    )
    baseline_error = np.mean([(row["late"] - row["share"]) ** 2 for row in labelled])
    assert model_error < (0.95 if data_dir == large_dir else 1) * baseline_error
    report = warehouse.read(report_table_name(late_delivery.MODEL)).first()
    assert tuple(report) == pytest.approx((len(labelled), model_error, baseline_error))


def test_fraud_model_meets_the_holdout_auc_threshold(spark, data_dir, large_dir):
    warehouse = Sandbox(spark, data_dir)
    predictions = collect_records(fraud.backtest(warehouse))
    orders_sql = f"""
        SELECT id AS order_id, min({moment("order_date")}) AS ordered_at,
               coalesce(bool_or({folded("order_status")} = 'suspected_fraud'), false) AS is_fraud
        FROM (SELECT *, {identifier("order_id")} AS id FROM order_feed)
        WHERE id IS NOT NULL GROUP BY id HAVING ordered_at >= '2018-10-01'"""
    assert_records_equal(
        predictions, run_sql(data_dir, orders_sql), ignore=["fraud_score"]
    )
    auc = area_under_curve(
        [row["fraud_score"] for row in predictions if row["is_fraud"]],
        [row["fraud_score"] for row in predictions if not row["is_fraud"]],
    )
    assert auc >= (0.75 if data_dir == large_dir else 0.65)
    report = warehouse.read(report_table_name(fraud.MODEL)).first()
    assert report.area_under_curve == pytest.approx(auc, abs=1e-9)


def test_demand_forecast_beats_the_four_week_mean(spark, data_dir, large_dir):
    warehouse = Sandbox(spark, data_dir)
    forecasts = demand.backtest(warehouse).collect()
    daily_units = run_sql(
        data_dir,
        f"""SELECT department_id, order_date, order_date_key, sum(quantity) AS units
            FROM {DATED_SALES} JOIN stored_products USING (product_key)
            WHERE department_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        (row["department_id"], row["order_date"]): row["units"] for row in daily_units
    }
    means = Counter()
    for row in daily_units:
        is_recent = 20180204 <= row["order_date_key"] <= 20180303
        means[row["department_id"]] += row["units"] / 28 if is_recent else 0
    assert len(forecasts) == 28 * len(means)
    assert all(row.actual_units == actual.get(row[:2], 0) for row in forecasts)
    model_error = sum((row.actual_units - row.forecast_units) ** 2 for row in forecasts)
    baseline_error = sum(
        (row.actual_units - means[row.department_id]) ** 2 for row in forecasts
    )
    assert model_error <= (0.9 if data_dir == large_dir else 1.2) * baseline_error
    report = warehouse.read(report_table_name(demand.FORECAST)).first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_clipping_makes_the_forecast_robust_to_an_outlier(spark, sample_dir):
    warehouse = Sandbox(spark, sample_dir)
    daily_df = demand.daily_units(warehouse.sales, warehouse.products)
    outlier_df = spark.sql("SELECT 2L, DATE'2017-03-15', 1000000L")

    def collect_forecast(history_df):
        rows = demand.forecast(
            history_df, demand.LAST_TRAINING_DAY, busy_day=0.98
        ).collect()
        return {row[:2]: row.forecast_units for row in rows}

    assert collect_forecast(daily_df.union(outlier_df)) == pytest.approx(
        collect_forecast(daily_df), rel=0.1
    )


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    warehouse = Sandbox(spark, data_dir)
    customers = collect_records(segments.cluster_customers(warehouse))
    rfm_sql = f"SELECT customer_id, recency_days, orders, revenue FROM ({CUSTOMER_RFM_SCORES})"
    assert_records_equal(customers, run_sql(data_dir, rfm_sql), ignore=["cluster"])

    rfm = np.array(
        [[r["recency_days"], r["orders"], max(r["revenue"], 0)] for r in customers],
        float,
    )
    features = (np.log1p(rfm) - np.log1p(rfm).mean(axis=0)) / np.log1p(rfm).std(axis=0)
    labels = np.array([row["cluster"] for row in customers])
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()
    saved_df = (
        warehouse.read(segments.CENTRES).filter("measure = 'orders'").orderBy("cluster")
    )
    assert [row.centre for row in saved_df.collect()] == pytest.approx(
        centroids[:, 1], abs=0.05
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_records_equal(
            collect_records(queries.customer_clusters(spark, data_dir)), customers
        )


def assert_recommendations_complete(spark, data_dir) -> tuple[int, int]:
    """Assert that each customer's recommendations are complete; return model and baseline hits."""
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    for row in run_sql(data_dir, PURCHASES):
        if row["is_past"]:
            past_purchases[row["customer_id"]].add(row["product_key"])
        else:
            holdout_purchases.add((row["customer_id"], row["product_key"]))
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    warehouse = Sandbox(spark, data_dir)
    recommended = defaultdict(list)
    for row in recommendations.backtest(warehouse).orderBy("place").collect():
        recommended[row.customer_id].append(row)
    assert recommended.keys() <= past_purchases.keys()
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        rows, eligible = recommended[customer], [
            p for p in popular if p not in products
        ]
        assert [row.place for row in rows] == list(range(1, min(5, len(eligible)) + 1))
        assert len({row.product_key for row in rows} & set(eligible)) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += sum((customer, row.product_key) in holdout_purchases for row in rows)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in eligible[:5]
        )
    assert_rows_equal(
        warehouse.read(report_table_name(recommendations.RECOMMENDATIONS)),
        [(hits, baseline_hits)],
    )
    return hits, baseline_hits


def test_recommendations_beat_the_popularity_baseline(spark, data_dir, large_dir):
    hits, baseline_hits = assert_recommendations_complete(spark, data_dir)
    assert hits > (1 if data_dir == large_dir else 0.8) * baseline_hits


def test_ranks_for_a_hot_customer_are_spread_across_partitions(spark):
    ranks_df = recommendations._explode_ranks(
        spark.sql("SELECT 500000L AS owned"), "owned + 5"
    )
    partition_sizes = [
        row["count"]
        for row in ranks_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500_005 and max(partition_sizes) < 150_000


def test_recommendations_are_complete_when_few_products_are_eligible(
    spark, odd_dir, as_if_huge
):
    assert_recommendations_complete(spark, odd_dir)


def test_holdout_sales_do_not_leak_into_predictions(spark, sample_dir):
    original = Sandbox(spark, sample_dir)
    for model, cutoff, columns in (
        (late_delivery, 20170701, ["sales_id", "late_probability"]),
        (demand, 20180304, ["department_id", "full_date", "forecast_units"]),
        (recommendations, 20171001, ["customer_id", "place", "product_key", "score"]),
    ):
        holdout_df = original.sales.filter(f"order_date_key >= {cutoff}").withColumns(
            {
                "late_delivery_risk": ~F.col("late_delivery_risk"),
                "days_for_shipping_real": F.lit(99),
                "quantity": F.lit(50),
                "product_key": F.lit(2).cast("long"),
            }
        )
        modified = Sandbox(spark, sample_dir)
        train_df = original.sales.filter(f"order_date_key < {cutoff}")
        modified.replace(FACT_SALES.name, train_df.unionByName(holdout_df))
        expected = model.backtest(original).select(columns).collect()
        assert_rows_equal(model.backtest(modified).select(columns), expected)


def test_holdout_statuses_do_not_leak_into_fraud_scores(spark, sample_dir):
    original = Sandbox(spark, sample_dir)
    modified = Sandbox(spark, sample_dir)
    expected = fraud.backtest(original).select("order_id", "fraud_score").collect()
    should_relabel = F.col("order_id").isin(
        [str(row.order_id) for row in expected[::3]]
    )
    status = F.when(should_relabel, fraud.FRAUD_STATUS).otherwise(F.col("order_status"))
    modified.replace(
        ORDER_LINES.name, original.order_feed.withColumn("order_status", status)
    )
    assert_rows_equal(
        fraud.backtest(modified).select("order_id", "fraud_score"), expected
    )


@pytest.mark.parametrize(
    ("query", "upper_bound"),
    [
        (queries.late_delivery_model, 1),
        (queries.fraud_order_model, 1),
        (queries.department_demand_forecast, 1e9),
        (queries.customer_clusters, 4),
        (queries.product_recommendations, 1e9),
    ],
)
def test_predictions_are_valid_for_edge_case_and_empty_input(
    spark, odd_dir, empty_dir, query, upper_bound
):
    predictions = [row[-1] for row in query(spark, odd_dir).collect()]
    assert predictions and all(0 <= value <= upper_bound for value in predictions)
    assert query(spark, empty_dir).collect() == []


def test_single_order_line_is_scored_without_training_data(spark, tmp_path):
    order_line = {"sales_id": 1, "customer_id": 1, "order_date_key": 20180101}
    input_dir = write_data_dir(tmp_path, stored_sales=[order_line])
    (prediction,) = queries.late_delivery_model(spark, input_dir).collect()
    assert math.isclose(prediction.late_probability, 0.5)
    assert queries.customer_clusters(spark, input_dir).first().cluster == 0
