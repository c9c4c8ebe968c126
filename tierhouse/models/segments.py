"""Behavioural customer segments: k-means on standardized log recency, frequency and spend."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.analytics.customers import build_purchase_profiles
from tierhouse.functions.measures import row_count
from tierhouse.models.artifacts import MAX_ITERATIONS, require_convergence
from tierhouse.session import create_literal_df
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import Warehouse

SEGMENTS = "gold.customer_clusters"
CENTRES = "gold.customer_segment_centres"

_CENTRE_SCHEMA = (
    "cluster int, measure string, centre double, mean double, deviation double"
)
_MEASURES = ("recency_days", "orders", "revenue")
_SEED = 1
_CUSTOMERS_PER_TASK = 100_000

# Floating-point sums vary slightly between runs; rounding keeps the scaling reproducible.
_SCALING_DECIMALS = 8


def _fit(features_df: DataFrame, num_customers: int, clusters: int) -> KMeansModel:
    # Initialization samples each partition in order, so fix the layout for reproducible clusters.
    num_partitions = math.ceil(num_customers / _CUSTOMERS_PER_TASK)
    sorted_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    k_means = KMeans(k=clusters, seed=_SEED, maxIter=MAX_ITERATIONS, tol=5e-3)
    model = k_means.setPredictionCol("cluster").fit(sorted_df)
    require_convergence("k-means", model.summary.numIter)
    return model


@scratch_scope()
def cluster_customers(warehouse: Warehouse, clusters: int = 5) -> DataFrame:
    """Write and return each buyer's ``cluster``, and write the centroids and scaling parameters."""
    profiles = build_purchase_profiles(warehouse.sales)
    log_features = [F.expr(f"log1p(greatest({name}, 0))") for name in _MEASURES]
    num_customers, means, stddevs = profiles.agg(
        row_count(),
        F.array(
            *(F.round(F.avg(feature), _SCALING_DECIMALS) for feature in log_features)
        ),
        F.array(
            *(
                F.round(F.stddev_pop(feature), _SCALING_DECIMALS)
                for feature in log_features
            )
        ),
    ).collect()[0]

    if any(stddevs):
        scaled_features = (
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(log_features, means, stddevs)
        )
        features_df = profiles.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        model = _fit(features_df, num_customers, clusters)
        centres, assignments = model.clusterCenters(), model.transform(
            features_df
        ).drop("features")
    else:
        # All features have zero variance, and k-means needs at least two distinct points.
        centres, assignments = [[0.0] * len(_MEASURES)], profiles.withColumn(
            "cluster", F.lit(0)
        )

    centre_rows = [
        {
            "cluster": cluster,
            "measure": name,
            "centre": value,
            "mean": mean,
            "deviation": stddev,
        }
        for cluster, centre in enumerate(centres)
        for name, value, mean, stddev in zip(_MEASURES, centre, means, stddevs)
    ]
    warehouse.replace(
        CENTRES, create_literal_df(warehouse.spark, centre_rows, _CENTRE_SCHEMA)
    )
    return warehouse.replace(SEGMENTS, assignments)
