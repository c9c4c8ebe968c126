"""Logistic regression on categorical columns, trained on pre-aggregated counts.

Rows with the same features and label become one weighted example. The fact table is scanned once,
and the optimizer iterates over a table whose size depends only on feature cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.models.artifacts import MAX_ITERATIONS, require_convergence
from tierhouse.operators.conform import union_by_name
from tierhouse.session import create_literal_df
from tierhouse.sources.scratch import materialize_with_metrics

# Feature hashing needs no vocabulary, so null and unseen categories simply carry no weight.
_HASHED_FEATURES = 1 << 15

# One featureless example per class, so the model can be fit even if a class was never observed.
_LAPLACE_PRIOR = ({"label": 0, "weight": 1}, {"label": 1, "weight": 1})


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_variance: float = 0.5,
) -> PipelineModel:
    """Train on examples with a non-null boolean ``label_col``. Features must be string columns.

    ``prior_variance`` applies to category log-odds; lower values shrink rare categories toward 0.
    """
    weighted = (
        examples.filter(F.col(label_col).isNotNull())
        .groupBy(*feature_cols, F.col(label_col).cast("int").alias("label"))
        .agg(row_count("weight"))
    )
    weighted, metrics = materialize_with_metrics(
        weighted, F.sum("weight").alias("examples")
    )
    prior = create_literal_df(
        examples.sparkSession, _LAPLACE_PRIOR, "label int, weight long"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (prior_variance * (metrics["examples"] or 1)),
        standardization=False,
        tol=1e-4,
        maxIter=MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, regression]).fit(union_by_name([weighted, prior]))
    require_convergence("Logistic regression", model.stages[-1].summary.totalIterations)
    return model


def with_probability(df: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add the predicted probability of the positive class as column ``name``."""
    probability = vector_to_array("probability")[1].alias(name)
    return model.transform(df).select(*df.columns, probability)
