"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.skew import compute_key_histogram
from tierhouse.sources.scratch import materialize

_COARSE_KEY = "_coarse_key"
_SALT = "_lane"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer puts ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-safe ``fact.join(dimension, on, how)`` for a left, inner, semi or anti join.

    A dimension within the broadcast threshold is broadcast. Otherwise both sides are shuffled. If
    the fact has hot keys (including null), their rows are salted, and only the corresponding
    dimension rows are replicated for each salt value.

    ``keys_from`` is a cheaper table with the same keys as ``fact``, used to detect hot keys.
    """
    on, fact_types, dimension_types = (
        list(on),
        dict(fact.dtypes),
        dict(dimension.dtypes),
    )
    if any(fact_types[name] != dimension_types[name] for name in on):
        raise TypeError(
            f"{on} must have the same types on both sides, so that they hash alike"
        )
    if fits_broadcast(dimension):
        return fact.join(F.broadcast(dimension), on, how)
    histogram = compute_key_histogram(fact if keys_from is None else keys_from, on)
    if not histogram.crowded:
        return fact.join(dimension, on, how)
    num_salts = histogram.lanes()
    # Salting by input partition also splits exact duplicates, and is stable across task retries.
    salted_fact = fact.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated_dim = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_fact.join(replicated_dim, [*on, _SALT], how).drop(_SALT)


def prefilter(df: DataFrame, other: DataFrame, coarse_key: Column) -> DataFrame:
    """Drop rows of ``df`` whose coarse key, such as a day, is not in ``other``, ahead of a join.

    This never shuffles ``df``: if there are too many keys to broadcast, it is returned unfiltered.
    """
    other_keys = other.select(coarse_key.alias(_COARSE_KEY)).distinct()
    if not fits_broadcast(other_keys):
        other_keys = materialize(other_keys)
    if not fits_broadcast(other_keys):
        return df
    keyed = df.withColumn(_COARSE_KEY, coarse_key)
    return keyed.join(F.broadcast(other_keys), _COARSE_KEY, "left_semi").drop(
        _COARSE_KEY
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join two aggregates, using null-safe equality on the join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def role_playing_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, Mapping[str, str]],
    how: str = "left",
) -> DataFrame:
    """Join a dimension once per role, such as a calendar as order date and as shipping date.

    ``roles`` maps each foreign key in ``fact`` to the dimension columns to add and their aliases.
    """
    joined = fact
    for fact_key, aliases in roles.items():
        role_dim = dimension.select(key, *aliases).toDF(fact_key, *aliases.values())
        joined = lookup(joined, role_dim, [fact_key], how, keys_from=fact)
    return joined


def unknown_members(
    candidates: DataFrame, known: DataFrame, on: str, ignore_nulls: bool = False
) -> DataFrame:
    """Return the candidates whose non-null ``on`` value is not in ``known``.

    As with SQL's ``NOT IN``, a null in ``known`` could match any value and makes the result empty,
    unless ``ignore_nulls`` is set. Unlike ``NOT IN``, this does not have to broadcast ``known``.
    """
    # Use an outer join: Spark would push an anti join below the aggregation that deduplicates the
    # candidates, shuffling all rows of a hot key to one task.
    known_keys = known.select(on).distinct().withColumn("_known", F.lit(True))
    joined = candidates.filter(F.col(on).isNotNull()).join(known_keys, on, "left")
    unmatched = joined.filter("_known IS NULL").drop("_known")
    if ignore_nulls:
        return unmatched
    return unmatched.filter(~known.filter(F.col(on).isNull()).exists())
