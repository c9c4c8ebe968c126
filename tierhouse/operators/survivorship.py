"""Deduplication and survivorship rules for rows that share a key.

Every operator here reduces rows map-side before the shuffle, so a hot key costs no more than any
other. Ties are broken deterministically, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierhouse.functions.text import folded

Order = Sequence[Column | str]


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_columns = [
        (F.col(column) if isinstance(column, str) else column).alias(f"_order_{index}")
        for index, column in enumerate(order)
    ]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*sort_columns, *value_columns)).alias("_row")
    )
    return selected.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order = ()) -> DataFrame:
    """Return the first row per key, sorted by ``order`` and then the other columns, nulls first."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Order = ()) -> DataFrame:
    """Return the last row per key, sorted by ``order`` and then the other columns, nulls first."""
    return _select_row_per_key(df, keys, order, F.max)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark trims each group to ``limit`` rows in every task before the shuffle, provided that
    ``limit`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def deduplicate_normalized(df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring case and surrounding spaces, keeping the one that sorts first."""
    dedup_keys = [
        (
            folded(field.name)
            if isinstance(field.dataType, StringType)
            else F.col(field.name)
        )
        for field in df.schema
    ]
    return (
        df.groupBy(dedup_keys)
        .agg(F.min(F.struct(*df.columns)).alias("_row"))
        .select("_row.*")
    )


def most_frequent_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent variant of ``columns`` per key, ignoring case and surrounding spaces.

    Ties go to the smallest normalized variant, returned in the original spelling that sorts first.
    Adds ``winning_rows``, ``total_rows`` and the number of ``variants``.
    """
    variant = F.struct(*(folded(name).alias(name) for name in columns)).alias("variant")
    variant_counts = df.groupBy(*keys, variant).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*columns)).alias("spelling")
    )
    most_frequent = variant_counts.groupBy(*keys).agg(
        F.min_by("spelling", F.struct(-F.col("rows"), "variant")).alias("winner"),
        F.max("rows").alias("winning_rows"),
        F.sum("rows").alias("total_rows"),
        F.count(F.lit(1)).alias("variants"),
    )
    return most_frequent.select(
        *keys, "winner.*", "winning_rows", "total_rows", "variants"
    )
