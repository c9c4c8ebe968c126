"""Cubes and rollups with exact distinct counts.

Spark's ``cube`` copies every row once per grouping set and once more per distinct count before it
shuffles: 48 copies for four attributes and two counts. Here no fact row is copied per level. Each
(id, cell) pair is flagged with the levels at which it is the first occurrence of its id, and those
flags are summed like any other additive measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A row's level flags must fit in a 64-bit mask.
MAX_ATTRIBUTES = 6


def cube_levels(attributes: Sequence[str]) -> list[int]:
    """Return the grouping ids of all subsets of the attributes."""
    return list(range(1 << len(attributes)))


def rollup_levels(attributes: Sequence[str]) -> list[int]:
    """Return the grouping ids of a hierarchy, from its finest level to the grand total."""
    return [(1 << num_excluded) - 1 for num_excluded in range(len(attributes) + 1)]


def expand_grouping_sets(
    df: DataFrame, attributes: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Repeat each row per level, adding ``grouping_id`` and setting excluded attributes to null.

    As in SQL, a set bit excludes an attribute, and the first attribute has the highest bit.
    """
    masked = {
        name: F.expr(f"if(bit_get(grouping_id, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(attributes))
    }
    grouping_ids = F.expr(f"explode(array({', '.join(map(str, levels))}))")
    return df.withColumn("grouping_id", grouping_ids).withColumns(masked)


def subtotals(
    df: DataFrame,
    attributes: Sequence[str],
    levels: Sequence[int],
    sums: Mapping[str, Column | str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts for every group at each level.

    The counted columns must share a type. A hot id is pre-aggregated to one row per cell before
    the shuffle by id, so it never has more rows than the result.
    """
    if len(attributes) > MAX_ATTRIBUTES:
        raise ValueError(f"Subtotals take {MAX_ATTRIBUTES} attributes at most")
    totals = [F.sum(value).alias(name) for name, value in sums.items()]
    sum_types = {field.name: field.dataType for field in df.agg(*totals).schema}
    sum_exprs = [F.sum(name).cast(sum_types[name]).alias(name) for name in sums]

    # Aggregate the sums with the first count's ids, so the input is read and joined only once.
    ids = F.posexplode(F.array(*distinct_counts.values())).alias("_measure", "_id")
    exploded = df.select(
        *attributes, ids, *(_to_column(v).alias(name) for name, v in sums.items())
    )
    id_totals = exploded.groupBy(*attributes, "_measure", "_id").agg(
        *(F.expr(f"sum({name}) FILTER (WHERE _measure = 0) AS {name}") for name in sums)
    )
    partial_totals = (
        _flag_first_occurrences(id_totals, attributes, levels)
        .groupBy(*attributes, "_measure", "_first_at")
        .agg(F.count("_id").alias("_ids"), *sum_exprs)
    )
    count_exprs = (
        F.expr(
            f"sum(if(_measure = {index}, _ids * bit_get(_first_at, grouping_id), 0)) AS {name}"
        )
        for index, name in enumerate(distinct_counts)
    )
    cells = expand_grouping_sets(partial_totals, attributes, levels)
    return cells.groupBy("grouping_id", *attributes).agg(*sum_exprs, *count_exprs)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _flag_first_occurrences(
    df: DataFrame, attributes: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Add the ``_first_at`` bitmask: one bit per level, set on an id's first row in each group.

    Sorting an id's rows covers all levels that group by a prefix of the sort order: a rollup needs
    one sort, and a cube of four attributes needs six. All sorts share one shuffle.
    """
    bits = {name: 1 << bit for bit, name in enumerate(reversed(attributes))}
    remaining_levels = set(levels)

    def get_covered_levels(order: Sequence[str]) -> dict[int, Sequence[str]]:
        prefixes = (
            (sum(map(bits.get, order[n:])), order[:n]) for n in range(len(order) + 1)
        )
        return {
            level: prefix for level, prefix in prefixes if level in remaining_levels
        }

    lag_columns, flags = {}, []
    while remaining_levels:
        order = max(
            permutations(attributes),
            key=lambda candidate: len(get_covered_levels(candidate)),
        )
        lag_name = f"_before_{len(lag_columns)}"
        window = Window.partitionBy("_id", "_measure").orderBy(*order)
        lag_columns[lag_name] = F.lag(F.struct(*attributes)).over(window)
        for level, prefix in get_covered_levels(order).items():
            same_group = [
                f"{lag_name} IS NOT NULL",
                *(f"{lag_name}.{name} <=> {name}" for name in prefix),
            ]
            flags.append(f"if({' AND '.join(same_group)}, 0, shiftleft(1L, {level}))")
            remaining_levels.remove(level)
    return df.withColumns(lag_columns).withColumn(
        "_first_at", F.expr(" | ".join(flags))
    )
