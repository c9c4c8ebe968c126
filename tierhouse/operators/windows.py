"""Window functions that scale to groups of any size.

Spark runs each window partition in one task. :func:`ordered_scan` does the same for non-skewed
groups. Skewed groups and global windows are range-partitioned instead. Each range is processed by
its own task, and its local results are combined with a carry-over value from the other ranges,
which is computed from one partial aggregate per group and range.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.joins import join_null_safe
from tierhouse.operators.skew import compute_key_histogram
from tierhouse.sources.scratch import materialize

_RANGE = "_range"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class Scan(ABC):
    """A single-column window function that can be computed per range partition."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def over(self, row_window: WindowSpec) -> Column:
        """Apply the function to the rows of a single window partition."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one range."""

    @abstractmethod
    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        """Compute a range's carry-over value from its group's partial aggregates."""

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        """Combine the local result and the carry-over value into the group-wide result."""
        return F.coalesce(local_result, carry_over)


class RunningSum(Scan):
    """Cumulative sum up to and including the current row. Summing 1 gives the row number."""

    def over(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(row_window.rowsBetween(_START, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(range_window.rowsBetween(_START, -1))

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        return F.coalesce(local_result + carry_over, local_result, carry_over)


class GroupTotal(Scan):
    """Sum over all rows in the current row's group."""

    def over(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(row_window.rowsBetween(_START, _END))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(range_window.rowsBetween(_START, _END))

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        return carry_over


class Lag(Scan):
    """The previous row's value. Values must be non-null; wrap a nullable column in a struct."""

    def over(self, row_window: WindowSpec) -> Column:
        return F.lag(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        return F.lag(partial_agg).over(range_window)


class Lead(Scan):
    """The next row's value. Values must be non-null; wrap a nullable column in a struct."""

    def over(self, row_window: WindowSpec) -> Column:
        return F.lead(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        return F.lead(partial_agg).over(range_window)


class LastNonNull(Scan):
    """Last non-null value up to and including the current row (forward fill), for as-of joins."""

    def over(self, row_window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            row_window.rowsBetween(_START, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def inherited(self, partial_agg: Column, range_window: WindowSpec) -> Column:
        return F.last(partial_agg, ignorenulls=True).over(
            range_window.rowsBetween(_START, -1)
        )


def ordered_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order``.

    ``order`` must be unique within each group, so aggregate duplicates first. ``df`` is evaluated
    more than once; materialize it if it is expensive to compute.
    """
    if not keys:
        return scan_in_ranges(df, keys, order, scans)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {name: scan.over(window) for name, scan in scans.items()}
    key_histogram = compute_key_histogram(df, keys)
    if not key_histogram.crowded:
        return df.withColumns(window_cols)
    non_skewed_df, skewed_df = key_histogram.split(df)
    return non_skewed_df.withColumns(window_cols).unionByName(
        scan_in_ranges(skewed_df, keys, order, scans)
    )


def scan_in_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Like :func:`ordered_scan`, but skip skew detection. Use for a few known large groups."""
    # Spark resamples the range boundaries for each job, so materialize to keep them stable.
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        _RANGE, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    partition_keys = [_RANGE, *keys]

    sort_key = F.struct(*order)
    partial_aggs_df = partitioned_df.groupBy(partition_keys).agg(
        *(scan.summary(sort_key).alias(f"_{name}") for name, scan in scans.items())
    )
    range_window = Window.partitionBy(*keys).orderBy(_RANGE)
    carry_over_df = partial_aggs_df.withColumns(
        {
            f"_{name}": scan.inherited(F.col(f"_{name}"), range_window)
            for name, scan in scans.items()
        }
    )
    # Without keys there is one row per range, so broadcast. Otherwise materialize for size stats.
    carry_over_df = materialize(carry_over_df) if keys else F.broadcast(carry_over_df)

    row_window = Window.partitionBy(*partition_keys).orderBy(*order)
    result_cols = {
        name: scan.combine(scan.over(row_window), F.col(f"_{name}"))
        for name, scan in scans.items()
    }
    result_df = join_null_safe(
        partitioned_df, carry_over_df, partition_keys
    ).withColumns(result_cols)
    return result_df.drop(_RANGE, *(f"_{name}" for name in scans))


Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return a function that computes the nearest-rank position of percentile ``percent``."""
    return lambda count: F.ceil(count.cast("decimal(20,0)") * percent / 100)


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, **ranks: Rank
) -> DataFrame:
    """Compute exact medians and percentiles per group: the non-null values at 1-based ``ranks``.

    Each rank is a function of the group's value count. Spark's ``percentile`` holds a group's
    distinct values in the memory of one task; this scans a distributed histogram instead.
    """
    histogram_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count())
    )
    return histogram_statistics(materialize(histogram_df), keys, value_col, **ranks)


def histogram_statistics(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, **ranks: Rank
) -> DataFrame:
    """Compute :func:`order_statistics` from a histogram of ``row_count`` per group and value."""
    scans = {"upto": RunningSum("row_count"), "size": GroupTotal("row_count")}
    cumulative_df = ordered_scan(histogram_df, keys, [value_col], **scans)
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("upto") >= rank(F.col("size")), F.col(value_col))).alias(
                name
            )
            for name, rank in ranks.items()
        )
    )
