"""Distributed generation of consecutive, deterministic surrogate keys.

``monotonically_increasing_id`` leaves gaps and depends on partitioning, and an unpartitioned
``row_number`` runs in a single task. Here a row's key depends only on the table's contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.skew import KeyHistogram, compute_key_histogram
from tierhouse.operators.windows import RunningSum, ordered_scan
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import materialize

_COPIES = "_copies"
_HASH = "_hash"
_LAST_KEY = "_last_key"
_SLOT = "_slot"
_TASK = "_task"
_COPIES_PER_CHUNK = 50_000


def surrogate_keys(
    df: DataFrame,
    name: str,
    start: int = 1,
    copies: str | None = None,
    hash_of: Sequence[str] | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Assign consecutive keys from ``start``, ordered by a hash of each row's contents.

    One pass counts the rows per hash slot to compute each slot's key offset. One shuffle then gives
    each task a balanced range of slots to number. ``df`` is evaluated for both.

    Args:
        copies: a column of positive counts. Each row is repeated that many times, one key per copy.
        hash_of: a few columns that are nearly unique together, so the count reads only those.
        cluster_by: a non-null, low-cardinality column, such as a month. Rows are numbered by it
            first and sorted by it within each partition, ready for a partitioned write.
    """
    columns = [column for column in df.columns if column != copies]
    hash_columns = hash_of or columns
    histogram = compute_key_histogram(
        df, hash_columns, weight=copies, section=cluster_by
    )
    slot_offset = histogram.per_slot(
        list(accumulate(histogram.sizes, initial=start - 1))
    )
    regular_df, skewed_df = histogram.split(df) if histogram.crowded else (df, None)

    partitioned = _repartition_by_slot_range(regular_df, histogram).withColumn(
        _SLOT, histogram.slot
    )
    window = Window.partitionBy(*filter(None, [cluster_by]), _TASK, _SLOT)
    window = window.orderBy(F.xxhash64(*hash_columns), *columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    if copies:
        counted = partitioned.withColumn(
            _LAST_KEY, slot_offset + F.sum(copies).over(window)
        )
        numbered = _explode_copies(
            counted.withColumnRenamed(copies, _COPIES), name, spread=False
        )
    else:
        numbered = partitioned.withColumn(
            name, slot_offset + F.row_number().over(window)
        )
    numbered = numbered.select(name, *columns)
    if skewed_df is None:
        return numbered

    # Skewed slots get the same keys from a different plan: collapse duplicates, then explode them.
    counted = materialize(
        skewed_df.groupBy(columns).agg(F.sum(copies or F.lit(1)).alias(_COPIES))
    )
    hashed = counted.withColumns(
        {_SLOT: histogram.slot, _HASH: F.xxhash64(*hash_columns)}
    )
    ranked = ordered_scan(
        hashed, [_SLOT], [_HASH, *columns], **{_LAST_KEY: RunningSum(_COPIES)}
    )
    exploded = _explode_copies(
        ranked.withColumn(_LAST_KEY, slot_offset + F.col(_LAST_KEY)), name, spread=True
    )
    return numbered.union(exploded.select(name, *columns))


def ordered_keys(
    df: DataFrame, name: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign keys from ``start``, sorted by ``order`` and then the other columns, nulls first.

    This takes more shuffles than :func:`surrogate_keys`; use it where key order matters.
    """
    counted = df.groupBy(df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    full_order = [*order, *(column for column in df.columns if column not in order)]
    ranked = ordered_scan(counted, [], full_order, **{_LAST_KEY: RunningSum(_COPIES)})
    shifted = ranked.withColumn(_LAST_KEY, F.col(_LAST_KEY) + (start - 1))
    return _explode_copies(shifted, name, spread=True).select(name, *df.columns)


def get_max_key(df: DataFrame, name: str) -> int:
    """Return the largest key in use, or 0 for an empty table."""
    return df.agg(F.max(name)).first()[0] or 0


def _repartition_by_slot_range(df: DataFrame, census: KeyHistogram) -> DataFrame:
    """Repartition non-skewed rows into contiguous slot ranges with similar row counts."""
    skewed_slots = census.crowded
    sizes = (
        0 if slot in skewed_slots else size
        for slot, size in enumerate(census.sizes[:-1])
    )
    partition_ids = [
        offset // census.fair_share for offset in accumulate(sizes, initial=0)
    ]
    with_partition_id = df.withColumn(_TASK, census.per_slot(partition_ids).cast("int"))
    return with_partition_id.repartitionById(partition_ids[-1] + 1, _TASK)


def _explode_copies(counted: DataFrame, name: str, spread: bool) -> DataFrame:
    """Explode each row into keyed copies, in chunks that are repartitioned if ``spread`` is set."""
    chunk_starts = (
        f"sequence({_LAST_KEY} - {_COPIES} + 1, {_LAST_KEY}, {_COPIES_PER_CHUNK})"
    )
    chunks = counted.withColumn(name, F.expr(f"explode({chunk_starts})"))
    if spread:
        chunks = chunks.repartition(get_shuffle_partitions(counted.sparkSession), name)
    keys = f"sequence({name}, least({name} + {_COPIES_PER_CHUNK - 1}, {_LAST_KEY}))"
    return chunks.withColumn(name, F.expr(f"explode({keys})")).drop(_COPIES, _LAST_KEY)
