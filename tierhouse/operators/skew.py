"""Skew detection: find keys with too many rows for one task before a shuffle.

Keys are hashed into a fixed number of buckets (*slots*) and rows are counted per slot. Map-side
aggregation keeps that shuffle tiny regardless of key cardinality. A typical slot is a small
fraction of a shuffle partition, so a slot larger than a whole partition must contain a hot key.
Joins, windows and key generation split the rows of such skewed slots across tasks, and use the
regular plan for all other rows. The histogram only affects the plan, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.conform import filter_without_pushdown
from tierhouse.session import get_shuffle_partitions

# Groups of up to this many rows are never worth splitting.
MIN_ROWS_SETTING = "spark.tierhouse.skew.minRows"
DEFAULT_MIN_ROWS = 20_000

_MIN_PARTITIONS = 8

# (slots per shuffle partition, maximum slots), for a whole table and for each section of one.
_TABLE_SLOTS = (16, 1 << 18)
_SECTION_SLOTS = (2, 1 << 13)


@dataclass(frozen=True)
class KeyHistogram:
    """Row counts per slot. ``slot`` is a row's slot; ``fair_share`` is the target rows per task."""

    slot: Column
    sizes: Sequence[int]
    fair_share: int

    @cached_property
    def crowded(self) -> Mapping[int, int]:
        """Salt count per skewed slot, sized so each salt gets about half of ``fair_share``."""
        return {
            slot: math.ceil(2 * size / self.fair_share)
            for slot, size in enumerate(self.sizes)
            if size > self.fair_share
        }

    def per_slot(self, values: Sequence[int]) -> Column:
        """Return a column that indexes ``values`` by each row's slot."""
        values_csv = F.lit(",".join(map(str, values)))
        return F.split(values_csv, ",").cast("array<bigint>")[self.slot]

    def lanes(self) -> Column:
        """Return a column with the salt count for each row's slot, or 1 if it is not skewed."""
        salt_counts = self.crowded
        return self.per_slot(
            [salt_counts.get(slot, 1) for slot in range(len(self.sizes))]
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of non-skewed slots and the rows of skewed slots."""
        num_salts = self.lanes()
        return filter_without_pushdown(df, num_salts == 1), filter_without_pushdown(
            df, num_salts > 1
        )


def compute_key_histogram(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    section: str | None = None,
) -> KeyHistogram:
    """Count ``df``'s rows, or sum ``weight``, per hash slot of ``keys``. Runs one Spark job.

    A slot is the leading bits of the key hash, so slots follow hash order.
    ``section`` names a non-null, low-cardinality column; each of its values gets its own slots.
    """
    spark = df.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), _MIN_PARTITIONS)
    slots_per_partition, max_slots = _SECTION_SLOTS if section else _TABLE_SLOTS
    bits = (min(num_partitions * slots_per_partition, max_slots) - 1).bit_length()
    num_slots = 1 << bits

    slot = F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits)
    size = F.sum(weight) if weight else F.count(F.lit(1))
    section_counts = defaultdict(lambda: [0] * num_slots)
    for value, slot_id, count in (
        df.groupBy(section or F.lit(""), slot).agg(size).collect()
    ):
        section_counts[value][slot_id] = count
    section_values = sorted(section_counts)
    if section and section_values:
        slot += (
            F.array_position(F.lit(section_values), F.col(section)) - 1
        ) * num_slots

    sizes = [count for value in section_values for count in section_counts[value]] or [
        0
    ] * num_slots
    mean_slot_size = max(map(sum, section_counts.values()), default=0) // num_slots
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    rows_per_task = max(sum(sizes) // num_partitions, 2 * mean_slot_size, min_rows, 1)
    return KeyHistogram(slot.cast("int"), sizes, rows_per_task)
