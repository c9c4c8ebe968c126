"""Shared prefilter for word- and byte-level deduplication that prunes most text before a shuffle.

Each window selects an *anchor* (a minimizer): a shorter substring determined only by the window's
content. Identical windows therefore have identical anchors, so if an anchor occurs once, none of
its windows is a duplicate. Neighbouring windows usually share an anchor, so there are far fewer
anchors than windows. Anchor counts are sharded by hash and never broadcast, and the number of
shards scales with the text size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    PackedTexts,
    to_list_array,
    mix64,
    find_run_starts,
    split_batches,
    expand_ranges,
)
from tierhouse.session import get_shuffle_partitions

ANCHORS_PER_SHARD = 250_000

_SLICES_PER_TALLY = 32
_NO_POSITION = np.uint32(0xFFFFFFFF)
_TALLY_SCHEMA = "shard long, key array<long>, count array<int>, doc_id array<long>, anchor array<int>"


@dataclass(frozen=True)
class Anchors:
    """Anchor positions in text order, each with the range of window starts that selected it."""

    places: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def choose(
        cls, ranks: np.ndarray, boundaries: np.ndarray, window: int, width: int
    ) -> Anchors:
        """Select each window's lowest-ranked n-gram of length ``width``, the leftmost on ties.

        ``ranks`` holds a 32-bit rank per n-gram. Windows do not cross ``boundaries``.
        """
        minima = (ranks.astype(np.uint64) << 32) | np.arange(
            len(ranks), dtype=np.uint64
        )
        covered, num_ngrams = 1, window - width + 1
        while covered < num_ngrams:
            step = min(covered, num_ngrams - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        selected = np.full(boundaries[-1] + 1, _NO_POSITION)
        selected[: len(minima)] = minima.astype(np.uint32)
        tail_sizes = np.minimum(np.diff(boundaries), window - 1)
        selected[expand_ranges(boundaries[1:] - tail_sizes, tail_sizes)[1]] = (
            _NO_POSITION
        )
        run_starts = find_run_starts(selected)
        runs = np.flatnonzero(selected[run_starts] != _NO_POSITION)
        starts = run_starts[runs]
        positions = selected[starts].astype(np.int64)
        return cls(
            positions, starts, run_starts[runs + 1], np.searchsorted(starts, boundaries)
        )

    def numbered(self, anchor_indices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text anchor indices to text indices and batch-wide anchor indices."""
        rows, values = flatten(anchor_indices)
        return rows, self.offsets[rows] + values.to_numpy()


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into (row indices, elements), treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def shard_count(spark: SparkSession, num_items: float, items_per_shard: int) -> int:
    """Return a shard count high enough to bound shard size and balance the load across tasks."""
    return max(
        math.ceil(num_items / items_per_shard), 3 * get_shuffle_partitions(spark)
    )


def repeated_anchors(
    texts: DataFrame,
    extract_anchors: Callable[[PackedTexts], tuple[Anchors, np.ndarray]],
    bytes_per_anchor: float,
    estimator: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return possibly repeated anchors: doc_id, anchor (index within the document), key and total.

    ``estimator`` receives one shard's keys and counts from all tasks, and must return an upper
    bound on the total count of each entry's key. Tasks pre-aggregate and emit each key once. Its
    other occurrences are known duplicates, so they are spread across shards with key and total set
    to 0 to avoid skew.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = shard_count(
        texts.sparkSession, total_bytes / bytes_per_anchor, ANCHORS_PER_SHARD
    )

    def get_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        anchors, keys = extract_anchors(PackedTexts.of(batch["text"]))
        counts = np.diff(anchors.offsets)
        rows, anchor_indices = expand_ranges(np.zeros_like(counts), counts)
        return keys, batch["doc_id"].to_numpy()[rows], anchor_indices.astype(np.int32)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batched(
            map(get_occurrences, split_batches(batches)), _SLICES_PER_TALLY
        ):
            yield _count_keys_by_shard(*map(np.concatenate, zip(*parts)), num_shards)

    def filter_candidates(shard: pa.Table) -> pa.Table:
        keys, counts, doc_ids, indices = (
            pc.list_flatten(c).to_numpy() for c in shard.columns[1:]
        )
        total = np.where(counts > 0, estimator(keys.view(np.uint64), counts), 0).astype(
            np.int64
        )
        anchors = pa.table(
            {"doc_id": doc_ids, "anchor": indices, "key": keys, "total": total}
        )
        return anchors.filter(total != 1)

    grouped = texts.mapInArrow(count_anchors, _TALLY_SCHEMA).groupBy("shard")
    return grouped.applyInArrow(
        filter_candidates, "doc_id long, anchor int, key long, total long"
    )


def _count_keys_by_shard(
    keys: np.ndarray, doc_ids: np.ndarray, anchor_indices: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    key_order = np.argsort(keys)
    run_starts = find_run_starts(keys[key_order])
    counts = np.zeros(len(keys), np.int32)
    counts[key_order[run_starts]] = np.diff(run_starts, append=len(keys))

    salts = mix64(doc_ids.view(np.uint64)) + (anchor_indices >> 8).astype(np.uint64)
    shard_ids = (
        mix64(np.where(counts > 0, keys, salts)) % np.uint64(num_shards)
    ).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    offsets = np.append(find_run_starts(shard_ids[order]), len(keys))
    keys = np.where(counts > 0, keys.view(np.int64), 0)
    columns = {
        "key": keys,
        "count": counts,
        "doc_id": doc_ids,
        "anchor": anchor_indices,
    }
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[offsets[:-1]]], **list_columns})
