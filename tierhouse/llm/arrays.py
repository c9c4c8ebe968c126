"""Vectorized text utilities on flat numpy arrays, for processing batches without per-word loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text is processed in slices of about this size to bound the memory used by intermediate arrays.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of total size at most ``limit``, excluding each slice's last item."""
    bounds = [
        *find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Uses a faster plain sort when each value and its index can be packed into one int64.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> 63 - index_bits:
        return np.argsort(values, kind="stable")
    packed = np.left_shift(values, index_bits, dtype=np.int64)
    packed |= np.arange(len(values))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def find(
    targets: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning each target's index and whether it was found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` unsigned values, by doubling."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    right_width = 1 if width % 2 else width // 2
    left = rolling_hashes(values, width - right_width)
    right = values if width % 2 else left
    factor = values.dtype.type(
        pow(_HASH_MULTIPLIER, right_width, 1 << 8 * values.itemsize)
    )
    return left[:-right_width] * factor + right[width - right_width :]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0):
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    span_ids, chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    positions = starts[span_ids] + (chunk_indices << 3)
    remaining_bytes = (ends[span_ids] - positions).astype(np.uint64)
    values = uint64_view[positions] << ((8 - np.minimum(remaining_bytes, 8)) << 3)
    keys = remaining_bytes * np.uint64(pow(_HASH_MULTIPLIER, seed + 1, 1 << 64))
    return np.add.reduceat(mix64(values ^ keys), sizes_to_offsets(chunk_counts)[:-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Spans:
    """Sorted half-open ranges. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
        """Build spans from the maximal runs of true values, splitting at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[text_offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, text_offsets))

    def to_arrow(self, text_offsets: np.ndarray) -> pa.ListArray:
        """Return a list of (start, end) structs per text, relative to the start of that text."""
        base = np.repeat(text_offsets[:-1], np.diff(self.offsets))
        spans = pa.StructArray.from_arrays(
            [self.starts - base, self.ends - base], ["start", "end"]
        )
        return to_list_array(spans, self.offsets)


@dataclass(frozen=True)
class PackedTexts:
    """Texts concatenated in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> PackedTexts:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(65) < 26).view(np.uint8)
        return PackedTexts(self.data + is_upper * np.uint8(32), self.offsets)

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Spans:
        """Tokenize into runs of bytes for which the lookup table ``word_bytes`` is true."""
        return Spans.of(word_bytes.take(self.data), self.offsets)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> PackedTexts:
        """Extract each byte range as a separate text."""
        return PackedTexts(
            self.data[expand_ranges(starts, sizes)[1]], sizes_to_offsets(sizes)
        )


def text_slices(column: pa.Array) -> Iterator[slice]:
    """Split rows into slices of at most ``SLICE_BYTES``, excluding each slice's last text."""
    starts = PackedTexts.of(column).offsets[:-1]
    bounds = [*find_run_starts(starts // SLICE_BYTES).tolist(), len(column)]
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch], text_column: str = "text"):
    """Split record batches so that each has about ``SLICE_BYTES`` of data in ``text_column``."""
    for batch in batches:
        for row_slice in text_slices(batch[text_column]):
            yield batch[row_slice]
