"""Pruning of candidate text pairs by the edit distance of their prefixes.

Removing the same number of trailing characters from two texts never increases their edit distance,
and unrelated texts exceed the edit limit early. The distance matrices of many pairs are computed
bit-parallel, with one bit per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierhouse.llm.arrays import sizes_to_offsets, stable_argsort, find_run_starts
from tierhouse.llm.edits import to_code_points

# These only affect how early a pair is pruned. A pass's depth is its prefix length per allowed edit.
_DEPTHS = (1.55, 2.2)
_SPARE_EDITS = 4
_EDITS_PER_BATCH = 1 << 20
_MIN_PAIRS_PER_BATCH = 64
_LETTER_BITS = 4


class PrefixFilter:
    """Edit distance prefilter over non-empty texts, encoded in a 16-symbol alphabet.

    Mapping several characters to one symbol can only lower a distance, so no match is lost.
    """

    def __init__(self, texts: list[str]):
        codes = to_code_points("".join(texts))
        frequencies = np.zeros(codes.max() + 1, np.int64)
        np.add.at(frequencies, codes, 1)
        distinct_codes = np.flatnonzero(frequencies)
        symbols = np.zeros(len(frequencies), np.uint8)
        symbol_counts = np.zeros(1 << _LETTER_BITS)
        # Balance the symbol frequencies to minimize chance matches.
        for code in distinct_codes[
            np.argsort(-frequencies[distinct_codes], kind="stable")
        ]:
            symbols[code] = symbol_counts.argmin()
            symbol_counts[symbols[code]] += frequencies[code]
        self.lengths = np.array([len(text) for text in texts])
        self.letters = np.pad(symbols[codes], self.lengths.max())
        self.starts = self.lengths.max() + sizes_to_offsets(self.lengths)

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask over text index pairs, false only if the distance exceeds ``max_edits``."""
        length_diff = self.lengths[left] - self.lengths[right]
        longer = np.where(length_diff < 0, right, left)
        shorter = left + right - longer
        length_diff = np.abs(length_diff)
        is_candidate = length_diff <= max_edits
        for depth in _DEPTHS:
            for batch in _batches(np.flatnonzero(is_candidate), max_edits, length_diff):
                is_candidate[batch] = self._fit(
                    longer[batch], shorter[batch], max_edits[batch], depth
                )
        return is_candidate

    def _fit(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        max_edits: np.ndarray,
        depth: float,
    ) -> np.ndarray:
        """Right-align each pair of texts and check that their prefixes are within ``max_edits``."""
        lengths = self.lengths[longer]
        length_diff = lengths - self.lengths[shorter]
        prefix_len = int(min(depth * (max_edits.max() + _SPARE_EDITS), lengths.max()))
        windows = sliding_window_view(self.letters, prefix_len)
        positions = np.arange(prefix_len)[:, None]
        packed = windows[self.starts[shorter] - length_diff] * np.uint8(
            1 << _LETTER_BITS
        )
        packed |= windows[self.starts[longer]]
        packed = packed.T.copy()
        packed[lengths.min() :] *= positions[lengths.min() :] < lengths
        bit_planes = np.array(
            [np.packbits(packed & 1 << bit, 1) for bit in range(2 * _LETTER_BITS)]
        )
        deltas = _diagonal_steps(*np.split(bit_planes, 2), length_diff, max_edits)
        edits = np.unpackbits(deltas, 1, len(longer)).sum(
            0, np.min_scalar_type(prefix_len)
        )
        return length_diff + edits <= max_edits


def _batches(
    pairs: np.ndarray, max_edits: np.ndarray, length_diff: np.ndarray
) -> Iterator[np.ndarray]:
    """Batch pairs with similarly shaped matrices, skipping groups too small to justify the cost."""
    size_classes = (8 * np.log1p(max_edits[pairs], dtype=np.float32)).astype(np.int64)
    order = stable_argsort(size_classes << 32 | length_diff[pairs])
    for group in np.split(pairs[order], find_run_starts(size_classes[order])[1:]):
        num_batches = 1 + (max_edits[group] + _SPARE_EDITS).sum() // _EDITS_PER_BATCH
        if len(group) >= num_batches * _MIN_PAIRS_PER_BATCH:
            yield from np.array_split(group, num_batches)


def _diagonal_steps(
    rows: np.ndarray,
    columns: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return distance increments along the main diagonal, given symbols as (bit, position, pair).

    Adjacent diagonals differ by at most one, which is encoded in two flags: no increase and no
    decrease. Even and odd diagonals advance alternately, so the flags swap after each antidiagonal.
    Cells outside the band reachable within ``max_edits`` are skipped, and so count as matches.
    """
    size = rows.shape[1]
    lower_band = int((max_edits - length_diff).max()) // 2
    upper_band = int((max_edits + length_diff).max()) // 2
    main_diagonal = upper_band + upper_band % 2
    # Distances start at 0 on the diagonal where both texts begin, and increase on either side.
    diagonals = np.arange(
        -main_diagonal, lower_band + 2 + lower_band % 2, dtype=np.int32
    )
    is_increasing = np.packbits(diagonals[:, None] > -length_diff.astype(np.int32), 1)
    no_decrease = np.array([~is_increasing[::2], is_increasing[1::2]])
    no_increase = ~no_decrease
    # Reverse the columns so that the independent cells of an antidiagonal are contiguous.
    columns = columns[:, ::-1].copy()
    deltas = np.empty_like(rows[0])
    for antidiag in range(2 * size - 1):
        start = max(0, antidiag - size + 1, (antidiag - upper_band + 1) // 2)
        end = min(size - 1, antidiag, (antidiag + lower_band) // 2) + 1
        row_slice = slice(start, end)
        col_slice = slice(size - 1 - antidiag + start, size - 1 - antidiag + end)
        increments = rows[0, row_slice] ^ columns[0, col_slice]
        for bit in range(1, _LETTER_BITS):
            increments |= rows[bit, row_slice] ^ columns[bit, col_slice]
        first_diagonal = main_diagonal + 2 * start - antidiag
        sides = [
            (diag % 2, slice(diag // 2, diag // 2 + end - start))
            for diag in (first_diagonal, first_diagonal + 1)
        ]
        flags = [(no_increase[side], no_decrease[side]) for side in sides]
        for _, side_no_decrease in flags:
            increments &= side_no_decrease
        for side_no_increase, side_no_decrease in flags:
            side_no_decrease ^= increments & side_no_increase
            side_no_increase |= increments
        no_increase, no_decrease = no_decrease, no_increase
        if antidiag % 2 == 0:
            deltas[antidiag // 2] = increments[antidiag // 2 - start]
    return deltas
