"""Edit distance using Myers' bit-vector algorithm, which delta-encodes each DP matrix column."""

from __future__ import annotations

import re
from itertools import accumulate, zip_longest
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierhouse.llm.arrays import sizes_to_offsets, expand_ranges

_WORDS = re.compile("[^ ]{1,200} ?| ")
_CHUNKS = re.compile(".{1,200}", re.DOTALL)
_STRIP_LENGTH = 64
_ALPHABET_SIZE = 32
# Approximate edits per strip against unrelated text. Only affects the number of strips per round.
_TYPICAL_EDITS = 42
_STRIP_BATCH_SIZE = 8_192
_COLUMN_BATCH_SIZE = 256
_ALL_BITS = np.uint64(2**64 - 1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def within_edits(one: str, other: str, allowed: int) -> bool:
    """Return whether the edit distance between two long texts is at most ``allowed``.

    The common prefix and suffix are trimmed first. Word-by-word and chunk-by-chunk comparisons
    give linear-time upper bounds, so the quadratic algorithm runs only if both exceed ``allowed``.
    """
    for _ in range(2):
        prefix_length = len(commonprefix([one, other]))
        one, other = one[prefix_length:][::-1], other[prefix_length:][::-1]

    def within_limit(pattern: re.Pattern) -> bool:
        pairs = zip_longest(
            pattern.findall(one[::-1]), pattern.findall(other[::-1]), fillvalue=""
        )
        edits = (
            _banded_edit_distance(left, right, allowed)
            for left, right in pairs
            if left != right
        )
        return all(total <= allowed for total in accumulate(edits))

    return (
        within_limit(_WORDS)
        or within_limit(_CHUNKS)
        or _banded_edit_distance(one, other, allowed) <= allowed
    )


def _banded_edit_distance(one: str, other: str, allowed: int) -> int:
    """Return the edit distance if it is at most ``allowed``, otherwise some value above that limit.

    Computes only the diagonal band reachable within the limit, and exits early once it is exceeded.
    """
    code_points = to_code_points(one)
    length_diff = len(one) - len(other)
    if abs(length_diff) > allowed or not other:
        return abs(length_diff)
    # Standard bit-vector notation: vp/vn are the positive/negative vertical deltas, hp the positive
    # horizontal deltas and d0 the zero diagonal deltas.
    top = bottom = vp = vn = top_distance = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(other), _COLUMN_BATCH_SIZE):
        chars = other[start : start + _COLUMN_BATCH_SIZE]
        end = start + len(chars)
        new_top = max(start - (allowed - length_diff) // 2, 0)
        new_bottom = min(end + (allowed + length_diff) // 2, len(one))
        vp |= (1 << new_bottom - top) - (1 << bottom - top)
        top_distance = distance_at(new_top) + len(chars)
        vp, vn, top, bottom = (
            vp >> new_top - top,
            vn >> new_top - top,
            new_top,
            new_bottom,
        )
        band_mask = (1 << bottom - top) - 1
        masks = {
            char: _to_bitmask(code_points[top:bottom] == ord(char))
            for char in set(chars)
        }
        for char in chars:
            eq = masks[char] | vn
            d0 = ((eq & vp) + vp) ^ vp | eq
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            vp = ((vp & d0) << 1 | (d0 | hp) ^ band_mask) & band_mask
            vn = hp & d0 & band_mask
        if end + length_diff >= top and distance_at(end + length_diff) > allowed:
            break
    return distance_at(end + length_diff)


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


class StripFilter:
    """A vectorized edit distance prefilter that splits non-empty texts into 64-character strips.

    Any alignment maps each strip of one text to a nearby substring of the other, so the sum of the
    strips' best-match distances is a lower bound on the edit distance. Rare characters share codes
    with others in a reduced alphabet, which can only lower that bound.
    """

    def __init__(self, texts: list[str]):
        codes = to_code_points(
            "".join([" " * _STRIP_LENGTH, *texts, " " * _STRIP_LENGTH])
        )
        frequencies = np.zeros(codes.max() + 1, np.int64)
        np.add.at(frequencies, codes, 1)
        ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
        self.letters = sliding_window_view(
            (ranks % _ALPHABET_SIZE).astype(np.uint8)[codes], _STRIP_LENGTH
        )
        self.lengths = np.array([len(text) for text in texts])
        self.starts = _STRIP_LENGTH + sizes_to_offsets(self.lengths)
        self.counts = -(-self.lengths // _STRIP_LENGTH)
        self.first_strips = sizes_to_offsets(self.counts)

        # A partial strip uses the high bits of its uint64; the low padding bits match any character.
        text_ids, strip_indices = expand_ranges(np.zeros_like(self.counts), self.counts)
        padding = np.maximum(
            (strip_indices + 1) * _STRIP_LENGTH - self.lengths[text_ids], 0
        )
        self.used = _ALL_BITS << padding.astype(np.uint64)
        self.matches = np.repeat(~self.used, _ALPHABET_SIZE)
        strip_starts = self.starts[text_ids] + strip_indices * _STRIP_LENGTH - padding
        bits = np.uint64(1) << np.arange(_STRIP_LENGTH, dtype=np.uint64)
        for start in range(0, len(text_ids), _STRIP_BATCH_SIZE):
            batch = np.arange(start, min(start + _STRIP_BATCH_SIZE, len(text_ids)))
            cells = batch[:, None] * _ALPHABET_SIZE + self.letters[strip_starts[batch]]
            np.add.at(
                self.matches, cells.ravel(), (bits & self.used[batch, None]).ravel()
            )

    def may_be_within(
        self, one: np.ndarray, other: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return a mask over text index pairs, false only if edit distance exceeds ``allowed``."""
        swap = self.lengths[one] < self.lengths[other]
        one, other = np.where(swap, other, one), np.where(swap, one, other)
        sizes = self.lengths[other]
        counts = self.counts[one]
        length_diff = self.lengths[one] - sizes
        lookbehind = (allowed + length_diff) // 2
        lookahead = (allowed - length_diff) // 2
        budget = np.where(length_diff > allowed, -1, allowed)
        done = np.zeros_like(counts)
        is_first = True
        while len(active := np.flatnonzero((budget >= 0) & (done < counts))):
            step = (
                1
                if is_first
                else np.maximum(budget[active] // _TYPICAL_EDITS + 1, done[active] // 4)
            )
            step = np.minimum(step, counts[active] - done[active])
            range_ids, indices = expand_ranges(done[active], step)
            pairs = active[range_ids]
            starts = np.maximum(indices * _STRIP_LENGTH - lookbehind[pairs], 0)
            ends = np.minimum(
                (indices + 1) * _STRIP_LENGTH + lookahead[pairs], sizes[pairs]
            )
            strips = self.first_strips[one[pairs]] + indices
            is_last = indices + 1 == counts[pairs]
            match_args = (
                strips,
                self.starts[other[pairs]] + starts,
                ends - starts,
                is_last,
            )
            # Batch search ranges of similar length together, then order them by strip.
            order = np.argsort((ends - starts) // 8 * len(self.used) + strips)
            edits = np.empty_like(indices)
            for batch in np.array_split(order, -(-len(order) // _STRIP_BATCH_SIZE)):
                edits[batch] = self._best_matches(
                    *(arg[batch] for arg in match_args), is_first
                )
            budget[active] -= np.add.reduceat(edits, sizes_to_offsets(step)[:-1])
            done[active] += step
            is_first = False
        return budget >= 0

    def _best_matches(
        self,
        strips: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_last: np.ndarray,
        is_first: bool,
    ) -> np.ndarray:
        """Return a lower bound on each strip's edit distance to any substring of its search range.

        The match is anchored to the range's start if ``is_first``, and to its end if ``is_last``.
        """
        vp, mask_offsets = self.used[strips], strips * _ALPHABET_SIZE
        vn, d0, hp = (np.zeros_like(vp) for _ in range(3))
        min_edits = np.bitwise_count(vp).astype(np.int32)
        end_edits = min_edits.copy()
        end_columns = set(np.unique(sizes[is_last]).tolist())
        for column in range(1, sizes.max() + 1):
            if column % _STRIP_LENGTH == 1:
                chars = self.letters[
                    np.minimum(starts + column, len(self.letters)) - 1
                ].T.copy()
            eq = self.matches.take(
                mask_offsets + chars[(column - 1) % _STRIP_LENGTH], mode="clip"
            )
            eq |= vn
            np.bitwise_and(eq, vp, out=d0)
            d0 += vp
            d0 ^= vp
            d0 |= eq
            np.invert(np.bitwise_or(d0, vp, out=hp), out=hp)
            hp |= vn
            hp += hp
            if is_first:
                hp |= np.uint64(1)
            np.bitwise_and(hp, d0, out=vn)
            vp &= d0
            vp += vp
            d0 |= hp
            vp |= np.invert(d0, out=d0)
            edits = (np.bitwise_count(vp) - np.bitwise_count(vn)).view(np.int8)
            edits = edits + np.int32(column) if is_first else edits
            np.minimum(min_edits, edits, out=min_edits)
            if column in end_columns:
                np.copyto(end_edits, edits, where=sizes == column)
        return np.where(is_last, end_edits, min_edits)
