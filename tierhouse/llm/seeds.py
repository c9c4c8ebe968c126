"""Select seeds: character n-grams used as blocking keys for edit-distance matching.

A few edits leave long substrings intact and shift them by at most the number of edits. Seeds are as
wide as the similarity threshold allows, so that few unrelated texts share one. Long texts sample
their seeds by hash, so that both texts of a pair select the same ones. Sampling hashes every
n-gram, so it runs once and the result is stored as a bitmap with one bit per character.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    stable_argsort,
    find_run_starts,
    slice_by_size,
    expand_ranges,
)
from tierhouse.llm.edits import to_code_points

# Average number of seeds sampled per text and width. Sampling fewer would require narrower seeds.
SEEDS = 64
BUCKET_BITS = 40

_MAX_WIDTH = 24
_LISTED_LENGTHS = 512
# Hashing makes many passes over the characters, so each chunk should fit in the CPU cache.
_HASHED_AT_ONCE = 1 << 14
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar texts, given the longer one's ``length``."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


@dataclass(frozen=True)
class Seeding:
    """Rules for selecting seeds and deciding whether a shared seed yields a candidate pair."""

    min_similarity: float
    widths: np.ndarray
    count: float

    def allowed(self, lengths: np.ndarray) -> np.ndarray:
        """Compute ``allowed_edits`` for a NumPy array of lengths."""
        return (lengths * (1 - self.min_similarity) + 1e-9).astype(lengths.dtype)

    def marks(self, texts: list[str]) -> list[bytes]:
        """Return a seed start bitmap for each width from 1, over concatenated non-empty texts."""
        lengths = np.array([len(text) for text in texts])
        starts = sizes_to_offsets(lengths)
        masks = defaultdict(lambda: np.zeros(starts[-1], bool))
        for chunk in slice_by_size(lengths, _HASHED_AT_ONCE):
            for width, positions in self._pick(texts[chunk]):
                masks[width][starts[chunk.start] + positions] = True
        bitmaps = {width: np.packbits(mask).tobytes() for width, mask in masks.items()}
        return [bitmaps.get(width, b"") for width in range(1, max(bitmaps) + 1)]

    def _pick(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the first and last position of every seed sampled from each text.

        Positions are offsets into the concatenated texts.
        """
        codes = to_code_points("".join(texts) + "\0" * _MAX_WIDTH)
        lengths = np.array([len(text) for text in texts])
        starts = sizes_to_offsets(lengths)[:-1]
        # A pair is matched using the seed width of its longer text.
        max_lengths = (lengths / self.min_similarity + 1e-6).astype(np.int64)
        min_widths, max_widths = self.widths.take(
            [lengths - 1, max_lengths - 1], mode="clip"
        )
        for width in range(min_widths.min(), max_widths.max() + 1):
            num_ngrams = np.maximum(lengths - width + 1, 0) * (
                (min_widths <= width) & (width <= max_widths)
            )
            text_ids, positions = expand_ranges(starts, num_ngrams)
            hashes = (
                _run_hashes(codes, width)[positions].view(np.int64)
                & (1 << BUCKET_BITS) - 1
            )
            keys = text_ids << BUCKET_BITS | hashes
            num_distinct = np.bincount(
                distinct(keys) >> BUCKET_BITS, minlength=len(texts)
            )
            thresholds = self.count * (1 << BUCKET_BITS) / np.maximum(num_distinct, 1)
            sampled = np.flatnonzero(hashes < np.repeat(thresholds, num_ngrams))
            sampled = sampled[stable_argsort(keys[sampled])]
            run_starts = find_run_starts(keys[sampled])
            first = np.minimum.reduceat(sampled, run_starts)
            last = np.maximum.reduceat(sampled, run_starts)
            yield width, positions[[first, last]]

    def may_align(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether seed positions and text lengths are compatible with the allowed edits.

        Each input has three rows: first seed position, last seed position and text length.
        """
        (left_first, left_last, left_len), (right_first, right_last, right_len) = (
            left,
            right,
        )
        max_edits = self.allowed(np.maximum(left_len, right_len))
        length_diff = left_len - right_len
        # Moving a seed by ``shift`` takes |shift| edits before it and |length_diff - shift| after.
        return (
            (np.abs(length_diff) <= max_edits)
            & (2 * (left_first - right_last) <= length_diff + max_edits)
            & (2 * (left_last - right_first) >= length_diff - max_edits)
        )


def marked_seeds(
    texts: list[str], bitmaps: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of seeds as (hash buckets, rows of text index, first and last position)."""
    codes = to_code_points("".join(texts))
    starts = sizes_to_offsets([len(text) for text in texts])
    for width, bitmap in enumerate(bitmaps, start=1):
        all_positions = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        boundaries = np.searchsorted(all_positions, starts)
        counts = np.diff(boundaries)
        for chunk in slice_by_size(counts, _HASHED_AT_ONCE):
            text_ids = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            positions = all_positions[boundaries[chunk.start] : boundaries[chunk.stop]]
            hashes = np.full(len(positions), width, np.uint64)
            for offset in range(width):
                hashes *= _P1
                hashes += codes[offset:].take(positions)
            buckets = (mix64(hashes) >> 64 - BUCKET_BITS).view(np.int64)
            keys = text_ids - chunk.start << BUCKET_BITS | buckets
            order = stable_argsort(keys)
            run_starts = find_run_starts(keys[order])
            first = order[run_starts]
            last = order[np.roll(run_starts, -1) - 1]
            positions = positions - starts[text_ids]
            yield buckets[first], np.array(
                [text_ids[first], positions[first], positions[last]], np.int32
            )


def widest_seeds(min_similarity: float, max_miss: float) -> Seeding:
    """Return the seeding with the widest seeds whose false negative rate is within ``max_miss``.

    Two texts at the similarity threshold, with randomly placed edits, share no seed with
    probability at most ``max_miss``. At 0, all similar texts share a seed wherever the edits are.
    """
    widths = np.array(_widths(min_similarity, max_miss))
    return Seeding(min_similarity, widths, SEEDS if max_miss else math.inf)


def _run_hashes(codes: np.ndarray, width: int, seed: int = 42) -> np.ndarray:
    """Compute the XXH64 of every n-gram of ``width`` characters, encoded as big-endian UTF-32."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    words = codes.byteswap().astype(np.uint64)
    count = len(codes) - width + 1
    lanes = (words[:-1] | words[1:] << 32) * _P2
    stripes_end = width // 8 * 8
    hashes = np.full(count, seed + _P5, np.uint64)
    if stripes_end:
        accs = [(seed + initial) % 2**64 for initial in (_P1 + _P2, _P2, 0, -_P1)]
        for i in range(0, stripes_end, 2):
            accs[i // 2 % 4] = (
                rotate_left(lanes[i : i + count] + accs[i // 2 % 4], 31) * _P1
            )
        hashes = sum(map(rotate_left, accs, (1, 7, 12, 18)))
        for acc in accs:
            hashes = (hashes ^ rotate_left(acc * _P2, 31) * _P1) * _P1 + _P4
    hashes += 4 * width
    for i in range(stripes_end, width - 1, 2):
        hashes = (
            rotate_left(hashes ^ rotate_left(lanes[i : i + count], 31) * _P1, 27) * _P1
            + _P4
        )
    if width % 2:
        hashes = rotate_left(hashes ^ words[width - 1 :] * _P1, 23) * _P2 + _P3
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


@cache
def _widths(min_similarity: float, max_miss: float) -> list[int]:
    """Return non-decreasing seed widths for lengths from 1. The last covers all longer texts."""
    widths, width = [], _MAX_WIDTH
    for length in (10_000, *range(_LISTED_LENGTHS, 0, -1)):
        edits = math.floor(length * (1 - min_similarity) + 1e-9)
        width = min(width, length - edits if max_miss else length // (edits + 1))
        while (
            max_miss
            and width > 1
            and _miss_probability(length, edits, width) > max_miss
        ):
            width -= 1
        widths.append(width)
    return widths[::-1][:_LISTED_LENGTHS]


def _miss_probability(length: int, edits: int, width: int) -> float:
    """Return the probability that randomly placed edits leave no sampled seed intact.

    The edits split the remaining characters into ``edits + 1`` gaps. A convolution sums over all
    possible splits. Its geometric weights cancel out and are only there for numerical stability.
    """
    gaps = np.arange(16 * length if length < SEEDS else 1 << (4 * length).bit_length())
    weights = ((length - edits) / (length + 1)) ** gaps * (gaps <= length - edits)
    weights /= weights.sum()
    no_seed_probs = max(1 - SEEDS / (length - width + 1), 0) ** np.maximum(
        gaps - width + 1, 0
    )
    sums = np.fft.irfft(np.fft.rfft([weights * no_seed_probs, weights]) ** (edits + 1))
    return sums[0, length - edits] / sums[1, length - edits]
