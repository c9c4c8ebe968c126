"""Deduplicate repeated word sequences, using a count-min sketch as a prefilter.

The first pass builds a sketch of each partition's windows and merges the sketches by summing them.
Each window is counted under its anchor, which it shares with neighbouring windows. This makes the
sketch several times smaller while still never underestimating. The number of shards scales with the
text size, so the sketch does not saturate as the corpus grows, and shards are shuffled in sparse
form. The second pass groups only the windows with an estimated count of at least two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    Spans,
    PackedTexts,
    coverage_mask,
    mix64,
    sizes_to_offsets,
    rolling_hashes,
    split_batches,
    span_hashes,
    expand_ranges,
)
from tierhouse.llm.documents import attach_findings, select_texts
from tierhouse.llm.repeats import Anchors, flatten, repeated_anchors

SKETCH_DEPTH = 3

_BYTES_PER_WORD = 5
_WINDOW_SCHEMA = "high long, low long, doc_id long, start int"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, sketch_bits: int = 21
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if it has a smaller doc_id, or a smaller start in the same document.
    Windows are evaluated on the original input and compared by 128-bit fingerprints. Each sketch
    shard has ``2 ** sketch_bits`` counters per row. Fewer counters let more windows through the
    prefilter but never change the result.

    Returns one row per document: doc_id, n_words, n_removed, removed (zero-based, end-exclusive
    word index ranges) and text (the remaining words, joined by single spaces).

    Null texts have no words, and no words are removed from texts shorter than a window. Long texts
    are not truncated. Rows with a null id are dropped, rows with the same id count once, and empty
    input returns no rows.
    """
    if window < 1 or not 0 < sketch_bits * SKETCH_DEPTH <= 64:
        raise ValueError("window must be positive and sketch_bits from 1 to 21")
    texts = select_texts(docs)
    estimate_counts = partial(count_min_estimates, bits=sketch_bits)
    candidate_anchors = repeated_anchors(
        texts,
        lambda packed_texts: _TokenizedTexts(packed_texts, window).keyed_anchors(),
        _BYTES_PER_WORD * (window / 4 + 1),
        estimate_counts,
    )
    annotated = attach_findings(texts, candidate_anchors, "suspects", "anchor")

    # Partial aggregation finds the first occurrence per task, so common passages cause no hot keys.
    windows = annotated.mapInArrow(
        partial(_candidate_windows, window=window), _WINDOW_SCHEMA
    )
    earliest = windows.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "start")).alias("at")
    )
    annotated = attach_findings(
        annotated, earliest.select("at.*"), "originals", "start"
    )
    return annotated.mapInArrow(
        partial(_remove_duplicate_windows, window=window), _RESULT_SCHEMA
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """Merge sparse sketches and estimate each key's count as the minimum of its counters.

    Each sketch row is indexed by the next ``bits`` bits of the key, most significant first.
    """
    estimates = np.full(len(keys), np.inf)
    for row in range(SKETCH_DEPTH):
        cells = ((keys << (row * bits)) >> (64 - bits)).astype(np.int64)
        estimates = np.minimum(estimates, np.bincount(cells, counts)[cells])
    return estimates


class _TokenizedTexts:
    """A batch of texts split into words, with a half-window anchor selected for each window."""

    def __init__(self, texts: PackedTexts, window: int):
        anchor_width = (window + 1) // 2
        self.texts, self.words = texts, texts.words()
        self.hashes = self.word_hashes(seed=0)
        self._grams = mix64(rolling_hashes(self.hashes, anchor_width))
        ranks = mix64(self._grams).astype(np.uint32)
        self.anchors = Anchors.choose(ranks, self.words.offsets, window, anchor_width)

    def word_hashes(self, seed: int) -> np.ndarray:
        return span_hashes(self.texts.data, self.words.starts, self.words.ends, seed)

    def keyed_anchors(self) -> tuple[Anchors, np.ndarray]:
        return self.anchors, self._grams[self.anchors.places]

    def windows_of(self, anchor_indices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each window with a listed anchor."""
        rows, indices = self.anchors.numbered(anchor_indices)
        range_starts = self.anchors.firsts[indices]
        range_ids, starts = expand_ranges(
            range_starts, self.anchors.ends[indices] - range_starts
        )
        return rows[range_ids], starts


def _candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batch.drop_null() for batch in batches):
        parsed = _TokenizedTexts(PackedTexts.of(batch["text"]), window)
        rows, starts = parsed.windows_of(batch["suspects"])
        yield pa.record_batch(
            {
                "high": rolling_hashes(parsed.hashes, window)[starts].view(np.int64),
                "low": rolling_hashes(parsed.word_hashes(seed=1), window)[starts].view(
                    np.int64
                ),
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "start": (starts - parsed.words.offsets[rows]).astype(np.int32),
            }
        )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove every candidate window that is not marked as a first occurrence."""
    for batch in split_batches(batches):
        parsed = _TokenizedTexts(PackedTexts.of(batch["text"]), window)
        text_offsets = parsed.words.offsets
        is_duplicate = np.zeros(text_offsets[-1], bool)
        is_duplicate[parsed.windows_of(batch["suspects"])[1]] = True
        rows, original_starts = flatten(batch["originals"])
        is_duplicate[text_offsets[rows] + original_starts.to_numpy()] = False

        starts = np.flatnonzero(is_duplicate)
        removed_mask = coverage_mask(starts, starts + window, len(is_duplicate))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(text_offsets),
                "n_removed": np.diff(sizes_to_offsets(removed_mask)[text_offsets]),
                "removed": Spans.of(removed_mask, text_offsets).to_arrow(text_offsets),
                "text": _join_kept_words(parsed.texts, parsed.words, ~removed_mask),
            }
        )


def _join_kept_words(
    texts: PackedTexts, words: Spans, keep_mask: np.ndarray
) -> pa.Array:
    """Join the words selected by ``keep_mask`` with single spaces, giving one string per text."""
    text_offsets = sizes_to_offsets(keep_mask)[words.offsets]
    leading_spaces = np.ones(text_offsets[-1] + 1, np.int64)
    leading_spaces[text_offsets] = 0
    starts = words.starts[keep_mask] - leading_spaces[:-1]
    segments = texts.cut(starts, words.ends[keep_mask] - starts)
    segments.data[segments.offsets[leading_spaces > 0]] = ord(" ")
    return (
        PackedTexts(segments.data, segments.offsets[text_offsets])
        .to_arrow()
        .view(pa.string())
    )
