"""Benchmark contamination detection for training data.

Benchmark items are indexed, and each passage of each document is run as a BM25 query. Candidates
are verified by the document's n-gram overlap with the item's question and answer, and by checking
for a long contiguous match. An entry's threshold is a lower bound on the score of any passage with
enough of its n-grams or with one such match, so retrieval has no false negatives for matches that
fit within a passage. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    PackedTexts,
    to_list_array,
    find,
    mix64,
    rolling_hashes,
    find_run_starts,
    span_hashes,
    expand_ranges,
    text_slices,
)
from tierhouse.llm.bm25 import BlockMaxIndex, bm25_weights
from tierhouse.operators.windows import RunningSum, ordered_scan
from tierhouse.sources.scratch import materialize

# Maximum number of words per index entry. Passages use this as their stride and are twice as
# long, so a quoted entry always fits within one passage.
ENTRY_WORDS = 64

_PASSAGES_PER_SEARCH = 512
_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LEAK_FIELDS = ("item_id", "bm25", "overlap", "question_overlap", "answer_overlap")
_LEAKS_SCHEMA = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _LEAK_FIELDS[1:])}>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (item_id, question, answer) and the criteria for detecting leaks.

    An item has leaked if a document contains at least ``min_overlap`` of the word n-grams in its
    question or in its answer, or any ``run_words`` consecutive words of the item, ignoring case
    and punctuation. A question or answer with fewer than ``ngram`` words could match by chance, so
    its overlap is reported but does not count as a leak on its own. Nulls are treated as empty,
    items without an id are ignored, and duplicate items count once.

    Each index is built from at most ``index_bytes`` of items, plus one item, to limit how much is
    collected and broadcast. A larger benchmark is sharded, with one document scan per index.
    """

    items: DataFrame
    ngram: int = 5
    min_overlap: float = 0.5
    index_bytes: int = 8 << 20
    run_words: int = 13

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per leak: doc_id, item_id, bm25, overlap, question_overlap, answer_overlap.

        Each row of ``docs`` is searched independently and in full, regardless of its id. Null or
        empty texts produce no leaks, and neither does an empty benchmark.
        """
        shard_dfs = [
            docs.select("doc_id", F.inline(leaks)) for leaks in self._searches()
        ]
        for shard_df in shard_dfs[1:]:
            shard_dfs[0] = shard_dfs[0].union(shard_df)
        return shard_dfs[0]

    def decontaminate(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that contain a leak, preserving all columns."""
        for shard_index, leaks in enumerate(self._searches()):
            docs = (materialize(docs) if shard_index else docs).filter(
                F.size(leaks) == 0
            )
        return docs

    def _searches(self) -> Iterator[Column]:
        """Yield one column expression per index shard, listing the leaks in each row's text."""
        if self.ngram not in range(1, ENTRY_WORDS + 1) or not 0 < self.min_overlap <= 1:
            raise ValueError(
                f"ngram must be 1 to {ENTRY_WORDS}, and min_overlap a positive share"
            )
        if self.run_words not in range(1, ENTRY_WORDS + 1):
            raise ValueError(f"run_words must be 1 to {ENTRY_WORDS}")
        for items in self._shards():
            yield _search_leaks(
                _BenchmarkMatcher(items, self.ngram, self.min_overlap, self.run_words)
            )

    def _shards(self) -> Iterator[list[Row]]:
        parts = [
            F.coalesce(_to_valid_utf8(name), F.lit(""))
            for name in ("question", "answer")
        ]
        items = self.items.select(F.col("item_id").cast("long"), *parts)
        items = items.toDF("item_id", "question", "answer").dropna().distinct()
        item_bytes = F.octet_length(F.concat("question", "answer")) + 8
        total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
        if total_bytes <= self.index_bytes:
            yield sorted(items.collect())
            return
        cumulative = materialize(
            ordered_scan(items, [], items.columns, upto=RunningSum(item_bytes))
        )
        for start in range(0, total_bytes, self.index_bytes):
            shard = cumulative.filter(
                F.col("upto").between(start + 1, start + self.index_bytes)
            )
            if rows := shard.drop("upto").collect():
                yield sorted(rows)


def _to_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(F.col(name).cast("string"))


def _search_leaks(matcher: _BenchmarkMatcher) -> Column:
    def search_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [matcher.leaks(column[rows]) for rows in text_slices(column)]
        )

    return F.arrow_udf(lambda column: search_batch(column), _LEAKS_SCHEMA)(
        _to_valid_utf8("text")
    )


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into case-folded alphanumeric words and return their hashes and per-text offsets."""
    folded = pc.replace_substring(pc.utf8_lower(column), "ß", "ss")
    texts = PackedTexts.of(
        pc.replace_substring_regex(folded, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    )
    words = texts.words(_WORD_BYTES)
    return span_hashes(texts.data, words.starts, words.ends), words.offsets


class _BenchmarkMatcher:
    """An indexed shard of items. Part ``2 * i`` is item ``i``'s question, ``2 * i + 1`` its answer."""

    def __init__(
        self, items: Sequence[Row], ngram: int, min_overlap: float, run_words: int
    ):
        self._ngram = ngram
        self._min_overlap = min_overlap
        self._run_words = run_words
        self._ids = np.array([item.item_id for item in items], np.int64)
        parts = [part for item in items for part in (item.question, item.answer)]
        self._words, self._offsets = _words(pa.array(parts, pa.string()))

        # Index each part for n-gram overlap, and each whole item for long contiguous matches.
        item_indices, entries, threshold_fns = [], [], []
        for step, width, fn in (
            (1, ngram, self._threshold),
            (2, run_words, self._run_threshold),
        ):
            offsets = self._offsets[::step]
            for i, (begin, end) in enumerate(zip(offsets, offsets[1:])):
                for start in range(begin, end - width + 1, ENTRY_WORDS - width + 1):
                    item_indices.append(i * step // 2)
                    entries.append(self._words[start : min(start + ENTRY_WORDS, end)])
                    threshold_fns.append(fn)
        self._item_of = np.array(item_indices, np.int64)
        self._index = None
        if entries:
            weights = bm25_weights(entries)
            thresholds = [
                fn(words, *pair)
                for fn, words, pair in zip(threshold_fns, entries, weights)
            ]
            self._index = BlockMaxIndex(weights, np.array(thresholds))

    def _threshold(
        self, words: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> float:
        """Split the entry's weight across its n-grams and sum the lowest ``min_overlap`` of them."""
        indices = np.searchsorted(terms, words)
        window = np.ones(self._ngram)
        coverage = np.convolve(np.ones(len(words) - self._ngram + 1), window)
        scores = np.convolve(
            (weights / np.bincount(indices))[indices] / coverage, window, "valid"
        )
        return np.sort(scores)[
            : math.ceil(self._min_overlap * len(scores) - 1e-9)
        ].sum()

    def _run_threshold(
        self, words: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> float:
        """Return the minimum score of any ``run_words`` window, counting repeated words once."""
        runs = np.sort(
            sliding_window_view(np.searchsorted(terms, words), self._run_words)
        )
        return (weights[runs] * (np.diff(runs, prepend=-1) > 0)).sum(axis=1).min()

    def leaks(self, column: pa.Array) -> pa.Array:
        words, offsets = _words(column)
        rows, items, scores = self._retrieve(words, offsets)
        parts = np.stack([2 * items, 2 * items + 1])
        matches, totals = self._count_grams(
            words, offsets, np.tile(rows, 2), parts.ravel(), self._offsets, self._ngram
        )
        matches, totals = matches.reshape(parts.shape), totals.reshape(parts.shape)
        item_offsets = self._offsets[::2]
        run_hits, _ = self._count_grams(
            words, offsets, rows, items, item_offsets, self._run_words
        )

        eligible = np.diff(self._offsets)[parts] >= self._ngram
        overlap = (matches * eligible).sum(axis=0) / np.maximum(
            (totals * eligible).sum(axis=0), 1
        )
        by_part = [
            pa.array(n / np.maximum(total, 1), mask=total == 0)
            for n, total in zip(matches, totals)
        ]
        leaks = pa.StructArray.from_arrays(
            [self._ids[items], scores, overlap, *by_part], _LEAK_FIELDS
        )
        is_leak = (
            eligible & (matches / np.maximum(totals, 1) >= self._min_overlap)
        ).any(axis=0)
        is_leak |= (run_hits > 0) & (np.diff(item_offsets)[items] >= self._run_words)
        leak_offsets = np.searchsorted(rows[is_leak], np.arange(len(offsets)))
        return to_list_array(leaks.filter(is_leak), leak_offsets)

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, item and best passage score for each retrieved (text, item) pair."""
        hits = [(np.zeros(0, np.int64), np.zeros(0))]
        passage_counts = -(-np.diff(offsets) // ENTRY_WORDS)
        rows, passage_indices = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        starts = np.append(offsets[rows] + passage_indices * ENTRY_WORDS, len(words))
        for batch_start in range(
            0, len(rows) if self._index else 0, _PASSAGES_PER_SEARCH
        ):
            bounds = starts[batch_start : batch_start + _PASSAGES_PER_SEARCH + 2]
            positions, terms = self._index.terms(words[bounds[0] : bounds[-1]])
            passage_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[
                positions
            ]
            # Passages overlap, so a word also belongs to the previous passage of the same text.
            shared = (passage_ids > 0) & (
                passage_indices[batch_start + passage_ids] > 0
            )
            queries = np.concatenate([passage_ids, passage_ids[shared] - 1])
            passages, entries, scores = self._index.search(
                queries, np.append(terms, terms[shared])
            )
            hits.append(
                ((rows[batch_start + passages] << 32) | self._item_of[entries], scores)
            )

        pairs, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((-scores, pairs))
        best = order[find_run_starts(pairs[order])]
        return pairs[best] >> 32, pairs[best] & 0xFFFFFFFF, scores[best]

    def _count_grams(
        self, words, offsets, rows, parts, part_offsets, ngram
    ) -> tuple[np.ndarray, ...]:
        """Return each part's matched and total n-gram counts against its paired text.

        A non-empty part shorter than ``ngram`` counts as a single n-gram.
        """
        lengths = np.diff(part_offsets)[parts]
        widths = np.minimum(lengths, ngram)
        matches = np.zeros(len(parts))
        totals = np.where(lengths > 0, lengths - widths + 1, 0)
        for width in np.unique(widths[widths > 0]).tolist():
            selected = np.flatnonzero(widths == width)
            texts = np.unique(rows[selected])
            range_ids, indices = expand_ranges(offsets[texts], np.diff(offsets)[texts])
            # Salt each word hash with its row index so that n-grams do not match across texts.
            text_ngrams = rolling_hashes(
                mix64(words[indices] + texts[range_ids].astype(np.uint64)), width
            )

            range_ids, indices = expand_ranges(
                part_offsets[parts[selected]], lengths[selected]
            )
            salts = rows[selected][range_ids].astype(np.uint64)
            part_ngrams = rolling_hashes(mix64(self._words[indices] + salts), width)
            start_ids = range_ids[: len(part_ngrams)]
            found = find(part_ngrams, np.sort(text_ngrams))[1] & (
                start_ids == range_ids[width - 1 :]
            )
            matches[selected] = np.bincount(start_ids, found, len(selected))
        return matches, totals
