"""A BM25 inverted index for batched queries using block-max WAND (Ding and Suel, 2011).

A search returns every entry that meets its threshold, so there is no top-k heap to raise the
threshold during traversal. Pruning is therefore independent of traversal order, and each step is
vectorized across the query batch: pivot selection, block skipping and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tierhouse.llm.arrays import (
    distinct,
    find,
    sizes_to_offsets,
    find_run_starts,
    expand_ranges,
)

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 8

# Maximum fraction of a threshold that the posting lists before a query's pivot may contribute.
_PIVOT = 0.4
_SCORE_THRESHOLD = 1 - 1e-9


def bm25_weights(entries: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct words and their BM25 weights for each sequence of word hashes."""
    freqs = [np.unique(words, return_counts=True) for words in entries]
    terms, doc_freqs = np.unique(
        np.concatenate([pair[0] for pair in freqs]), return_counts=True
    )
    idf = np.log1p((len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    lengths = np.array([len(words) for words in entries])
    length_norms = K1 * (1 - B + B * lengths / lengths.mean())
    return [
        (
            words,
            idf[np.searchsorted(terms, words)]
            * counts
            * (K1 + 1)
            / (counts + length_norm),
        )
        for (words, counts), length_norm in zip(freqs, length_norms)
    ]


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive entries, with a maximum impact per block.

    An impact is a BM25 weight divided by its entry's threshold. Term ids are assigned in order of
    maximum impact, so sorting a query's terms puts its lowest-impact posting lists first.
    """

    def __init__(
        self, weights: Sequence[tuple[np.ndarray, np.ndarray]], thresholds: np.ndarray
    ):
        sizes = [len(words) for words, _ in weights]
        words, impacts = map(np.concatenate, zip(*weights))
        entries = np.repeat(np.arange(len(sizes)), sizes)
        impacts = impacts / thresholds[entries]
        self._thresholds = thresholds

        self._words, word_ids = np.unique(words, return_inverse=True)
        max_impacts = np.zeros(len(self._words))
        np.maximum.at(max_impacts, word_ids, impacts)
        self._terms = np.argsort(np.argsort(max_impacts))
        self._list_max = np.sort(max_impacts)
        terms = self._terms[word_ids]
        self._entry_offsets = sizes_to_offsets(sizes)
        self._entry_terms = terms
        self._entry_impacts = impacts

        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        self._impacts = impacts[term_order]
        block_ids, self._places_in_block = np.divmod(entries[term_order], BLOCK_ENTRIES)
        starts = find_run_starts((terms << 32) | block_ids)
        self._block_numbers = block_ids[starts]
        self._block_count = -(-len(sizes) // BLOCK_ENTRIES)
        self._block_max = np.maximum.reduceat(self._impacts, starts)
        self._block_offsets = np.append(starts, len(terms))
        self._list_offsets = np.append(find_run_starts(terms[starts]), len(starts))

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the word hashes that are in the index."""
        # Dictionary-encode so that repeated words are looked up only once.
        encoded = pa.array(words).dictionary_encode()
        indices, is_indexed = find(encoded.dictionary.to_numpy(), self._words)
        terms = np.where(is_indexed, self._terms[indices], -1)[
            encoded.indices.to_numpy()
        ]
        positions = np.flatnonzero(terms >= 0)
        return positions, terms[positions]

    def search(self, queries: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query, entry and BM25 score of each match that meets the entry's threshold.

        ``queries`` and ``terms`` are parallel arrays of small integer query ids and their term ids.
        """
        query_terms = distinct((queries << 32) | terms)
        queries = query_terms >> 32
        terms = query_terms & 0xFFFFFFFF

        # Skip the posting lists before the pivot: they cannot reach a threshold on their own.
        starts = find_run_starts(queries)
        bounds = self._list_max[terms]
        cumulative = np.cumsum(bounds)
        cumulative -= np.repeat(
            (cumulative - bounds)[starts], np.diff(starts, append=len(queries))
        )
        skipped = cumulative <= _PIVOT
        min_scores = _SCORE_THRESHOLD - np.bincount(queries, bounds * skipped)

        candidates, entries = self._candidates(
            queries[~skipped], terms[~skipped], min_scores
        )
        normalized = self._shares(queries, terms, candidates, entries)
        hits = normalized >= _SCORE_THRESHOLD
        return (
            candidates[hits],
            entries[hits],
            (normalized * self._thresholds[entries])[hits],
        )

    def _candidates(self, queries, terms, min_scores) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, entry) pairs whose summed impacts meet the query's minimum score."""
        # Prune (query, block) cells whose block-max upper bound is below the minimum score.
        cells, blocks = _expand_groups(
            queries * self._block_count, terms, self._list_offsets
        )
        cells += self._block_numbers[blocks]
        min_scores = np.repeat(min_scores, self._block_count)
        active = (
            np.bincount(cells, self._block_max[blocks], len(min_scores)) >= min_scores
        )
        to_scan = np.flatnonzero(active[cells])
        active = np.flatnonzero(active)

        # Use one accumulator per entry in each remaining block to avoid sorting its postings.
        bases = np.zeros(len(min_scores), np.int64)
        bases[active] = np.arange(len(active)) * BLOCK_ENTRIES
        slots, postings = _expand_groups(
            bases[cells[to_scan]], blocks[to_scan], self._block_offsets
        )
        slots += self._places_in_block[postings]
        scores = np.bincount(
            slots, self._impacts[postings], len(active) * BLOCK_ENTRIES
        )
        rows, slots = np.nonzero(
            scores.reshape(-1, BLOCK_ENTRIES) >= min_scores[active, None]
        )
        queries, block_ids = np.divmod(active[rows], self._block_count)
        return queries, block_ids * BLOCK_ENTRIES + slots

    def _shares(self, queries, terms, candidates, entries) -> np.ndarray:
        """Return each candidate pair's full score, normalized by its entry's threshold."""
        # The query-term mask has a column per term in this batch, plus column 0 for all others.
        batch_terms = distinct(terms)
        columns = np.zeros(len(self._words), np.int64)
        width = len(batch_terms) + 1
        columns[batch_terms] = np.arange(1, width)
        term_mask = np.zeros((queries.max(initial=0) + 1) * width, bool)
        term_mask[queries * width + columns[terms]] = True

        pair_ids, positions = _expand_groups(
            np.arange(len(entries)), entries, self._entry_offsets
        )
        in_query = term_mask[
            (candidates * width)[pair_ids] + columns[self._entry_terms[positions]]
        ]
        return np.bincount(pair_ids, self._entry_impacts[positions] * in_query)


def _expand_groups(labels: np.ndarray, groups: np.ndarray, offsets: np.ndarray):
    """Expand groups into (labels, member indices), repeating each group's label per member."""
    starts = offsets[groups]
    range_ids, members = expand_ranges(starts, offsets[1:][groups] - starts)
    return labels[range_ids], members
