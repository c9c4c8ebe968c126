"""Remove duplicate byte substrings using a suffix order built by prefix-free parsing.

A rolling hash selects *triggers*, which split the texts into phrases (Boucher et al., 2019). Each
corpus suffix is a phrase suffix, up to the end of the next trigger, followed by a suffix of the
parse. No phrase suffix is a prefix of another, so sorting the dictionary of distinct phrases and
the suffixes of the parse is enough to group equal corpus suffixes, without sorting the corpus
suffixes byte by byte.

Three changes adapt the algorithm to distributed execution and to duplicates of a given length:

* Equal phrase suffixes end in the same trigger, so phrases are sharded by trigger and each shard is
  sorted independently. Phrases whose trigger occurs once have no duplicates and are not shuffled.
* Suffixes are compared only up to the minimum duplicate length. If a window of that length has no
  trigger, its minimum hash serves as one, which bounds the phrase length.
* A skewed trigger, too frequent for one shard, is sorted and deduplicated within each task first.
  Its remaining suffixes are then sharded individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.arrays import (
    Spans,
    PackedTexts,
    coverage_mask,
    find,
    mix64,
    sizes_to_offsets,
    rolling_hashes,
    find_run_starts,
    split_batches,
    span_hashes,
)
from tierhouse.llm.documents import attach_findings, select_texts
from tierhouse.llm.repeats import Anchors, flatten, repeated_anchors, shard_count
from tierhouse.sources.scratch import materialize_with_metrics

PHRASES_PER_SHARD = 50_000

# A trigger with up to this many occurrences is never worth splitting across shards.
_SMALL_SORT_THRESHOLD = 1_000
_PHRASE_SCHEMA = "shard long, doc_id long, start long, lead int, context binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document; occurrences may overlap. Substrings never span documents and are compared byte by
    byte against the original input.

    Returns one row per document: doc_id, n_bytes, n_removed, removed (the maximal removed ranges,
    zero-based, end exclusive) and kept (the remaining bytes; a multibyte character may be split).

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Long texts are
    read in full. Rows with a null id are dropped, rows with the same id count once, and empty input
    returns no rows.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    parser = PrefixFreeParser(
        min_length, max(min_length // 3, 1), max(min_length // 2, 2)
    )
    texts = select_texts(docs)
    candidates = repeated_anchors(
        texts, parser.keyed_triggers, min_length / 4, _exact_totals
    )
    candidates = candidates.withColumn(
        "key", F.when(F.col("total") > _SMALL_SORT_THRESHOLD, F.col("key"))
    )
    candidates, metrics = materialize_with_metrics(candidates, row_count())

    # Each skewed trigger exceeds the average shard size, so there are fewer of them than shards.
    shards = shard_count(docs.sparkSession, metrics["row_count"], PHRASES_PER_SHARD)
    skewed_keys = candidates.filter(
        F.col("total") > max(metrics["row_count"] // shards, _SMALL_SORT_THRESHOLD)
    )
    skewed_keys = np.array(
        [row.key for row in skewed_keys.select("key").distinct().collect()], np.int64
    )

    annotated = attach_findings(texts, candidates, "suspects", "anchor")
    assign_shards = partial(
        _shard_phrases, parser, shards, np.sort(skewed_keys.view(np.uint64))
    )
    phrases = (
        annotated.mapInArrow(assign_shards, _PHRASE_SCHEMA)
        .repartition("shard")
        .groupBy("shard", "lead", "context")
        .agg(F.min(F.struct("doc_id", "start")).alias("at"))
        .select("shard", "at.*", "lead", "context")
    )
    first_occurrences = phrases.groupBy("shard").applyInArrow(
        lambda shard: _first_occurrence_ranges(parser, shard),
        "doc_id long, start long, end long",
    )
    annotated = attach_findings(
        annotated, first_occurrences, "originals", F.struct("start", "end")
    )
    return annotated.mapInArrow(
        partial(_remove_duplicate_substrings, parser), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Split texts into phrases at ``width``-byte triggers, sampled at a rate of 1 in ``spacing``.

    Each phrase in the parse is a row of doc_id, start, context and lead. The context spans from the
    phrase's first suffix to ``depth`` bytes past the start of its last suffix, and ``lead`` is the
    byte offset of the closing trigger within the context.
    """

    depth: int
    width: int
    spacing: int

    def triggers(self, texts: PackedTexts) -> Anchors:
        """Return each phrase's closing trigger and its suffixes of at least ``depth`` bytes."""
        byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
        hashes = rolling_hashes(byte_hashes.take(texts.data), self.width)
        # All triggers tie for the lowest rank, so each suffix selects its leftmost trigger.
        ranks = np.maximum(hashes, np.uint32(2**32 // self.spacing))
        return Anchors.choose(ranks, texts.offsets, self.depth, self.width)

    def keyed_triggers(self, texts: PackedTexts) -> tuple[Anchors, np.ndarray]:
        """Return the result of :meth:`triggers` and a 64-bit hash of each trigger."""
        triggers = self.triggers(texts)
        return triggers, span_hashes(
            texts.data, triggers.places, triggers.places + self.width
        )

    def originals(self, phrases: pa.RecordBatch) -> np.ndarray:
        """Return a mask, indexed by phrase and offset, of the first occurrence of each suffix."""
        contexts = PackedTexts.of(phrases["context"])
        leads = phrases["lead"].to_numpy()
        sizes = np.diff(contexts.offsets)
        trigger_ends = contexts.offsets[:-1] + leads + self.width
        max_lead = self.depth - self.width

        # Dictionary suffix array: sorting the distinct reversed phrases also sorts the suffixes of
        # each length, and the longest common prefix (LCP) of adjacent entries identifies equal ones.
        reversed_phrases = contexts.data[::-1], len(contexts.data) - trigger_ends
        dict_rank, dict_lcp = _sort_strings(
            *reversed_phrases, leads + self.width, self.depth
        )
        # Parse suffix array: sort the bytes after each phrase, to the maximum depth a suffix needs.
        tail_sizes = sizes - leads - self.width
        parse_rank, parse_lcp = _sort_strings(
            contexts.data, trigger_ends, tail_sizes, max_lead
        )

        # For each phrase suffix length, sort corpus suffixes by dictionary order, then parse order.
        position_order = np.lexsort(
            (phrases["start"].to_numpy() + leads, phrases["doc_id"].to_numpy())
        )
        position_rank = np.argsort(position_order)
        is_first = np.zeros((len(leads), max_lead + 1), bool)
        for lead in range(max_lead + 1):
            eligible = np.flatnonzero((lead <= leads) & (max_lead - lead <= tail_sizes))
            dict_key = np.cumsum(dict_lcp < lead + self.width)[
                dict_rank[eligible]
            ] * len(leads)
            parse_key = np.cumsum(parse_lcp < max_lead - lead)[parse_rank[eligible]]
            suffix_order = np.argsort(dict_key + parse_rank[eligible])
            group_starts = find_run_starts((dict_key + parse_key)[suffix_order])
            earliest = position_order[
                np.minimum.reduceat(position_rank[eligible[suffix_order]], group_starts)
            ]
            is_first[earliest, leads[earliest] - lead] = True
        return is_first


def _sort_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_length: int
):
    """Return each string's dense rank and the LCP array of the sorted distinct strings."""
    width = max_length + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = sliding_window_view(padded, width)[starts] * (
        np.arange(width) < sizes[:, None]
    )
    sorted_strings, ranks = np.unique(
        rows.view(f"S{width}").ravel(), return_inverse=True
    )
    sorted_strings = sorted_strings.view(np.uint8).reshape(-1, width)
    return ranks, np.append(
        max_length, (sorted_strings[1:] != sorted_strings[:-1]).argmax(axis=1)
    )


def _exact_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    group_ids = np.unique(keys, return_inverse=True)[1]
    return np.bincount(group_ids, counts)[group_ids]


def _shard_phrases(
    parser: PrefixFreeParser,
    shards: int,
    crowded: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases whose trigger repeats, each assigned to a shard for sorting."""

    def build_batch(
        keys, doc_ids, starts, leads, contexts: PackedTexts
    ) -> pa.RecordBatch:
        columns = {
            "shard": (keys % np.uint64(shards)).astype(np.int64),
            "doc_id": doc_ids,
        }
        columns |= {
            "start": starts,
            "lead": leads.astype(np.int32),
            "context": contexts.to_arrow(),
        }
        return pa.record_batch(columns)

    def shard_by_suffix(phrases: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        contexts = PackedTexts.of(phrases["context"])
        doc_ids, starts, leads = (
            phrases[name].to_numpy() for name in ("doc_id", "start", "lead")
        )
        for phrase_idx, offsets in _iter_chunks(*np.nonzero(parser.originals(phrases))):
            sizes = np.full_like(offsets, parser.depth)
            suffixes = contexts.cut(contexts.offsets[phrase_idx] + offsets, sizes)
            keys = span_hashes(
                suffixes.data, suffixes.offsets[:-1], suffixes.offsets[1:]
            )
            yield build_batch(
                keys,
                doc_ids[phrase_idx],
                starts[phrase_idx] + offsets,
                leads[phrase_idx] - offsets,
                suffixes,
            )

    skewed_batches: list[pa.RecordBatch] = []
    for batch in split_batches(batch.drop_null() for batch in batches):
        texts, doc_ids = PackedTexts.of(batch["text"]), batch["doc_id"].to_numpy()
        triggers, keys = parser.keyed_triggers(texts)
        for row_idx, trigger_idx in _iter_chunks(*triggers.numbered(batch["suspects"])):
            starts = triggers.firsts[trigger_idx]
            contexts = texts.cut(
                starts, triggers.ends[trigger_idx] - starts + parser.depth - 1
            )
            leads = triggers.places[trigger_idx] - starts
            phrases = build_batch(
                keys[trigger_idx],
                doc_ids[row_idx],
                starts - texts.offsets[row_idx],
                leads,
                contexts,
            )
            is_skewed = find(keys[trigger_idx], crowded)[1]
            yield phrases.filter(~is_skewed)
            if is_skewed.any():
                skewed_batches.append(phrases.filter(is_skewed))
            if sum(map(len, skewed_batches)) >= PHRASES_PER_SHARD:
                yield from shard_by_suffix(pa.concat_batches(skewed_batches))
                skewed_batches = []
    if skewed_batches:
        yield from shard_by_suffix(pa.concat_batches(skewed_batches))


def _iter_chunks(
    *columns: np.ndarray, size: int = 10_000
) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), size):
        yield [column[start : start + size] for column in columns]


def _first_occurrence_ranges(parser: PrefixFreeParser, shard: pa.Table) -> pa.Table:
    """Return the position ranges where the suffixes in a shard first occur."""
    phrases = pa.concat_batches(shard.to_batches())
    is_first = parser.originals(phrases)
    width = is_first.shape[1]
    spans = Spans.of(is_first.ravel(), np.arange(len(is_first) + 1) * width)
    phrase_idx = spans.starts // width
    base = phrases["start"].to_numpy()[phrase_idx] - phrase_idx * width
    doc_ids = phrases["doc_id"].to_numpy()[phrase_idx]
    return pa.table(
        {"doc_id": doc_ids, "start": base + spans.starts, "end": base + spans.ends}
    )


def _remove_duplicate_substrings(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
):
    """Remove substrings that start in a candidate phrase and are not first occurrences."""
    for batch in split_batches(batches):
        texts = PackedTexts.of(batch["text"])
        size, doc_offsets = len(texts.data), texts.offsets
        triggers = parser.triggers(texts)
        trigger_idx = triggers.numbered(batch["suspects"])[1]
        row_idx, ranges = flatten(batch["originals"])
        starts, ends = (
            doc_offsets[row_idx] + bound.to_numpy() for bound in ranges.flatten()
        )

        is_candidate = coverage_mask(
            triggers.firsts[trigger_idx], triggers.ends[trigger_idx], size
        )
        duplicates = Spans.of(
            is_candidate & ~coverage_mask(starts, ends, size), doc_offsets
        )
        is_removed = coverage_mask(
            duplicates.starts, duplicates.ends + parser.depth - 1, size
        )
        removed_spans = Spans.of(is_removed, doc_offsets)
        cumulative_removed = sizes_to_offsets(
            removed_spans.ends - removed_spans.starts
        )[removed_spans.offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(doc_offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": removed_spans.to_arrow(doc_offsets),
                "kept": PackedTexts(
                    texts.data[~is_removed], doc_offsets - cumulative_removed
                ).to_arrow(),
            }
        )
