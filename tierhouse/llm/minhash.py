"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each document is indexed under every (coordinate, value) of its signature, and two documents are
candidates if they collide in at least ``threshold`` of those posting lists. With lists sorted by
ascending length, such a pair must collide within both documents' prefixes: all their lists except
the last ``threshold - 1``. Prefix filtering therefore lets the join skip the longest lists.

Candidate pairs are never materialized. Each posting list is assigned to its most representative
document, the *leader*, and all lists with the same leader form a *neighbourhood*. A task counts
collisions within a neighbourhood, skips pairs that are already connected, verifies the rest on
their full shingle sets, and emits only edges that merge two components. A neighbourhood too large
for one task is split into blocks. A *cell* is a block or pair of blocks compared as one unit.

Shuffling text is expensive, so documents with identical shingle sets are deduplicated first, and
neighbourhoods contained in another one are pruned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.arrays import (
    PackedTexts,
    to_list_array,
    distinct,
    find,
    mix64,
    sizes_to_offsets,
    rolling_hashes,
    split_batches,
    span_hashes,
)
from tierhouse.llm.documents import select_texts, filter_by_ids, filter_by_keys
from tierhouse.llm.groups import merge_groups
from tierhouse.operators.graph import connected_components
from tierhouse.operators.joins import lookup
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import materialize, materialize_with_metrics

# Bounds on the block size, which is otherwise the average document count per shuffle partition.
# A document counts as one extra for every ``_LONG`` shingles.
BLOCK_DOCUMENTS = (200, 2_000)

_LONG = 2_000


def find_near_copies(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    coordinates: int = 64,
    miss_chance: float = 1e-5,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``similarity``.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams,
    after ASCII lowercasing. A shorter text yields one shingle. Returns one row per document:
    doc_id, n_shingles, component_id (the smallest id in its connected component) and kept (true
    for the document with that id).

    There are no false positives. A pair exactly at the threshold is missed with probability below
    ``miss_chance``, and more similar pairs far less often. Identical sets are detected by a 128-bit
    digest.

    Null, empty or blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input gives no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = match_threshold(similarity, coordinates, miss_chance)
    similarity_ratio = Fraction(similarity).limit_denominator(10_000)
    hasher = MinHasher(similarity_ratio, shingle_words, coordinates, threshold)

    texts = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, lists array<long>"
    sketches = materialize(texts.mapInArrow(hasher.sketch, schema))
    members, duplicates = _split_exact_duplicates(
        _candidate_neighbourhoods(sketches, threshold), sketches
    )
    components = merge_groups(
        duplicates, _find_components(hasher, texts, _maximal_neighbourhoods(members))
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def match_threshold(similarity: float, coordinates: int, miss_chance: float) -> int:
    """Return the highest collision threshold with a false negative rate within ``miss_chance``."""
    cdf = 0.0
    for collisions in range(coordinates):
        combinations = math.comb(coordinates, collisions)
        cdf += (
            combinations
            * similarity**collisions
            * (1 - similarity) ** (coordinates - collisions)
        )
        if cdf > miss_chance:
            return max(collisions, 1)
    return coordinates


@dataclass(frozen=True)
class MinHasher:
    """Executor-side shingling, signature computation and document matching within a cell."""

    similarity: Fraction
    shingle_words: int
    coordinates: int
    threshold: int

    def is_enough(self, overlap, size, other_size):
        """Check whether two sets' overlap meets the Jaccard threshold. Takes arrays or columns."""
        union = size + other_size - overlap
        return (
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, shingle set digest and posting list keys."""
        for batch in split_batches(batches):
            shingle_sets = self._sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            keys = self._signatures(shingle_sets).ravel().view(np.int64)
            keys_per_doc = to_list_array(
                keys, sizes_to_offsets((sizes > 0) * self.coordinates)
            )
            digests = [
                hashlib.sha256(shingles.tobytes()).digest()[:16]
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "lists": keys_per_doc,
                }
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's text with its shingle set."""
        for batch in split_batches(batches):
            shingle_sets = self._sets(batch["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets(list(map(len, shingle_sets))),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges (a, b) between components from (cell, component, text) rows in cell order."""

        def iter_documents() -> Iterator[tuple]:
            for batch in split_batches(batches):
                shingle_sets = self._sets(batch["text"])
                cells = batch["cell"].to_pylist()
                components = batch["component"].to_pylist()
                yield from zip(
                    cells,
                    components,
                    self._signatures(shingle_sets),
                    shingle_sets,
                    strict=True,
                )

        def iter_edges() -> Iterator[tuple[int, int]]:
            for _, cell_docs in groupby(iter_documents(), itemgetter(0)):
                _, components, signatures, shingle_sets = zip(*cell_docs)
                yield from self._merge(
                    np.array(components), np.array(signatures), shingle_sets
                )

        edges = np.fromiter(iter_edges(), (np.int64, 2))
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    def _merge(
        self,
        components: np.ndarray,
        signatures: np.ndarray,
        shingle_sets: Sequence[np.ndarray],
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # Only shingles that occur at least twice in the cell can be in a pair's intersection.
        all_shingles = np.sort(np.concatenate(shingle_sets))
        repeated = distinct(all_shingles[1:][all_shingles[1:] == all_shingles[:-1]])
        shingle_sets = [
            shingles[find(shingles, repeated)[1]] for shingles in shingle_sets
        ]
        shared_counts = np.array([len(shingles) for shingles in shingle_sets])

        candidates = np.flatnonzero(self.is_enough(shared_counts, sizes, shared_counts))
        for offset, doc in enumerate(candidates[:-1], start=1):
            others = candidates[offset:][
                components[candidates[offset:]] != components[doc]
            ]
            max_overlap = np.minimum(shared_counts[others], shared_counts[doc])
            others = others[self.is_enough(max_overlap, sizes[others], sizes[doc])]
            collisions = (signatures[others] == signatures[doc]).sum(axis=1)
            for other in others[collisions >= self.threshold]:
                if components[other] == components[doc]:
                    continue
                if self.is_enough(
                    find(shingle_sets[other], shingle_sets[doc])[1].sum(),
                    sizes[other],
                    sizes[doc],
                ):
                    yield components[doc], components[other]
                    components[components == components[other]] = components[doc]

    def _sets(self, column: pa.Array) -> list[np.ndarray]:
        texts = PackedTexts.of(column).lower()
        width = self.shingle_words
        words = texts.words()
        hashes = span_hashes(texts.data, words.starts, words.ends)
        shingles = mix64(rolling_hashes(hashes, width))
        return [
            (
                distinct(shingles[start : end - width + 1])
                if end - start >= width
                else mix64(rolling_hashes(hashes[start:end], max(end - start, 1)))
            )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ]

    def _signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature per non-empty set. Each entry hashes a (coordinate, value) pair."""
        factors = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        all_shingles = np.concatenate(shingle_sets)
        starts = sizes_to_offsets(
            [len(shingles) for shingles in shingle_sets if len(shingles)]
        )[:-1]
        min_hashes = [
            np.minimum.reduceat(all_shingles * factor, starts) for factor in factors
        ]
        return mix64(np.stack(min_hashes, axis=1) + factors)


def _candidate_neighbourhoods(sketches: DataFrame, threshold: int) -> DataFrame:
    """Return (leader, doc_id) rows for the posting lists in each document's prefix.

    A list's leader is the document whose posting lists have the greatest total length.
    """
    postings = sketches.selectExpr("explode(lists) AS list", "doc_id")
    lengths = postings.groupBy("list").agg(row_count("length")).filter("length > 1")
    length_window = Window.partitionBy("doc_id").orderBy("length", "list")
    full_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_longer = F.count("length").over(full_window) - F.row_number().over(
        length_window
    )
    prefixes = materialize(
        lookup(postings, materialize(lengths), ["list"], "inner")
        .withColumns(
            {"longer": num_longer, "oddness": -F.sum("length").over(full_window)}
        )
        .filter(F.col("longer") >= threshold - 1)
        .select("list", "doc_id", "oddness")
    )
    leader = F.min(F.struct("oddness", "doc_id"))["doc_id"].alias("leader")
    leaders = materialize(
        prefixes.groupBy("list").agg(leader, row_count()).filter("row_count > 1")
    )
    members = lookup(prefixes, leaders, ["list"], "inner")
    return materialize(members.select("leader", "doc_id").distinct())


def _split_exact_duplicates(
    members: DataFrame, sketches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split members into one representative per shingle set and its duplicates.

    Representatives carry n_shingles, and duplicates have their representative as their component.
    Documents with identical sets have the same neighbourhoods and edges, so comparing one suffices.
    """
    docs = materialize(sketches.drop("lists").join(members, "doc_id", "left_semi"))
    representatives = docs.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), row_count()
    )
    representatives = materialize(representatives)
    duplicate_digests = representatives.filter("row_count > 1").selectExpr(
        "digest", "doc_id AS component"
    )
    duplicates = lookup(docs, duplicate_digests, ["digest"], "inner").filter(
        "doc_id != component"
    )
    members = members.join(representatives.select("doc_id", "n_shingles"), "doc_id")
    return materialize(members), materialize(duplicates.select("doc_id", "component"))


def _maximal_neighbourhoods(members: DataFrame) -> DataFrame:
    """Drop singleton neighbourhoods and those contained in another.

    A document's largest neighbourhood is its ``home``. If all members of a neighbourhood share
    another one as their home, they are compared there. Homes are never dropped, so no pair is lost.
    """
    sizes = members.groupBy("leader").agg(row_count("size")).filter("size > 1")
    home_leader = F.max(F.struct("size", "leader")).over(Window.partitionBy("doc_id"))[
        "leader"
    ]
    with_home = lookup(members, sizes, ["leader"], "inner").withColumn(
        "home", home_leader
    )
    is_subset = F.expr("min(home) = max(home) AND min(home) != leader AS within")
    maximal_leaders = (
        with_home.groupBy("leader")
        .agg(is_subset)
        .filter(~F.col("within"))
        .select("leader")
    )
    return lookup(members, maximal_leaders, ["leader"], "left_semi")


def _find_components(
    hasher: MinHasher, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each matched document's component, omitting the smallest id in each component."""
    members = members.withColumn("load", F.expr(f"1 + n_shingles DIV {_LONG}"))
    members, metrics = materialize_with_metrics(members, F.sum("load").alias("load"))
    load_per_partition = (metrics["load"] or 0) // get_shuffle_partitions(
        texts.sparkSession
    )
    capacity = int(np.clip(load_per_partition, *BLOCK_DOCUMENTS))
    oversized = members.groupBy("leader").agg(
        F.ceil(F.sum("load") / capacity).alias("blocks")
    )
    oversized, metrics = materialize_with_metrics(
        oversized.filter("blocks > 1"), row_count()
    )
    members = lookup(members, oversized, ["leader"]).fillna({"blocks": 1})

    # Replicating the leader to every block connects nearly all of a large near-duplicate cluster.
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.expr("doc_id = leader"), all_blocks).otherwise(
        F.array(_block("blocks"))
    )
    cells = members.select("*", F.explode(blocks).alias("block")).selectExpr(
        "doc_id", "doc_id AS component", "struct(leader, block) AS cell"
    )
    components = _link_cells(hasher, texts, cells)
    if not metrics["row_count"]:
        return components

    split_members = members.filter("blocks > 1").join(components, "doc_id", "left")
    split_members = split_members.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    unresolved_leaders, metrics = materialize_with_metrics(
        _multi_component_keys(split_members, "leader"), row_count()
    )
    if not metrics["row_count"]:
        return components
    candidates = _filter_linkable_members(
        hasher,
        texts,
        lookup(split_members, unresolved_leaders, ["leader"], "left_semi", members),
    )
    candidates, metrics = materialize_with_metrics(candidates, row_count())
    if not metrics["row_count"]:
        return components
    return merge_groups(
        components, _link_cells(hasher, texts, _build_block_pairs(candidates, capacity))
    )


def _multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    is_multi_component = F.expr("min(component) != max(component) AS several")
    return rows.groupBy(key).agg(is_multi_component).filter("several").select(key)


def _block(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count))


def _link_cells(hasher: MinHasher, texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Join texts to (doc_id, component, cell) rows, match by cell and find connected components."""
    member_texts = filter_by_ids(texts, cells.select("doc_id").distinct())
    edges = (
        lookup(
            cells.repartition("cell"),
            member_texts,
            ["doc_id"],
            "inner",
            keys_from=cells,
        )
        .select("cell", "component", "text")
        .repartition("cell")
        .sortWithinPartitions("cell", "component")
        .mapInArrow(hasher.link, "a long, b long")
    )
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _filter_linkable_members(
    hasher: MinHasher, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one.

    Short documents containing the same passage all collide. This prunes them without pairwise
    comparison.
    """
    docs = members.select("doc_id", "component").distinct()
    shingle_sets = filter_by_ids(texts, docs).join(docs.hint("merge"), "doc_id")
    shingle_sets = shingle_sets.mapInArrow(
        hasher.shingle, "doc_id long, component long, shingles array<long>"
    )
    shingles = materialize(shingle_sets).selectExpr(
        "doc_id", "component", "explode(shingles) AS shingle"
    )
    shared_shingles = filter_by_keys(
        shingles, _multi_component_keys(shingles, "shingle"), "shingle"
    )
    with_counts = members.join(
        shared_shingles.groupBy("doc_id").agg(row_count("foreign")), "doc_id"
    )
    return with_counts.filter(
        hasher.is_enough(F.col("foreign"), F.col("n_shingles"), F.col("foreign"))
    )


def _build_block_pairs(members: DataFrame, room: int) -> DataFrame:
    """Build cells that pair members outside the largest component with their whole neighbourhood.

    Those members fill the first ``stray_blocks`` blocks. The remaining blocks hold the largest
    component and need not be compared with each other. ``room`` is the target load per cell.
    """
    loads = members.groupBy("leader", "component").agg(F.sum("load").alias("load"))
    block_counts = loads.groupBy("leader").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load") * 2 / room).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) * 2 / room).alias("stray_blocks"),
    )
    with_counts = lookup(
        members,
        materialize(block_counts.filter("stray_blocks > 0")),
        ["leader"],
        "inner",
    )
    is_outside_main = F.expr("component != main")
    block = F.when(is_outside_main, _block("stray_blocks"))
    block = block.otherwise(F.col("stray_blocks") + _block("main_blocks"))
    num_paired_blocks = F.col("stray_blocks") + F.when(
        is_outside_main, F.col("main_blocks")
    ).otherwise(0)
    paired_block = F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    pairs = with_counts.select("*", block.alias("block"), paired_block.alias("partner"))
    cell = F.struct(
        F.least("block", "partner"), F.greatest("block", "partner"), "leader"
    )
    return pairs.select("doc_id", "component", cell.alias("cell"))
