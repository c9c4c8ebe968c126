"""Candidate generation for similar lines, without materializing blocking keys or pairs.

A line's blocking keys take more space than its text, and collide with hundreds of unrelated lines.
So only the lines are stored, once, with their seeds marked, in shards ordered by line length (the
``shelf`` column). Spark pairs the shards whose length ranges are close enough. A task derives the
keys of two shards, joins on them and prunes the pairs that provably exceed the maximum edit
distance. It emits at most as many edges as it has input lines.

A task's arrays and batches are off-heap, where Spark cannot spill them. So shards stay compressed
until they are processed, and keys use narrow integer types and are joined one partition at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    mix64,
    stable_argsort,
    find_run_starts,
    slice_by_size,
    expand_ranges,
)
from tierhouse.llm.edits import StripFilter
from tierhouse.llm.openings import PrefixFilter
from tierhouse.llm.seeds import BUCKET_BITS, Seeding, allowed_edits, marked_seeds
from tierhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Approximate shard size in characters, including a per-line overhead for blocking keys.
SHELF_SIZE = 1 << 22
_LINE_OVERHEAD_SIZE = 128

# Shards are small files but slow to compare, so each input split fans out into this many tasks.
_LANES = 2
_LINE_BITS = 62 - BUCKET_BITS
_LINE_MASK = (1 << _LINE_BITS) - 1
_PART_BITS = 4
_LARGE_BUCKET_SIZE = 32
_MATCHES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 21
_PREFIXES_PER_BATCH = 1 << 19
_CHARACTERS_PER_BATCH = 3 << 24

# A batch of keys: bucket ids, and an array whose rows are line index, first and last position.
Keys = tuple[np.ndarray, np.ndarray]


def neighbours(
    lines: DataFrame, lengths: DataFrame, seeding: Seeding, masks: list[int]
) -> DataFrame:
    """Return spanning trees over line fingerprints as edges: one, other and the tree's root.

    ``lines`` has length, fingerprint, simhash and content, and may contain duplicates. ``lengths``
    has the length of each distinct line. Similar lines that share a seed, or whose SimHashes match
    under one of the ``masks``, appear together in at least one tree. Edges may be false positives.
    """
    spark = lines.sparkSession
    schema = "one long, other long, root long"
    path = create_scratch_folder(spark, "links").path
    with scratch_scope():
        shard_pairs = _find_similar_pairs(
            _write_length_shards(lines, lengths, seeding), seeding.min_similarity
        )
        shard_pairs.mapInArrow(
            partial(_link_similar_lines, seeding, masks), schema
        ).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _find_similar_pairs(shards: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each shard with itself and with every later shard close enough in length to match."""
    salts = shards.sparkSession.range(0, _LANES, 1, _LANES).hint("shuffle_replicate_nl")
    left = shards.join(salts, F.expr(f"shelf % {_LANES} = id")).alias("one")
    min_length = F.col("other.shortest")
    in_length_range = F.col("one.longest") >= min_length - allowed_edits(
        min_length, min_similarity
    )
    # A nested loop join rereads the stored shards for each pairing; a shuffle would copy them.
    right = shards.hint("shuffle_replicate_nl").alias("other")
    return left.join(
        right, F.expr("one.shelf <= other.shelf") & in_length_range
    ).selectExpr(
        "one.lines AS ones",
        "IF(one.shelf < other.shelf, other.lines, NULL) AS others",
        "array(one.marks, IF(one.shelf < other.shelf, other.marks, array())) AS marks",
    )


def _write_length_shards(
    lines: DataFrame, lengths: DataFrame, seeding: Seeding
) -> DataFrame:
    """Write one row and file per shard, hashing same-length lines across the shards they span."""
    sizes = lengths.groupBy("length").agg(
        F.sum(F.col("length") + _LINE_OVERHEAD_SIZE).alias("size")
    )
    # The unpartitioned window is small: n characters give fewer than sqrt(2n) distinct lengths.
    end_offsets = sizes.withColumn("end", F.sum("size").over(Window.orderBy("length")))
    shard_id = F.expr(f"(end - size + pmod(fingerprint, size)) DIV {SHELF_SIZE}").alias(
        "shelf"
    )
    shards = lines.join(F.broadcast(end_offsets), "length").groupBy(shard_id)
    shards = shards.agg(
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.sort_array(
            F.collect_set(F.struct("fingerprint", "simhash", "content"))
        ).alias("lines"),
    )
    schema = f"{shards.drop('lines').schema.toDDL()}, lines binary, marks array<binary>"
    return materialize(
        shards.mapInArrow(partial(_mark_seeds, seeding), schema), rows_per_file=1
    )


def _mark_seeds(
    seeding: Seeding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, lines in enumerate(batch["lines"]):
            marks = seeding.marks(lines.values.field("content").to_pylist())
            shard = batch.slice(row, 1).drop_columns("lines")
            shard = shard.append_column("lines", pa.array([_compress(lines.values)]))
            yield shard.append_column("marks", pa.array([marks]))


def _compress(lines: pa.StructArray) -> bytes:
    batch = pa.RecordBatch.from_struct_array(lines)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(lines: pa.BinaryScalar) -> pa.StructArray:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    with pa.ipc.open_stream(lines.as_buffer(), options=options) as reader:
        return reader.read_next_batch().to_struct_array()


def _link_similar_lines(
    seeding: Seeding, masks: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_shard, right_shard, marks in zip(
            batch["ones"], batch["others"], batch["marks"]
        ):
            lines = _decompress(left_shard)
            boundary = len(lines)
            if right_shard.is_valid:
                lines = pa.concat_arrays([lines, _decompress(right_shard)])
            edges = _spanning_forest_edges(
                seeding, masks, lines, boundary, marks.as_py()
            )
            edge_fingerprints = lines.field("fingerprint").to_numpy()[edges]
            yield pa.record_batch(list(edge_fingerprints), ["one", "other", "root"])


def _spanning_forest_edges(
    seeding: Seeding,
    masks: list[int],
    lines: pa.StructArray,
    boundary: int,
    marks: list[list[bytes]],
) -> np.ndarray:
    """Return edges across the shard ``boundary``, or among all lines if there is only one shard."""
    texts = lines.field("content").to_pylist()
    simhashes = lines.field("simhash").to_numpy()
    prefix_filter = PrefixFilter(texts)
    lengths = prefix_filter.lengths
    partitions = _shared_keys(
        _blocking_key_batches(masks, texts, simhashes.view(np.uint64), boundary, marks)
    )
    roots, edges = np.arange(len(lines)), []

    def find_root(line: int) -> int:
        while roots[line] != line:
            roots[line] = roots[roots[line]]
            line = roots[line]
        return line

    def filter_unconnected(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of a (2, n) array that span different trees, and their edit limits."""
        pairs = pairs.compress(roots[pairs[0]] != roots[pairs[1]], 1)
        return pairs, seeding.allowed(np.maximum(*lengths[pairs]))

    def compare_pairs(packed_pairs: np.ndarray) -> None:
        pairs, max_edits = filter_unconnected(
            np.array([packed_pairs >> _LINE_BITS, packed_pairs & _LINE_MASK], np.int32)
        )
        compare_full_texts(pairs[:, prefix_filter.may_be_within(*pairs, max_edits)])

    def compare_full_texts(pairs: np.ndarray) -> None:
        for chunk in slice_by_size(
            lengths[pairs[0]] + _LINE_OVERHEAD_SIZE, _CHARACTERS_PER_BATCH
        ):
            for left, right in _filter_candidate_pairs(
                texts, *filter_unconnected(pairs[:, chunk])
            ):
                min_root, max_root = sorted((find_root(left), find_root(right)))
                if min_root != max_root:
                    roots[max_root] = min_root
                    edges.append((left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def join_keys(
        left_keys: np.ndarray,
        right_keys: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Pair the line of each left key with the lines in its range of ``right_keys``."""
        left_lines = left_keys[0].astype(np.int64)
        right_lines = right_keys[0].astype(np.int64)
        left_positions = np.array([*left_keys[1:], lengths[left_lines]], np.int32)
        right_positions = np.array([*right_keys[1:], lengths[right_lines]], np.int32)
        sizes = ends - starts
        for chunk in slice_by_size(sizes, _MATCHES_PER_BATCH):
            left_idx, right_idx = expand_ranges(starts[chunk], sizes[chunk])
            chunk_positions = left_positions[:, chunk].take(left_idx, 1)
            aligned = np.flatnonzero(
                seeding.may_align(chunk_positions, right_positions.take(right_idx, 1))
            )
            yield right_lines[right_idx[aligned]] << _LINE_BITS | left_lines[chunk][
                left_idx[aligned]
            ]

    def pair_with_bucket_heads(
        buckets: np.ndarray, keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        heads = find_run_starts(buckets)
        sizes = np.diff(heads, append=len(buckets))
        bucket_idx, member_idx = expand_ranges(
            heads + 1, (sizes - 1) * (sizes > _LARGE_BUCKET_SIZE)
        )
        return join_keys(
            keys.take(member_idx, 1), keys.take(heads, 1), bucket_idx, bucket_idx + 1
        )

    def pair_across_trees(
        buckets: np.ndarray, keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        groups = buckets.astype(np.int64) << _LINE_BITS | roots[keys[0]]
        order = np.argsort(groups, kind="stable")
        in_first_shard = keys[0, order] < boundary
        sides = order[in_first_shard], order[~in_first_shard]
        for left_idx, right_idx in (
            [sides, sides[::-1]] if boundary < len(lines) else [(order, order)]
        ):
            search_bounds = (groups[left_idx], groups[left_idx] | _LINE_MASK)
            ranges = np.searchsorted(groups[right_idx], search_bounds, "right")
            yield from join_keys(
                keys.take(left_idx, 1), keys.take(right_idx, 1), *ranges
            )

    # Connect near-duplicates to their bucket's first line up front to avoid comparing all pairs.
    for generate_candidates in (pair_with_bucket_heads, pair_across_trees):
        for packed_pairs in _pair_batches(
            chain.from_iterable(starmap(generate_candidates, partitions))
        ):
            compare_pairs(packed_pairs)

    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return np.array([left, right, roots[left]])


def _pair_batches(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer and deduplicate candidate pairs, which repeat when two lines share several keys."""
    for first_batch in candidates:
        pairs, count = [first_batch], len(first_batch)
        while (
            count <= _PAIRS_PER_BATCH
            and (next_batch := next(candidates, None)) is not None
        ):
            pairs.append(next_batch)
            count += len(next_batch)
        pairs = np.concatenate(pairs)
        pairs.sort()
        pairs = pairs[find_run_starts(pairs)]
        # Yield copies: a view would keep this whole buffer in memory while the next one fills.
        yield from map(
            np.copy, np.array_split(pairs, 1 + len(pairs) // _PREFIXES_PER_BATCH)
        )


def _filter_candidate_pairs(
    texts: list[str], pairs: np.ndarray, max_edits: np.ndarray
) -> list[list[int]]:
    """Return the pairs of a (2, n) array whose full texts may be within ``max_edits``."""
    if not pairs.size:
        return []
    lines, inverse = np.unique(pairs, return_inverse=True)
    strip_filter = StripFilter([texts[line] for line in lines])
    return pairs[
        :, strip_filter.may_be_within(*inverse.reshape(2, -1), max_edits)
    ].T.tolist()


def _blocking_key_batches(
    masks: list[int],
    texts: list[str],
    simhashes: np.ndarray,
    boundary: int,
    marks: list[list[bytes]],
) -> Iterator[Keys]:
    """Yield the seed and masked SimHash blocking keys of all lines, in batches."""
    for shard, shard_marks in zip((slice(0, boundary), slice(boundary, None)), marks):
        for buckets, seeds in marked_seeds(texts[shard], shard_marks):
            seeds[0] += shard.start
            yield buckets, seeds
    lengths = np.array([len(text) for text in texts], np.int32)
    full_line_spans = np.array(
        [np.arange(len(texts)), np.zeros_like(lengths), lengths], np.int32
    )
    for mask in masks:
        yield (mix64(simhashes & np.uint64(mask)) >> 64 - BUCKET_BITS).view(
            np.int64
        ), full_line_spans


def _shared_keys(batches: Iterable[Keys]) -> list[Keys]:
    """Partition keys by bucket, drop singleton buckets, and sort and renumber the rest."""
    partitions = [[] for _ in range(1 << _PART_BITS)]
    for buckets, keys in batches:
        keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
        partition_ids = (buckets >> BUCKET_BITS - _PART_BITS).astype(np.uint8)
        for partition_id, chunks in enumerate(partitions):
            indices = np.flatnonzero(partition_ids == partition_id)
            chunks.append((buckets[indices], keys.take(indices, 1)))
    for partition_id, chunks in enumerate(partitions):
        buckets, keys = map(np.hstack, zip(*chunks))
        order = stable_argsort(buckets)
        is_repeat = np.diff(buckets[order], prepend=-1, append=-1) == 0
        is_shared = is_repeat[1:] | is_repeat[:-1]
        buckets = np.cumsum(~is_repeat[:-1][is_shared], dtype=np.int32)
        partitions[partition_id] = buckets, keys.take(order[is_shared], 1)
    return partitions
