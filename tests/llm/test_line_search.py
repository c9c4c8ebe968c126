"""Tests for the efficiency and recall of line similarity search. The edited texts are synthetic."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    replace_words,
    create_corpus_df,
    prose,
    collect_sorted_rows,
)
from tests.support import settings
from tierhouse.llm import arrays, neighbours, seeds
from tierhouse.llm.edits import StripFilter
from tierhouse.llm.groups import connected_groups
from tierhouse.llm.lines import block_masks, remove_repeated_lines


def wrap_with_counter(spark, func, arg_index: int):
    """Return an accumulator and a ``func`` wrapper that adds ``len(args[arg_index])`` to it."""
    counter = spark.sparkContext.accumulator(0)

    def wrapper(*args):
        counter.add(len(args[arg_index]))
        return func(*args)

    return counter, wrapper


def get_shortened_doc_ids(spark, corpus) -> list[tuple]:
    result = remove_repeated_lines(create_corpus_df(spark, corpus))
    return collect_sorted_rows(result.filter("size(removed) > 0").select("doc_id"))


def test_seeds_are_computed_once_per_line_across_shards(spark, monkeypatch):
    n_hashed, wrapper = wrap_with_counter(spark, seeds._run_hashes, 0)
    monkeypatch.setattr(seeds, "_run_hashes", wrapper)
    monkeypatch.setattr("tierhouse.llm.neighbours.SHELF_SIZE", 5_000)
    corpus = {seed: prose(seed, 100)[:400] for seed in range(40)}
    corpus[40] = replace_words(corpus[7], 3)
    assert get_shortened_doc_ids(spark, corpus) == [(40,)]
    assert 1 <= n_hashed.value / sum(map(len, corpus.values())) < 1.1


def test_spurious_seed_matches_skip_full_comparison(spark, monkeypatch):
    n_compared, wrapper = wrap_with_counter(spark, StripFilter.may_be_within, 1)
    monkeypatch.setattr(StripFilter, "may_be_within", wrapper)
    vocabulary = prose(1, 150).split()
    corpus = {
        seed: " ".join(Random(seed).choices(vocabulary, k=20)) for seed in range(500)
    }
    corpus[500] = replace_words(corpus[7], 3)
    assert get_shortened_doc_ids(spark, corpus) == [(500,)]
    assert 0 < n_compared.value < len(corpus)


def test_pair_verification_is_spread_across_partitions_with_shuffle_join(spark):
    contents = spark.range(400).selectExpr("id AS node", "id AS content")
    members = contents.selectExpr("node DIV 2 AS bucket", "node", "node AS rank")

    def always_true(left, right):
        return F.lit(True)

    def is_in_last_partition(left, right):
        # Rejected pairs are retried with their sides swapped, and that retry must not count.
        return (F.spark_partition_id() == 3) & (left > right)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = connected_groups(
            members, always_true, lambda nodes: contents, is_in_last_partition, 4
        )
        assert 25 < result.count() < 75


def test_peak_memory_is_bounded_for_two_full_shards_of_short_lines():
    # 60-character lines have seeds of two widths, so they produce more keys than characters.
    rng = Random(0)
    vocabulary = sorted(set(prose(1, 20_000).split()))
    originals = [" ".join(rng.choices(vocabulary, k=30))[:60] for _ in range(22_000)]
    variants = [f"{line[:-1]}0" for line in originals]
    simhashes = [rng.getrandbits(63) for _ in originals + variants]
    lines = pa.StructArray.from_arrays(
        [simhashes, originals + variants], ["simhash", "content"]
    )
    seeding = seeds.widest_seeds(0.8, 0.001)
    seed_marks = [seeding.marks(originals), seeding.marks(variants)]
    tracemalloc.start()
    try:
        left, right, root = neighbours._spanning_forest_edges(
            seeding, block_masks(2), lines, len(originals), seed_marks
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    roots = np.arange(len(lines))
    roots[left] = roots[right] = root
    assert (roots[: len(originals)] == roots[len(originals) :]).all()
    assert peak_bytes >> 20 < 150


def test_shard_task_payload_is_smaller_than_raw_text(spark):
    vocabulary = prose(1, 150).split()
    texts = [" ".join(Random(seed).choices(vocabulary, k=100)) for seed in range(300)]
    rows = [(len(text), i, i, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, ["length", "fingerprint", "simhash", "content"])
    shards = neighbours._write_length_shards(
        lines, lines, seeds.widest_seeds(0.8, 0.001)
    )
    assert (
        0
        < neighbours._find_similar_pairs(shards, 0.8).toArrow().nbytes
        < sum(map(len, texts))
    )


def brute_force_seeds(seeding: seeds.Seeding, text: str) -> list[tuple[int, int, str]]:
    max_length = int(len(text) / seeding.min_similarity + 1e-6)
    min_width, max_width = seeding.widths.take(
        [len(text) - 1, max_length - 1], mode="clip"
    )
    selected_seeds = []
    for width in range(min_width, max_width + 1):
        ngrams = {text[start : start + width] for start in range(len(text) - width + 1)}
        for ngram in ngrams:
            rank = (
                xxhash.xxh64_intdigest(ngram.encode("utf-32-be"), 42)
                % 2**seeds.BUCKET_BITS
            )
            if rank < seeding.count * 2**seeds.BUCKET_BITS / len(ngrams):
                selected_seeds.append((text.find(ngram), text.rfind(ngram), ngram))
    return selected_seeds


@pytest.mark.parametrize(
    "min_similarity, max_miss", [(0.8, 0.001), (0.95, 0.001), (0.8, 0)]
)
def test_marked_seeds_match_brute_force(min_similarity, max_miss):
    seeding = seeds.widest_seeds(min_similarity, max_miss)
    texts = [
        "x",
        "😀é" * 40,
        prose(1, 4_000),
        *(prose(n % 7, n) for n in range(1, 120)),
    ]
    expected = [
        (i, *seed)
        for i, text in enumerate(texts)
        for seed in brute_force_seeds(seeding, text)
    ]
    buckets, rows = map(
        np.hstack, zip(*seeds.marked_seeds(texts, seeding.marks(texts)))
    )

    def group_by_key(entries) -> list[list]:
        groups = {}
        for *location, key in entries:
            groups.setdefault(key, []).append(location)
        return sorted(map(sorted, groups.values()))

    assert group_by_key(zip(*rows.tolist(), buckets.tolist())) == group_by_key(expected)


@pytest.mark.parametrize(
    "size, bits", [(0, 8), (1, 63), (1_000, 3), (1_000, 53), (1_000, 54)]
)
def test_stable_argsort_handles_small_and_large_integers(size, bits):
    values = np.random.default_rng(0).integers(0, 2**bits, size)
    assert arrays.stable_argsort(values).tolist() == sorted(
        range(size), key=values.__getitem__
    )
