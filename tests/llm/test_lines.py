"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
import subprocess
import sys
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    read_corpus,
    replace_words,
    create_corpus_df,
    prose,
    collect_sorted_rows,
    make_dirty_docs,
    make_corpus_with_edge_cases,
)
from tierhouse.llm import queries
from tierhouse.llm.edits import within_edits
from tierhouse.llm.groups import connected_groups
from tierhouse.llm.lines import (
    SIMHASH_BITS,
    _line_hashes,
    _is_similar,
    _cluster_similar_lines,
    block_masks,
    remove_repeated_lines,
    simhash,
)
from tierhouse.llm.neighbours import _link_similar_lines
from tierhouse.llm.seeds import widest_seeds


def majority_bits(hashes: np.ndarray) -> int:
    counts = (((hashes >> bit) & 1).sum() for bit in range(SIMHASH_BITS))
    return sum(1 << bit for bit, count in enumerate(counts) if 2 * count > len(hashes))


def compute_simhash(line: str) -> int:
    hashes = [xxhash.xxh64_intdigest(word, 42) for word in set(line.split())]
    return majority_bits(np.array(hashes, np.uint64))


def similar_pairs(texts) -> list[tuple[str, str]]:
    return [
        (shorter, longer)
        for shorter, longer in combinations(sorted(texts, key=len), 2)
        if 5 * len(shorter) >= 4 * len(longer)
        and 5 * brute_force.edit_distance(shorter, longer) <= len(longer)
    ]


def similar_pairs_in_parallel(spark, texts) -> list[tuple[str, str]]:
    lines = spark.createDataFrame(
        [(text, len(text)) for text in texts], "a string, m int"
    )
    pairs = lines.repartition(32).crossJoin(F.broadcast(lines.toDF("b", "n")))
    is_candidate = "m <= n AND 5 * m >= 4 * n AND (m < n OR a < b)"
    is_match = f"IF({is_candidate}, levenshtein(a, b, CAST(n / 5 AS int)) >= 0, false)"
    return collect_sorted_rows(pairs.filter(is_match).select("a", "b"))


def brute_force_line_dedup(corpus, find_pairs=similar_pairs) -> tuple[list[tuple], int]:
    """Return the expected rows and the number of similarity edges between distinct lines."""
    lines = {
        doc_id: text.split("\n") if text else []
        for doc_id, text in sorted(corpus.items())
    }
    normalized = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W_]+", line.lower()))
        for doc_id in lines
        for line_no, line in enumerate(lines[doc_id])
    }
    first_seen = {
        text: location for location, text in reversed(normalized.items()) if text
    }
    edges = [
        (first_seen[left], first_seen[right]) for left, right in find_pairs(first_seen)
    ]
    representatives = set(
        brute_force.connected_components(first_seen.values(), edges).values()
    )

    rows = []
    for doc_id, doc_lines in lines.items():
        removed = [
            n
            for n in range(len(doc_lines))
            if normalized[doc_id, n] and (doc_id, n) not in representatives
        ]
        remaining = (
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        rows.append((doc_id, len(doc_lines), removed, "\n".join(remaining)))
    return rows, len(edges)


def test_query_matches_brute_force(spark, sample_dir):
    find_pairs = partial(similar_pairs_in_parallel, spark)
    expected, n_edges = brute_force_line_dedup(read_corpus(sample_dir), find_pairs)
    assert n_edges > 0
    assert collect_sorted_rows(queries.line_dedup(spark, sample_dir)) == [
        (doc_id, n_lines, len(removed), text)
        for doc_id, n_lines, removed, text in expected
    ]


def test_handles_near_duplicates_reordered_words_and_dirty_input(spark, nothing_fits):
    line, long_line = prose(1, 60), prose(2, 30_000)
    corpus = make_corpus_with_edge_cases(
        f"Read more!\n\n---\n{line}\nread   MORE\r\n",
        "\n".join(replace_words(line, pos) for pos in range(0, 60, 3)),
        " ".join(sorted(line.split())),
        long_line,
        replace_words(long_line, 5),
        *(f"{prose(seed, 8)}\n---\nRead more." for seed in range(3, 60)),
    )
    expected, n_edges = brute_force_line_dedup(corpus)
    removed = {doc_id: line_numbers for doc_id, _, line_numbers, _ in expected}
    assert n_edges > 10 and (removed[0], removed[2], removed[4]) == ([4], [], [0])
    assert (
        collect_sorted_rows(
            remove_repeated_lines(make_dirty_docs(create_corpus_df(spark, corpus)))
        )
        == expected
    )


def add_typos(line: str, positions) -> str:
    # These typos are synthetic test data.
    return "".join("z" if i in positions else char for i, char in enumerate(line))


@pytest.mark.parametrize("percent", [80, 90])
def test_detects_near_duplicates_at_similarity_threshold(spark, percent):
    corpus = {}
    for seed in range(80):
        line = prose(seed, 1 + seed)
        positions = Random(seed).sample(
            range(len(line)), len(line) * (100 - percent) // 100
        )
        corpus[seed] = f"{line}\n{add_typos(line, positions)}"
    result = remove_repeated_lines(create_corpus_df(spark, corpus), percent / 100)
    assert collect_sorted_rows(result.select("doc_id", "removed")) == [
        (seed, [1]) for seed in corpus
    ]


def test_detects_evenly_spaced_edits_when_max_miss_is_zero(spark):
    lines = {seed: prose(seed, 1 + 10 * seed) for seed in range(12)}
    corpus = {
        n: f"{line}\n{add_typos(line, range(4, len(line), 5))}"
        for n, line in lines.items()
    }
    result = remove_repeated_lines(create_corpus_df(spark, corpus), max_miss=0)
    assert collect_sorted_rows(result.select("doc_id", "removed")) == [
        (seed, [1]) for seed in corpus
    ]


def test_distinguishes_long_lines_with_same_vocabulary_by_word_order(spark):
    vocabulary = prose(1, 8).split()
    left, right = (
        " ".join(Random(seed).choices(vocabulary, k=60_000)) for seed in (1, 2)
    )
    result = remove_repeated_lines(
        create_corpus_df(spark, {1: left, 2: right, 3: replace_words(left, 40_000)})
    )
    assert collect_sorted_rows(result.select("doc_id", "removed")) == [
        (1, []),
        (2, []),
        (3, [0]),
    ]


def test_long_lines_match_reference_simhash_and_deduplicate_after_small_edits(spark):
    lines = {seed: prose(seed, 10_000) for seed in range(6)}
    simhashes = create_corpus_df(spark, lines).select(
        "doc_id", _line_hashes(F.split("text", " "))["simhash"]
    )
    assert collect_sorted_rows(simhashes) == [
        (seed, compute_simhash(line)) for seed, line in lines.items()
    ]

    corpus = {
        n: f"{line}\n{replace_words(line, *range(50, 10_000, 100))}"
        for n, line in lines.items()
    }
    result = remove_repeated_lines(create_corpus_df(spark, corpus))
    assert collect_sorted_rows(result.select("doc_id", "removed")) == [
        (seed, [1]) for seed in corpus
    ]


def test_verifies_lines_sharing_a_block_key_regardless_of_hamming_distance(
    spark, monkeypatch
):
    def is_distant_with_shared_key(left: str, right: str) -> bool:
        diff_bits = compute_simhash(left) ^ compute_simhash(right)
        return diff_bits.bit_count() > 6 and any(
            not diff_bits & mask for mask in block_masks(2)
        )

    pairs = (
        (prose(seed, 20), replace_words(prose(seed, 20), 7)) for seed in range(5_000)
    )
    left, right = next(pair for pair in pairs if is_distant_with_shared_key(*pair))
    # Disable seeds so that only the SimHash key can produce this candidate pair.
    monkeypatch.setattr("tierhouse.llm.seeds.SEEDS", 0)
    monkeypatch.setattr("tierhouse.llm.seeds._widths", lambda *_: [1] * 512)
    result = remove_repeated_lines(create_corpus_df(spark, {1: left, 2: right}))
    assert collect_sorted_rows(result.select("doc_id", "removed")) == [
        (1, []),
        (2, [0]),
    ]


def test_scratch_usage_is_bounded_when_lines_share_many_seeds(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "tierhouse.sources.scratch._scratch_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(
        "tierhouse.sources.filesystem.NewFolder.discard", lambda _: None
    )
    vocabulary = prose(1, 150).split()
    corpus = {
        seed: " ".join(Random(seed).choices(vocabulary, k=20)) for seed in range(1_000)
    }
    corpus[1_000] = replace_words(corpus[7], 3)
    result = remove_repeated_lines(create_corpus_df(spark, corpus))
    assert collect_sorted_rows(result.filter("size(removed) > 0").select("doc_id")) == [
        (1_000,)
    ]
    bytes_written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < bytes_written < 2 * sum(map(len, corpus.values()))


def test_detects_similar_lines_across_shards(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.neighbours.SHELF_SIZE", 2_000)
    lines = [prose(seed, 3 + seed) for seed in range(40)]
    corpus = {n: f"{line}\n{line[: -(len(line) // 5)]}" for n, line in enumerate(lines)}
    corpus[40] = "\n".join(add_typos(lines[20], [pos]) for pos in range(120))
    corpus[41] = "\n".join(
        "".join(Random(seed).choices("abc", k=6)) for seed in range(120)
    )
    expected, n_edges = brute_force_line_dedup(corpus)
    assert n_edges > 7_000
    assert (
        collect_sorted_rows(remove_repeated_lines(create_corpus_df(spark, corpus)))
        == expected
    )


def test_finds_matches_within_spanning_tree_when_edges_fail_verification(spark):
    texts = ["aaaaaaaaaa", "bbbbbbbbbb", "cccccccccc", "bbbbbbbbbc"]
    lines = spark.createDataFrame(enumerate(texts), ["place", "line"])
    distinct_lines = lines.selectExpr(
        "place AS node", "place AS fingerprint", "1 AS uses", "10 AS length"
    )
    edges = spark.createDataFrame(
        [(0, 1, 0), (1, 2, 0), (2, 3, 0)], ["one", "other", "root"]
    )
    assert collect_sorted_rows(
        _cluster_similar_lines(lines, distinct_lines, edges, 0.8)
    ) == [(3, 1)]


def test_task_code_deserializes_without_package_installed():
    payload = cloudpickle.dumps(
        (_link_similar_lines, widest_seeds(0.8, 0.001), within_edits)
    )
    script = "import pickle, sys; sys.modules['tierhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_finds_edges_that_bypass_bucket_representative(spark):
    contents = spark.createDataFrame(
        enumerate([0, 50, 51, 1, 2], start=1), ["node", "content"]
    )
    members = contents.selectExpr("0L AS bucket", "node", "node AS rank")
    result = connected_groups(
        members,
        lambda a, b: F.lit(True),
        lambda nodes: contents,
        lambda a, b: F.abs(a - b) <= 1,
    )
    assert collect_sorted_rows(result) == [(3, 2), (4, 1), (5, 1)]


@pytest.mark.parametrize("shortcuts_from", [0, 2_000])
def test_similarity_fast_paths_match_exact_edit_distance(
    spark, monkeypatch, shortcuts_from
):
    monkeypatch.setattr("tierhouse.llm.lines._SHORTCUTS_FROM", shortcuts_from)
    rng = Random(0)

    def apply_random_edits(words: list[str]) -> str:
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words))
            words = [
                *words[:pos],
                *rng.choices(["a", "bé", "long"], k=2),
                *words[pos + 3 :],
            ]
        return " ".join(words)

    lines = [prose(seed, 5 + seed % 60) for seed in range(150)]
    pairs = [(line, apply_random_edits(line.split())) for line in lines]
    is_match = _is_similar(0.8, F.col("a"), F.col("b"))
    actual = [
        row[0]
        for row in spark.createDataFrame(pairs, ["a", "b"]).select(is_match).collect()
    ]
    assert actual == [
        5 * brute_force.edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    assert 30 < sum(actual) < 120


def test_simhash_counts_every_bit_in_each_lane_width(spark):
    rng = np.random.default_rng(0)
    hash_arrays = [
        rng.integers(-(2**63), 2**63, size) for size in (1, 2, 7, 8, 255, 256, 3000)
    ]
    hash_arrays += [np.full(size, -1) for size in (7, 255, 256)]
    df = spark.createDataFrame(
        [(hashes.tolist(),) for hashes in hash_arrays], "hashes array<long>"
    )
    actual = [bits for (bits,) in df.select(simhash(F.col("hashes"))).collect()]
    assert actual == list(map(majority_bits, hash_arrays))


def test_hashes_within_hamming_distance_share_a_block_key():
    for flipped_bits in combinations(range(SIMHASH_BITS), 2):
        assert any(
            not mask & sum(1 << bit for bit in flipped_bits) for mask in block_masks(2)
        )


def test_empty_table(no_documents):
    assert remove_repeated_lines(no_documents).isEmpty()
