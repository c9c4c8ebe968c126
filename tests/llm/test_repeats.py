"""Tests for word- and byte-level substring deduplication, checked against a set of all windows."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.support import (
    read_corpus,
    create_corpus_df,
    prose,
    collect_sorted_rows,
    run_sql,
    make_dirty_docs,
    make_corpus_with_edge_cases,
)
from tierhouse.llm import queries, sql
from tierhouse.llm.passages import count_min_estimates, remove_repeated_passages
from tierhouse.llm.repeats import ANCHORS_PER_SHARD
from tierhouse.llm.suffixes import remove_repeated_bytes


def make_repetitive_corpus() -> dict[int, str | None]:
    rng, shared_text = Random(0), prose(1, 300)
    passages = [
        shared_text[start : start + rng.randint(90, 200)]
        for start in range(0, 1800, 40)
    ]
    return make_corpus_with_edge_cases(
        shared_text[:60],
        shared_text[60:120],
        *(
            f"{prose(n, 10)}\n{rng.choice(passages)}  {prose(-n, 9)}"
            for n in range(2, 90)
        ),
        shared_text,
        *(" ".join(rng.choices("ab", k=200)) for _ in range(10)),
        "a" * 5000,
        "\x00" * 300,
        "ha ho " * 2000,
        "😀é" * 100,
        f"{prose(90, 90_000)} {shared_text} {prose(90, 50)}",
    )


def make_skewed_corpus() -> dict[int, str | None]:
    footer = prose(1, 12)
    duplicates = [prose(2, 40)] * 1200
    return dict(
        enumerate(
            duplicates + [f"{prose(n % 900, 9)} {footer} {n % 7}" for n in range(1500)]
        )
    )


def test_word_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.WORDS_OUTSIDE_REPEATED_WINDOWS)
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_dir)) == sorted(
        expected
    )


def test_byte_query_matches_brute_force(spark, sample_dir):
    reference_rows = brute_force.without_repeated_bytes(read_corpus(sample_dir))
    expected = [
        (*counts, len(spans), sha256(deduplicated))
        for *counts, spans, deduplicated in reference_rows
    ]
    assert collect_sorted_rows(queries.suffix_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("window, sketch_bits", [(20, 21), (20, 2), (7, 21), (1, 21)])
def test_word_deduplication_handles_dirty_rows(spark, window, sketch_bits):
    corpus = make_repetitive_corpus()
    result_df = remove_repeated_passages(
        make_dirty_docs(create_corpus_df(spark, corpus)), window, sketch_bits
    )
    assert collect_sorted_rows(result_df) == brute_force.remove_repeated_words(
        corpus, window
    )


@pytest.mark.parametrize("length", [100, 17, 2])
def test_byte_deduplication_handles_dirty_rows(spark, length):
    corpus = make_repetitive_corpus()
    result_df = remove_repeated_bytes(
        make_dirty_docs(create_corpus_df(spark, corpus)), length
    )
    assert collect_sorted_rows(result_df) == brute_force.without_repeated_bytes(
        corpus, length
    )


def test_deduplicates_skewed_corpus(spark):
    corpus = make_skewed_corpus()
    docs = create_corpus_df(spark, corpus)
    assert collect_sorted_rows(
        remove_repeated_bytes(docs)
    ) == brute_force.without_repeated_bytes(corpus)
    assert collect_sorted_rows(
        remove_repeated_passages(docs)
    ) == brute_force.remove_repeated_words(corpus)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates_on_full_shard():
    unique_keys = np.random.default_rng(0).integers(
        2**64, size=ANCHORS_PER_SHARD, dtype=np.uint64
    )
    keys = np.append(unique_keys, unique_keys[:1000])
    estimates = count_min_estimates(keys, np.ones(len(keys)), bits=21)
    assert (estimates[:1000] >= 2).all() and (estimates >= 1).all()
    assert (estimates[1000:-1000] == 1).mean() > 0.99


def test_empty_table(no_documents):
    assert remove_repeated_bytes(no_documents).isEmpty()
    assert remove_repeated_passages(no_documents).isEmpty()
