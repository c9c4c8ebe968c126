"""Tests for near-duplicate detection, checked against pairwise comparison of shingle sets."""

from __future__ import annotations

from random import Random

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
from tierhouse.llm import minhash, queries
from tierhouse.llm.minhash import find_near_copies, match_threshold


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.find_near_duplicates(read_corpus(sample_dir))
    assert collect_sorted_rows(queries.near_dedup(spark, sample_dir)) == sorted(
        expected
    )


def test_handles_transitive_matches_borderline_pairs_and_dirty_rows(
    spark, nothing_fits
):
    rng = Random(0)
    chain_words = prose(1, 400).split()
    base_text = prose(2, 90)
    at_threshold = [prose(3, 34), prose(3, 44)]
    below_threshold = [prose(4, 34), prose(4, 45)]
    corpus = make_corpus_with_edge_cases(
        *at_threshold,
        *below_threshold,
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)),
        *(
            replace_words(base_text, *rng.sample(range(90), rng.randint(1, 4)))
            for _ in range(80)
        ),
        *(
            f"{prose(5, 60)} {prose(100 + suffix_len, suffix_len)}"
            for suffix_len in range(5, 45)
        ),
        "Two Words",
        "two\twords",
        "word " * 500,
        "word " * 5,
        prose(6, 100_000),
        replace_words(prose(6, 100_000), 7),
    )
    expected = sorted(brute_force.find_near_duplicates(corpus))
    assert {(1, 40, 0, False), (3, 41, 3, True)} <= set(expected)
    assert (
        collect_sorted_rows(
            find_near_copies(make_dirty_docs(create_corpus_df(spark, corpus)))
        )
        == expected
    )


def test_finds_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", (8, 8))
    rng, base_text = Random(1), prose(1, 70)
    edit_positions = (
        [*rng.sample(range(0, 70, 10), 3), rng.randrange(70)] for _ in range(150)
    )
    corpus = dict(
        enumerate(replace_words(base_text, *positions) for positions in edit_positions)
    )
    assert collect_sorted_rows(
        find_near_copies(create_corpus_df(spark, corpus))
    ) == brute_force.find_near_duplicates(corpus)


def test_splits_large_groups_into_small_cells(spark, monkeypatch):
    cell_sizes = []
    original_link_cells = minhash._link_cells

    def spy_link_cells(hasher, texts_df, cells_df):
        cell_sizes.extend(
            size for _, size in cells_df.groupBy("cell").count().collect()
        )
        return original_link_cells(hasher, texts_df, cells_df)

    monkeypatch.setattr(minhash, "_link_cells", spy_link_cells)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", (100, 100))
    near_duplicates = [f"{prose(1, 150)} ending{i}" for i in range(1000)]
    shared_prefix_texts = [
        f"{prose(2, 60)} {prose(seed, 20)}" for seed in range(3, 1003)
    ]
    result_df = find_near_copies(
        create_corpus_df(spark, dict(enumerate(near_duplicates + shared_prefix_texts)))
    )
    assert result_df.filter("kept").count() == 1 + len(shared_prefix_texts)
    assert max(cell_sizes) < 150 and sum(cell_sizes) < 5 * 2000


def test_assigns_each_distinct_shingle_set_to_one_cell_with_dirty_rows(
    spark, monkeypatch
):
    assigned_ids = []
    original_link_cells = minhash._link_cells

    def spy_link_cells(hasher, texts_df, cells_df):
        assigned_ids.extend(row.doc_id for row in cells_df.collect())
        return original_link_cells(hasher, texts_df, cells_df)

    monkeypatch.setattr(minhash, "_link_cells", spy_link_cells)
    base_text = prose(1, 300)
    variants = [
        replace_words(base_text, position, position + 20)
        for position in range(10, 250, 20)
    ]
    duplicates = [text.replace(" ", "\t") for text in variants] + [prose(2, 50)] * 30
    corpus = make_corpus_with_edge_cases(*variants, *duplicates)
    actual = collect_sorted_rows(
        find_near_copies(make_dirty_docs(create_corpus_df(spark, corpus)))
    )
    assert actual == sorted(brute_force.find_near_duplicates(corpus))
    assert sorted(assigned_ids) == list(range(len(variants)))


def test_match_threshold_follows_binomial_tail():
    assert match_threshold(0.75, 64, 1e-5) == 32
    assert match_threshold(1.0, 64, 1e-5) == 64
    assert match_threshold(0.05, 16, 1e-5) == 1


def test_empty_table(no_documents):
    assert find_near_copies(no_documents).isEmpty()
