"""Tests for exact deduplication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_corpus_df,
    prose,
    collect_sorted_rows,
    run_sql,
    make_dirty_docs,
    make_corpus_with_edge_cases,
)
from tests.support import get_physical_plan, settings
from tierhouse.llm import queries, sql
from tierhouse.llm.documents import (
    BROADCAST_KEYS_SETTING,
    ascii_lower,
    deduplicate_by_id,
)
from tierhouse.llm.exact import find_copies

CORPUS = make_corpus_with_edge_cases(
    "Same", "same", "Same", prose(1, 100_000), prose(1, 100_000), *["hot"] * 50
)


def expected_groups() -> list[tuple]:
    rows = []
    for doc_id, text in CORPUS.items():
        matching_ids = [
            other_id
            for other_id, other_text in CORPUS.items()
            if (other_text or "") == (text or "")
        ]
        rows.append(
            (doc_id, min(matching_ids), len(matching_ids), doc_id == min(matching_ids))
        )
    return sorted(rows)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.COPIES_IGNORING_CASE)
    assert collect_sorted_rows(queries.exact_dedup(spark, sample_dir)) == sorted(
        expected
    )


def test_keeps_smallest_id_with_dirty_input(spark):
    result = find_copies(make_dirty_docs(create_corpus_df(spark, CORPUS)))
    assert collect_sorted_rows(result.drop("content_hash")) == expected_groups()


def test_hash_collisions_do_not_merge_distinct_texts(spark, nothing_fits):
    result = find_copies(
        create_corpus_df(spark, CORPUS), digest=lambda content: F.length(content) % 2
    )
    assert collect_sorted_rows(result.drop("content_hash")) == expected_groups()


def test_case_folding_is_ascii_only(spark):
    docs = create_corpus_df(spark, {1: "ÉCOLE", 2: "École", 3: "école"})
    result = find_copies(docs, ascii_lower, keep="largest").select("doc_id", "keep_id")
    assert collect_sorted_rows(result) == [(1, 2), (2, 2), (3, 3)]


@pytest.mark.parametrize("limit, spares_the_rest", [(2, True), (1, False)])
def test_deduplicate_by_id_keeps_max_text(spark, limit, spares_the_rest):
    docs = create_corpus_df(spark, {1: "a", 2: None, 3: "c"}).union(
        create_corpus_df(spark, {1: "b", 2: None})
    )
    with settings(spark, {BROADCAST_KEYS_SETTING: str(limit)}):
        result = deduplicate_by_id(docs.select("text", "doc_id"))
    assert result.columns == ["text", "doc_id"]
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]
    assert ("LeftAnti, BuildRight" in get_physical_plan(result)) == spares_the_rest


def test_empty_table(no_documents):
    assert find_copies(no_documents).isEmpty()
