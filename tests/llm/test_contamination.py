"""Tests for benchmark decontamination, checked against exhaustive scoring and comparison."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.llm.support import (
    read_corpus,
    replace_words,
    create_corpus_df,
    prose,
    collect_sorted_rows,
    read_table_rows,
    make_dirty_docs,
    make_corpus_with_edge_cases,
)
from tierhouse.llm import queries
from tierhouse.llm.bm25 import BlockMaxIndex, bm25_weights
from tierhouse.llm.contamination import Benchmark

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = prose(1, 24)
ANSWER = prose(2, 14)
ESSAY = prose(3, 700)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, prose(4, 30), "42"),
    (3, ESSAY, None),
    (4, None, None),
    (5, "x", "x"),
    (None, prose(5, 30), None),
]
CORPUS = make_corpus_with_edge_cases(
    f"{prose(6, 100_000)} {QUESTION}? {ANSWER}",
    "“" + QUESTION.upper().replace(" ", "”, “"),
    f"{prose(7, 50)} {replace_words(QUESTION, 10)} {ANSWER}",
    f"{prose(4, 30)} The answer is 42.",
    " ".join(ESSAY.split()[300:]),
    " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
    " ".join(QUESTION.split()[:8]) + " 42 x",
    prose(5, 30),
)
EXPECTED_LEAKS = [
    (0, 1, 1.0, 1.0),
    (1, 1, 1.0, 0.0),
    (2, 1, 0.75, 1.0),
    (3, 2, 1.0, 1.0),
    (4, 3, 396 / 696, None),
]


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [normalize(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    texts = {
        doc_id: normalize(text) for doc_id, text in read_corpus(sample_dir).items()
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    result = queries.decontamination(spark, sample_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert any(match_counts.values())
    assert collect_sorted_rows(result) == sorted(
        (doc_id, count > 0, count) for doc_id, count in match_counts.items()
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_detects_leaks_without_false_positives(spark, index_bytes):
    benchmark = Benchmark(
        spark.createDataFrame(ITEMS, ITEM_SCHEMA), index_bytes=index_bytes
    )
    docs = create_corpus_df(spark, CORPUS)
    leaks = benchmark.leaks(docs).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert collect_sorted_rows(leaks) == EXPECTED_LEAKS

    clean_docs = benchmark.decontaminate(make_dirty_docs(docs))
    assert clean_docs.columns == make_dirty_docs(docs).columns
    assert clean_docs.count() == 3 * (len(CORPUS) - len(EXPECTED_LEAKS))


def test_question_answer_or_long_ngram_alone_counts_as_leak(spark):
    question = prose(10, 8)
    answer = prose(11, 8)
    essay = ESSAY.split()
    items = [(1, question, prose(12, 60)), (2, ESSAY, answer)]
    quotes = [question.split(), answer.split(), essay[-9:] + answer.split()[:4]]
    quotes += [essay[start : start + 13] for start in range(130)]
    texts = [
        f"{prose(13, n)} {' '.join(quote)} {prose(14, 9)}"
        for n, quote in enumerate(quotes)
    ]
    docs = create_corpus_df(spark, dict(enumerate([*texts, " ".join(essay[:12])])))
    leaks = Benchmark(spark.createDataFrame(items, ITEM_SCHEMA)).leaks(docs)
    expected = [(0, 1), *((doc_id, 2) for doc_id in range(1, len(texts)))]
    assert collect_sorted_rows(leaks.select("doc_id", "item_id")) == expected


def test_block_max_search_matches_exhaustive_scoring():
    rng = np.random.default_rng(0)
    entries = [
        rng.zipf(1.3, size).astype(np.uint64) for size in rng.integers(5, 60, 300)
    ]
    weights = bm25_weights(entries)
    thresholds = np.array([0.3 * scores.sum() for _, scores in weights])
    passages = rng.zipf(1.3, (200, 100)).astype(np.uint64)

    index = BlockMaxIndex(weights, thresholds)
    positions, terms = index.terms(passages.ravel())
    hits = zip(*index.search(positions // 100, terms))
    actual = {(query, entry): score for query, entry, score in hits}
    all_scores = {
        (query, entry): scores[np.isin(words, passage)].sum()
        for query, passage in enumerate(passages)
        for entry, (words, scores) in enumerate(weights)
    }
    expected = {
        pair: score
        for pair, score in all_scores.items()
        if score >= thresholds[pair[1]]
    }
    assert 100 < len(expected) < len(all_scores) / 2
    assert actual == pytest.approx(expected)


def test_scores_common_terms_without_sorting_or_binary_searching_postings(monkeypatch):
    rng = np.random.default_rng(0)
    weights = bm25_weights(rng.integers(0, 200, (300, 60), np.uint64))
    index = BlockMaxIndex(
        weights, np.array([0.4 * scores.sum() for _, scores in weights])
    )
    words = rng.integers(0, 200, 50 * 100, np.uint64)
    input_sizes = []

    def track_input_sizes(name: str, arg_index: int) -> None:
        original = getattr(np, name)

        def wrapper(*args, **kwargs):
            input_sizes.append(len(args[arg_index]))
            return original(*args, **kwargs)

        monkeypatch.setattr(np, name, wrapper)

    for name, arg_index in (
        ("sort", 0),
        ("argsort", 0),
        ("unique", 0),
        ("searchsorted", 1),
    ):
        track_input_sizes(name, arg_index)
    positions, terms = index.terms(words)
    hits, _, _ = index.search(positions // 100, terms)
    assert len(hits) > 1_000
    assert sum(input_sizes) <= 3 * len(words)


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert Benchmark(items).leaks(no_documents).isEmpty()
    assert Benchmark(items.limit(0)).decontaminate(
        create_corpus_df(spark, CORPUS)
    ).count() == len(CORPUS)
