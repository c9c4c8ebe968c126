"""Tests for source mixing, checked against a reference that redistributes targets iteratively."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    create_corpus_df,
    prose,
    collect_sorted_rows,
    read_table_rows,
    make_dirty_docs,
)
from tierhouse.llm import mixing, queries

ROWS = [
    *((prose(seed, 5 + seed % 20), "hot") for seed in range(300)),
    *((prose(seed, 10), None) for seed in range(40)),
    (prose(1, 20_000), "long"),
    (prose(2, 7), "Tiny"),
    (None, "é"),
    (" \n", "hot"),
]


def compute_source_sizes(rows) -> Counter:
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(brute_force.words(text))
    return sizes


def build_mix(docs, seed: int = 0):
    sizes_df = mixing.document_sizes(docs)
    targets_df = mixing.source_targets(
        sizes_df, mixing.cycled_weights(sizes_df, (5, 2, 1))
    )
    return targets_df, mixing.fair_queue(sizes_df, targets_df, seed)


@pytest.fixture
def docs(spark):
    texts, sources = zip(*ROWS)
    return create_corpus_df(spark, dict(enumerate(texts)), source=list(sources))


def test_query_meets_every_source_target(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    sizes = compute_source_sizes(
        (row["text"], row["source"]) for row in docs_by_id.values()
    )
    targets = brute_force.mixing_targets(sizes)
    sampled_sizes = Counter()
    rows = queries.source_mixing(spark, sample_dir).collect()
    for row in rows:
        document = docs_by_id.pop(row.doc_id)
        assert (
            row.size == len(brute_force.words(document["text"]))
            and row.taken <= 3 * row.size
        )
        assert row.source_size == sizes[document["source"]]
        assert row.target == pytest.approx(targets[document["source"]])
        sampled_sizes[document["source"]] += row.taken
    assert not docs_by_id and sampled_sizes.total() == sizes.total()
    assert sampled_sizes == pytest.approx(targets, abs=len(targets))


def test_respects_source_caps_and_prefix_proportions_with_dirty_rows(
    docs, nothing_fits
):
    expected = brute_force.mixing_targets(compute_source_sizes(ROWS))
    targets_df, mix_df = build_mix(make_dirty_docs(docs))
    assert expected["Tiny"] == 21 and expected["é"] == 0
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )

    rows = (
        mixing.mixed_texts(make_dirty_docs(docs), mix_df, ["source"])
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == [
        0,
        *accumulate(row.taken for row in rows),
    ][:-1]
    assert compute_source_sizes(
        (row.text, row.source) for row in rows
    ) == pytest.approx(
        {source: target for source, target in expected.items() if target},
        abs=len(expected),
    )
    prefix_sizes = compute_source_sizes(
        (row.text, row.source) for row in rows[: len(rows) // 3]
    )
    assert prefix_sizes["hot"] / prefix_sizes[None] == pytest.approx(
        expected["hot"] / expected[None], rel=0.05
    )


def test_order_depends_on_seed_not_partitioning(docs):
    baseline = collect_sorted_rows(build_mix(docs)[1])
    assert collect_sorted_rows(build_mix(docs.repartition(5))[1]) == baseline
    assert collect_sorted_rows(build_mix(docs, seed=1)[1]) != baseline


def test_missing_or_zero_weight_gives_zero_target(spark, docs):
    weights_df = spark.createDataFrame(
        [("hot", 2.0), ("long", 0.0)], ["source", "weight"]
    )
    targets_df = mixing.source_targets(
        mixing.document_sizes(docs), weights_df, budget_share=0.1
    )
    nonzero_targets = {
        row.source: row.target for row in targets_df.filter("target != 0").collect()
    }
    assert nonzero_targets == pytest.approx(
        {"hot": 0.1 * compute_source_sizes(ROWS).total()}
    )


def test_empty_table(no_documents):
    assert build_mix(no_documents)[1].isEmpty()
