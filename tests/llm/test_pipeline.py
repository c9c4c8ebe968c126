"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import replace_words, create_corpus_df, prose, make_dirty_docs
from tierhouse.sources.scratch import materialize

BENCHMARK_ITEM = prose(0, 30)
CORPUS = {
    1: prose(1, 200),
    2: None,
    3: "",
    4: "12 34 !!",
    5: prose(1, 200).replace("a", "A"),
    6: replace_words(prose(1, 200), 50),
    7: f"{prose(2, 80)} {BENCHMARK_ITEM} {prose(3, 80)}",
    8: prose(4, 50_000),
    9: "Short",
}
EXPECTED_IDS_BY_STAGE = [{1, 5, 6, 7, 8, 9}, {1, 6, 7, 8, 9}, {1, 7, 8, 9}, {1, 8, 9}]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_keeps_expected_documents_with_dirty_rows(spark, data_dir):
    sources = [None if doc_id == 9 else "web" for doc_id in CORPUS]
    docs = make_dirty_docs(
        create_corpus_df(spark, CORPUS, lang=["xx"] * 8 + [None], source=sources)
    )
    input_columns = docs.columns
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, EXPECTED_IDS_BY_STAGE, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_columns
        assert {
            row.doc_id for row in docs.select("doc_id").dropna().collect()
        } == expected_ids, name

    mixed_rows = mix_stage(spark, docs, data_dir).collect()
    assert [row.epoch for row in sorted(mixed_rows) if row.doc_id == 9] == [0, 1, 2]
    assert sum(len(brute_force.words(row.text)) for row in mixed_rows) == 50_201


def test_language_filter_keeps_unlabelled_text(spark, data_dir):
    docs = create_corpus_df(spark, {1: "words", 2: "123"}, lang=[None, None])
    assert corpus_pipeline.identify_language(spark, docs, data_dir).first().doc_id == 1


def test_pipeline_handles_empty_table(spark, no_documents, data_dir):
    no_documents.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
