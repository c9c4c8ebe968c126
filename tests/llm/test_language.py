"""Tests for language identification, evaluated by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_corpus_df, read_table_rows, make_dirty_docs
from tierhouse.llm import queries
from tierhouse.llm.language import UNDETERMINED, LanguageModel, train_language_model

GREEK = "καλημέρα σε όλους τους φίλους "
RUSSIAN = "доброе утро всем друзьям "


@pytest.fixture(scope="module")
def model(spark):
    texts = {1: GREEK * 9, 2: RUSSIAN * 9, 3: None, 4: "123", 5: "no label"}
    labelled_docs = create_corpus_df(spark, texts, lang=["el", "ru", "xx", "yy", None])
    return train_language_model(make_dirty_docs(labelled_docs), steps=100)


def collect_predictions(spark, model: LanguageModel, *texts: str | None) -> list:
    result = create_corpus_df(spark, dict(enumerate(texts))).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [prediction for _, prediction in sorted(result.collect())]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.language_id(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["el", "ru"]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, None, "", "12 !? 😀")
        == [(UNDETERMINED, 0.0)] * 3
    )


def test_prediction_uses_full_text(spark, model):
    long_pred, short_pred = collect_predictions(
        spark, model, GREEK * 5_000 + RUSSIAN * 20_000, "φίλους"
    )
    assert (long_pred.lang, short_pred.lang) == ("ru", "el")
    assert long_pred.score == pytest.approx(0.76, abs=0.03)


def test_model_without_training_data_predicts_undetermined(spark, no_documents):
    model = train_language_model(no_documents)
    assert collect_predictions(spark, model, "words") == [(UNDETERMINED, 0.0)]
    assert no_documents.select(model.predict(F.col("text"))).isEmpty()


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64) / 3 for name, values in model.weights.items()
    }
    network = LanguageModel(model.languages, weights)
    windows = rng.integers(256, size=(4, 30), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        probabilities = network._softmax(network._convolve(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[range(4), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape) * (weights[name] != 0)
        weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name
