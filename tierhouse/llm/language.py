"""Language identification with a byte-level convolutional neural network.

The model embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter, and computes language probabilities with a softmax. Each text is split into
windows whose probabilities are averaged, weighted by letter count. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.arrays import PackedTexts, expand_ranges, text_slices
from tierhouse.llm.training import Weights, optimize_with_adam, init_weight_matrix
from tierhouse.operators.joins import lookup
from tierhouse.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"

WINDOW_SIZE = 96
FILTER_WIDTHS = (2, 3, 5)
EXCERPT_BYTES = 1024

_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_SIZE = 64
_SPACE = 32
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, defined by its language labels and network weights."""

    languages: Sequence[str]
    weights: Weights

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely ``lang`` and its ``score`` (0 to 1).

        The result is ``und`` with score 0 if the text is null, the text has no letters, or the
        model is untrained. Ties go to the language that sorts first. Rows are classified
        independently, so duplicate rows and other columns do not affect the result.
        """
        classify_udf = F.arrow_udf(
            lambda texts: self._classify(texts), "lang string, score double"
        )
        return classify_udf(F.when(text.rlike(_LETTER), text))

    def accepts(self, text: Column, min_score: float) -> Column:
        """Check that the text scores above ``min_score``, or has a letter if the model is untrained."""
        return (
            self.predict(text)["score"] > min_score
            if self.languages
            else text.rlike(_LETTER)
        )

    def _classify(self, column: pa.Array) -> pa.Array:
        labels = np.full(len(column), -1)
        scores = np.zeros(len(column))
        for batch in text_slices(column) if self.languages else ():
            probs = self.language_shares(PackedTexts.of(column[batch]).lower())
            scores[batch] = probs.max(axis=1)
            labels[batch] = np.where(scores[batch] > 0, probs.argmax(axis=1), -1)
        langs = np.array([*self.languages, UNDETERMINED], object)[labels]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def language_shares(self, texts: PackedTexts) -> np.ndarray:
        """Return each text's language probabilities as a weighted average over its windows."""
        window_counts = -(-np.diff(texts.offsets) // WINDOW_SIZE)
        text_indices, window_indices = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        scores = np.zeros((len(window_counts), len(self.languages)))
        for start in range(0, len(text_indices), _BATCH_SIZE):
            text_idx = text_indices[start : start + _BATCH_SIZE]
            window_idx = window_indices[start : start + _BATCH_SIZE]
            text_starts = texts.offsets[text_idx]
            text_ends = texts.offsets[text_idx + 1]
            windows = _extract_padded_windows(
                texts.data,
                text_starts + window_idx * WINDOW_SIZE,
                text_starts,
                text_ends,
            )
            is_letter = (windows - np.uint8(97) < 26) | (windows > 127)
            probs = self._softmax(self._convolve(windows)[1].max(axis=0))[1]
            np.add.at(scores, text_idx, probs * is_letter.sum(axis=1, keepdims=True))
        return scores / np.maximum(scores.sum(axis=1, keepdims=True), 1e-9)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        byte_patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = (
            self.weights["embedding"]
            .take(byte_patches, axis=0)
            .reshape(-1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM)
        )
        shape = (*byte_patches.shape[:2], -1)
        return patches.reshape(shape), (patches @ self.weights["filters"]).reshape(
            shape
        )

    def _softmax(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss for a batch of labelled windows."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        features, d_logits = self._softmax(feature_maps.max(axis=0))
        rows = np.arange(len(windows))[:, None]
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)

        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        d_pooled = (d_logits @ self.weights["output"].T) * (features > 0)
        byte_patches = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows, max_positions
        ]
        d_embedding = np.zeros_like(self.weights["embedding"])
        d_patches = d_pooled[:, :, None] * self.weights["filters"].T
        np.add.at(
            d_embedding, byte_patches.ravel(), d_patches.reshape(-1, _EMBEDDING_DIM)
        )
        d_filters = np.einsum("wf,wfp->pf", d_pooled, patches[max_positions, rows])
        return {
            "embedding": d_embedding,
            "filters": d_filters
            * _build_filter_mask(d_filters.shape[1] // len(FILTER_WIDTHS)),
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns of at most ``max_documents`` rows.

    Rows are sampled by a hash of the text, with an equal quota per language. Each text contributes
    up to ``EXCERPT_BYTES`` from a pseudorandom offset, and duplicates count once. Rows with a null
    language or no letters are ignored. If no rows remain, the returned model has no languages.
    """
    sample = _sample_by_language(labelled_df, max_documents)
    if not sample:
        return LanguageModel([], {})
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    texts = PackedTexts.of(pa.array([bytes(row.excerpt) for row in sample])).lower()

    rng = np.random.default_rng(seed)
    filter_mask = _build_filter_mask(filters_per_width)
    weights = {
        "embedding": rng.normal(0, 0.5, (256, _EMBEDDING_DIM)).astype(np.float32),
        "filters": init_weight_matrix(rng, *filter_mask.shape) * filter_mask,
        "filter_bias": np.zeros(filter_mask.shape[1], np.float32),
        "output": init_weight_matrix(rng, filter_mask.shape[1], len(languages)),
        "output_bias": np.zeros(len(languages), np.float32),
    }
    model = LanguageModel(languages.tolist(), weights)
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])

    def compute_batch_gradients() -> Weights:
        indices = rng.choice(len(labels), _BATCH_SIZE, p=sampling_probs)
        text_starts = texts.offsets[indices]
        text_ends = texts.offsets[indices + 1]
        # Truncate some windows to simulate short texts.
        sizes = np.minimum(
            rng.integers(8, 2 * WINDOW_SIZE, _BATCH_SIZE), text_ends - text_starts
        )
        starts = rng.integers(text_starts, text_ends - sizes + 1)
        return model.gradients(
            _extract_padded_windows(texts.data, starts, starts, starts + sizes),
            labels[indices],
        )

    optimize_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
    return model


def _sample_by_language(labelled_df: DataFrame, max_documents: int) -> list:
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    texts_df = texts_df.filter("lang IS NOT NULL")
    counts_df, metrics = materialize_with_metrics(
        texts_df.groupBy("lang").agg(row_count()), row_count("languages")
    )
    quota = max_documents / max(metrics["languages"], 1)

    # ``place`` is uniform over [0, row_count), so about ``quota`` rows per language pass the filter.
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 11)
    start = text_hash % F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int") + 1, EXCERPT_BYTES
    )
    return (
        lookup(
            texts_df.filter(F.col("text").rlike(_LETTER)), counts_df, ["lang"], "inner"
        )
        .withColumn("place", text_hash / 2**53 * F.col("row_count"))
        .filter(F.col("place") < quota)
        .select("place", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_documents)
        .collect()
    )


def _build_filter_mask(filters_per_width: int) -> np.ndarray:
    """Build the mask that zero-pads narrow filters so all widths can share one weight matrix."""
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    return (
        np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_DIM)[:, None] < widths
    ).astype(np.float32)


def _extract_padded_windows(
    data: np.ndarray,
    window_starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
):
    """Extract windows with a margin for the widest filter, space-padded beyond the text bounds."""
    positions = window_starts[:, None] + np.arange(
        -1, WINDOW_SIZE + _MAX_FILTER_WIDTH - 2
    )
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    return np.where(in_bounds, data.take(positions, mode="clip"), np.uint8(_SPACE))
