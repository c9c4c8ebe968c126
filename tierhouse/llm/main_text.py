"""Main text extraction from web pages with a recurrent block classifier.

A page is a sequence of leaf blocks. A bidirectional LSTM reads their tag paths and hashed words,
so each block is classified with the whole page as context (Leonhardt et al., 2020). No manual
labelling is needed: the network trains on weak labels inferred from the markup of sampled pages,
and on synthetic pages. Extraction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import sizes_to_offsets, text_slices
from tierhouse.llm.html_blocks import (
    NUM_FEATURES,
    vectorize_blocks,
    leaf_blocks,
    infer_markup_labels,
)
from tierhouse.llm.layouts import SyntheticPage
from tierhouse.llm.lstm import BiLSTM
from tierhouse.llm.training import Weights, optimize_with_adam

# Maximum number of consecutive blocks that one sampled page adds to the training data.
TRAINING_BLOCKS = 120

_PAGES_PER_STEP = 16

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main text or boilerplate."""

    network: BiLSTM

    def main_blocks(self, html: Column) -> Column:
        """Return main text blocks in page order, with entities decoded and whitespace collapsed.

        Null, empty or textless HTML yields an empty list. Malformed markup is parsed leniently, and
        long pages are not truncated. Rows are classified independently, so duplicate rows and other
        columns do not affect the result.
        """
        label_udf = F.arrow_udf(lambda pages: self._label(pages), "array<string>")
        return label_udf(F.make_valid_utf8(html.cast("string")))

    def _label(self, column: pa.Array) -> pa.Array:
        chunks = (
            self.extract(column[rows].to_pylist()) for rows in text_slices(column)
        )
        return pa.array(
            [blocks for chunk in chunks for blocks in chunk], pa.list_(pa.string())
        )

    def extract(self, htmls: Sequence[str | None]) -> list[list[str]]:
        """Extract main text from a small in-memory batch of pages. See :meth:`main_blocks`."""
        pages = list(map(leaf_blocks, htmls))
        offsets = sizes_to_offsets([len(page) for page in pages])
        is_main = self.network.predict(vectorize_blocks(pages), offsets) >= 0.5
        return [
            [block.text for block in compress(page, is_main[start:])]
            for page, start in zip(pages, offsets)
        ]


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 1200,
    size: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> BlockLabeller:
    """Train on the ``html`` of at most ``max_pages`` rows and on ``layouts`` synthetic pages.

    Pages are sampled by a hash of their HTML and deduplicated. Each contributes at most
    ``TRAINING_BLOCKS`` consecutive blocks. If the table is empty, only synthetic pages are used.
    """
    layout_rng = Random(seed)
    examples = _sample_examples(pages, max_pages) + [
        _layout_to_example(SyntheticPage(layout_rng)) for _ in range(layouts)
    ]
    rng = np.random.default_rng(seed)
    network = BiLSTM.untrained(rng, NUM_FEATURES, size)
    # Zero the embeddings of unseen tags, whose random initial weights would skew predictions.
    is_seen = np.any([vectors.any(axis=0) for vectors, _ in examples], axis=0)
    network.weights["embedding"][~is_seen] = 0

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        vectors, labels = zip(*(examples[index] for index in batch_indices))
        offsets = sizes_to_offsets([len(page_labels) for page_labels in labels])
        return network.gradients(np.vstack(vectors), offsets, np.concatenate(labels))

    optimize_with_adam(network.weights, compute_batch_gradients, steps, rate=0.015)
    return BlockLabeller(network)


def _layout_to_example(layout: SyntheticPage) -> Example:
    blocks = leaf_blocks(layout.html)
    return vectorize_blocks([blocks]), np.int8(
        [block.text in layout.article for block in blocks]
    )


def _sample_examples(pages: DataFrame, max_pages: int) -> list[Example]:
    fraction = 2 * max_pages / max(pages.count(), 1)
    sampled = pages.select(
        F.make_valid_utf8(F.col("html").cast("string")).alias("html")
    )
    sampled = sampled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("html"), 11) / 2**53
    )
    sampled = sampled.filter(F.col("draw") < fraction).distinct()
    labelled = sampled.mapInArrow(
        _label_by_markup, "draw double, vectors binary, labels binary"
    )
    return [
        (
            np.frombuffer(vectors, np.float32).reshape(-1, NUM_FEATURES),
            np.frombuffer(labels, np.int8),
        )
        for _, vectors, labels in labelled.orderBy("draw").limit(max_pages).collect()
    ]


def _label_by_markup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        if blocks := leaf_blocks(page["html"]):
            start = Random(page["draw"]).randint(
                0, max(len(blocks) - TRAINING_BLOCKS, 0)
            )
            window = slice(start, start + TRAINING_BLOCKS)
            vectors = vectorize_blocks([blocks])[window]
            labels = np.int8(infer_markup_labels(blocks))[window]
            row = {
                "draw": page["draw"],
                "vectors": vectors.tobytes(),
                "labels": labels.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])
