"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first four filter ``docs`` and preserve all its columns, regardless of their names. Every stage
returns an empty table for empty input, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import mixing
from tierhouse.llm.documents import ascii_lower, deduplicate_by_id, exclude_ids
from tierhouse.llm.exact import find_copies
from tierhouse.llm.language import train_language_model
from tierhouse.llm.minhash import find_near_copies
from tierhouse.llm.queries import (
    SOURCE_WEIGHTS,
    is_held_out,
    read_benchmark,
    read_table,
)
from tierhouse.sources.scratch import create_scratch_folder, scratch_scope

# Low enough to keep a document that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a low language confidence score.

    The model is trained on the labelled rows of ``docs``. If there are none, every text containing
    a letter is kept. The filter is applied per row, so duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    return docs.filter(model.accepts(F.col("text"), MIN_LANGUAGE_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring ASCII case and keeping the document with the smallest id.

    Null text is treated as empty. Rows with a null id are dropped, and one row is kept per id.
    """
    return exclude_ids(
        deduplicate_by_id(docs), find_copies(docs, ascii_lower).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    All texts without words are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return exclude_ids(
        deduplicate_by_id(docs), find_near_copies(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return read_benchmark(spark, sf_dir).decontaminate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix with the same total word count as ``docs``.

    Returns one row per document occurrence, to be read in position order, with columns doc_id,
    text, lang, source, n_chars, position, epoch and taken. A null source is mixed like any other.
    Texts without words and rows with a null id are excluded, and rows are deduplicated by id.
    """
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, mixing.cycled_weights(sizes, SOURCE_WEIGHTS))
    mix = mixing.mixed_texts(
        docs, mixing.fair_queue(sizes, targets), ["source", "lang"]
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return mix.select(
        "doc_id", "text", "lang", "source", n_chars, "position", "epoch", "taken"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space.

    A stage's scratch input and intermediate files are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs
