"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import mixing
from tierhouse.llm.contamination import Benchmark
from tierhouse.llm.documents import ascii_lower
from tierhouse.llm.exact import find_copies
from tierhouse.llm.language import train_language_model
from tierhouse.llm.lines import remove_repeated_lines
from tierhouse.llm.main_text import train_block_labeller
from tierhouse.llm.minhash import find_near_copies
from tierhouse.llm.passages import remove_repeated_passages
from tierhouse.llm.personal_data import KINDS, PATTERNS, find_personal_data
from tierhouse.llm.suffixes import remove_repeated_bytes

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Read the benchmark items, treating the last sentence of each text as its answer."""
    split_pos = F.length(F.regexp_extract("text", r"(?s)^.*[.?!:]\s+(?=\S)", 0))
    question = F.left("text", split_pos)
    answer = F.substr("text", split_pos + 1)
    items = read_table(spark, data_dir, "benchmark")
    return Benchmark(
        items.select("item_id", question.alias("question"), answer.alias("answer"))
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from language model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(~is_held_out())).predict(
        F.col("text")
    )
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest-overlap match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = read_benchmark(spark, data_dir).leaks(docs)
    top_match = F.min_by(
        F.struct(*leaks.columns[1:]), F.struct(-F.col("overlap"), "item_id")
    )
    leaks = leaks.groupBy("doc_id").agg(
        F.size(F.collect_set("item_id")).cast("long").alias("n_items"),
        top_match.alias("worst"),
    )
    joined = docs.select("doc_id").dropna().distinct().join(leaks, "doc_id", "left")
    return joined.fillna({"n_items": 0}).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "worst.*"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by 5-word shingles, with a similarity threshold of 0.75."""
    return find_near_copies(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    pages = read_table(spark, data_dir, "pages")
    text = F.array_join(train_block_labeller(pages).main_blocks(F.col("html")), " ")
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output hash."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, mixing.cycled_weights(sizes, SOURCE_WEIGHTS))
    usage = mixing.fair_queue(sizes, targets).groupBy("doc_id")
    usage = usage.agg(
        F.sum("taken").alias("taken"), F.min("position").alias("first_position")
    )
    mixed = (
        mixing.with_targets(sizes, targets)
        .join(usage, "doc_id", "left")
        .fillna({"taken": 0})
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans, including revealing terms."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Iterable[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(PATTERNS), 256).alias("base_sha256"),
        format_spans(KINDS).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = F.size("removed").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences and return each document's removal stats and output hash."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_copies(
        read_table(spark, data_dir, "documents"),
        ascii_lower,
        keep="largest",
        describe=lambda content: [F.sha2(content, 256).alias("text_sha256")],
    ).drop("content_hash")
