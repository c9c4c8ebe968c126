"""Shared document and word definitions, and document filters that avoid shuffling text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.joins import lookup
from tierhouse.sources.scratch import materialize, materialize_with_metrics

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

# Maximum number of 64-bit keys to broadcast; the default takes about 64 MB in memory.
BROADCAST_KEYS_SETTING = "spark.tierhouse.llm.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preserving all columns.

    For duplicate ids, keep the row whose text sorts last, breaking ties on the other columns.
    Finding duplicates takes one scan of the ids. If the duplicate ids fit the broadcast limit,
    only their rows are shuffled.
    """
    df = df.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        df.groupBy("doc_id").agg(row_count()).filter("row_count > 1").select("doc_id")
    )
    duplicate_count = duplicate_ids.count()
    if not duplicate_count:
        return df
    if duplicate_count > _get_broadcast_limit(df):
        return _select_max_row_per_id(df)
    duplicate_ids = F.broadcast(materialize(duplicate_ids))
    join_condition = df["doc_id"] == duplicate_ids["doc_id"]
    deduplicated = _select_max_row_per_id(
        df.join(duplicate_ids, join_condition, "left_semi")
    )
    return df.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def _select_max_row_per_id(df: DataFrame) -> DataFrame:
    packed = df.select("doc_id", "text", F.struct("*").alias("row"))
    sort_key = F.struct("text", F.col("row").cast("string"))
    return (
        packed.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null text becomes an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_id(
        df.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def materialize_keys(keys: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize distinct 64-bit keys. Return them and whether they fit the broadcast limit."""
    keys, metrics = materialize_with_metrics(keys, row_count())
    return keys, metrics["row_count"] <= _get_broadcast_limit(keys)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
        )
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys`` on the possibly skewed 64-bit column ``name``."""
    keys, can_broadcast = materialize_keys(keys.select(name))
    if can_broadcast:
        return df.join(F.broadcast(keys), name, "left_semi")
    return lookup(df, keys, [name], "left_semi")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in the distinct ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in the distinct ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids, can_broadcast = materialize_keys(ids.select("doc_id"))
    return docs.join(
        F.broadcast(ids) if can_broadcast else ids, docs["doc_id"] == ids["doc_id"], how
    )


def attach_findings(
    texts: DataFrame, findings: DataFrame, name: str, value: Column | str
) -> DataFrame:
    """Add an array column ``name`` with each document's findings, or null if it has none.

    The array's size is bounded by the document's length.
    """
    findings_by_doc = findings.groupBy("doc_id").agg(F.collect_list(value).alias(name))
    return texts.hint("merge").join(findings_by_doc, "doc_id", "left")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
