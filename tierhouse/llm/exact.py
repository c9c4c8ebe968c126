"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.documents import select_texts, filter_by_ids
from tierhouse.operators.joins import lookup
from tierhouse.sources.scratch import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_copies(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
    digest: Callable[[Column], Column] = lambda content: F.unhex(F.md5(content)),
    describe: Callable[[Column], Sequence[Column]] = lambda content: (),
) -> DataFrame:
    """Group exact duplicates: documents whose normalised texts are byte-identical.

    Returns one row per document: doc_id, keep_id (the group's smallest or largest id, per
    ``keep``), group_size, kept, the columns that ``describe`` derives from the normalised bytes,
    and content_hash.

    The first pass shuffles only hashes. Texts are reread only for documents that share a hash, and
    are grouped by their bytes, so collisions in ``digest`` cannot merge different texts. Duplicates
    are aggregated map-side before the shuffle, and the join splits skewed groups across tasks.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a
    null id are dropped, duplicate ids count once, and empty input returns no rows.
    """
    content = normalise(F.col("text")).cast("binary").alias("content")
    content_hash = digest(F.col("content")).alias("content_hash")
    texts = select_texts(docs)
    hashes = materialize(
        texts.select("doc_id", content).select(
            "doc_id", *describe(F.col("content")), content_hash
        )
    )

    dup_hashes = hashes.groupBy("content_hash").agg(row_count()).filter("row_count > 1")
    candidates = filter_by_ids(
        texts, lookup(hashes, materialize(dup_hashes), ["content_hash"], "left_semi")
    )
    candidates = materialize(
        candidates.select("doc_id", content).select("*", content_hash)
    )
    groups = candidates.groupBy("content_hash", "content").agg(
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), row_count("group_size")
    )
    members = lookup(
        candidates, materialize(groups), ["content_hash", "content"], "inner"
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return hashes.join(
        members.select("doc_id", "keep_id", "group_size"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *hashes.columns[1:],
    )
