"""Source mixing to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in random order, repeated once per epoch. A document's
virtual finish time is the source's cumulative word count at the end of that document, divided by
the source's target. Sorting all queues by that time interleaves them so that every prefix of the
mix has the target proportions, and the mix is truncated at the word budget. All running sums are
range-partitioned, so neither a huge source nor a huge number of sources ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.documents import SPACES, deduplicate_by_id, word_count
from tierhouse.operators.joins import join_null_safe, lookup
from tierhouse.operators.windows import (
    RunningSum,
    GroupTotal,
    ordered_scan,
    scan_in_ranges,
)
from tierhouse.sources.scratch import materialize


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return doc_id, source and size (the word count of the full text) for each document.

    A null text has size 0, and a null source is treated as a source of its own. Rows with a null
    id are dropped, the rest are deduplicated by id, and empty input gives no rows.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", F.col("source").cast("string"))
    )
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        sizes.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked = ordered_scan(sources, [], ["unnamed", "source"], rank=RunningSum(F.lit(1)))
    weight = F.lit([float(value) for value in cycle])[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate a word budget across sources, returning source, source_size and target.

    The budget is ``budget_share`` of the total word count, split by ``weights`` (source, weight).
    Targets are capped at ``max_epochs`` times the source's size. The excess is redistributed by
    weight, and is discarded only when every source is capped. A source without a positive weight
    gets nothing, and one with multiple weights uses the maximum.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = join_null_safe(totals, weights, ["source"], "left")
    sources = sources.withColumns(
        {"weight": weight, "room": capacity, "full_at": F.try_divide(capacity, weight)}
    )
    sources = materialize(sources)

    # Water-filling: sources reach capacity in ``full_at`` order. For each source, compute the words
    # per unit of weight assuming all earlier ones are capped. The maximum is the true fill level.
    cumulative = ordered_scan(
        sources,
        [],
        ["full_at", "source"],
        room_upto=RunningSum("room"),
        weight_upto=RunningSum("weight"),
        all_weight=GroupTotal("weight"),
        all_words=GroupTotal("source_size"),
    )
    remaining_words = F.col("all_words") * budget_share - F.expr("room_upto - room")
    remaining_weight = F.expr("greatest(all_weight - weight_upto, 0) + weight")
    fill_level = (
        cumulative.filter("weight > 0")
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("room").cast("double"), F.col("weight") * fill_level)
    return sources.select("source", "source_size", target.alias("target"))


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add source_size and target to each document with a null-safe join on source."""
    join_key = F.struct("source").alias("queue")
    targets = targets.select(join_key, "source_size", "target")
    return lookup(sizes.select("*", join_key), targets, ["queue"], "inner").drop(
        "queue"
    )


def fair_queue(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mix, one row per document segment: position, doc_id, epoch, size, skipped, taken.

    ``position`` is the segment's word offset in the mix. The segment covers ``taken`` words after
    the document's first ``skipped``. Segments are whole documents, except that the document in
    which a source reaches its target is split in two, and the last segment is truncated at the
    budget. A source therefore falls short of its target by less than a word, regardless of document
    length. Documents without words are excluded. The mix is deterministic for a given ``seed``,
    with ties broken by ascending id.
    """
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    shuffled = sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    queued = scan_in_ranges(
        shuffled, ["source"], ["draw", "doc_id"], {"upto": RunningSum("size")}
    )
    queued = with_targets(queued, targets).filter("target > 0")

    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    segments = (
        queued.withColumn("epoch", F.explode(epochs))
        .withColumn("before", F.expr("epoch * source_size + upto - size"))
        .withColumn("due", F.expr("greatest(0, least(size, floor(target) - before))"))
        .selectExpr("*", "stack(2, 0L, due, due, size - due) AS (skipped, words)")
        .filter("words > 0")
        .withColumn("finish", F.expr("(before + skipped + words) / target"))
        .select("finish", "doc_id", "epoch", "size", "skipped", "words")
    )
    sort_keys = ["finish", "doc_id", "epoch", "skipped"]
    mixed = ordered_scan(segments, [], sort_keys, sent=RunningSum("words"))
    mixed = mixed.withColumn("position", F.expr("sent - words")).filter(
        F.col("position") < budget
    )
    segment_size = F.least("words", budget - F.col("position")).alias("taken")
    return mixed.select("position", "doc_id", "epoch", "size", "skipped", segment_size)


def mixed_texts(
    docs: DataFrame, mix: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each ``mix`` segment's doc_id, text, extra ``columns``, position, epoch and taken."""
    words = F.regexp_extract_all("text", F.lit(rf"\G[{SPACES}]*+[^{SPACES}]++"), 0)
    segment_words = F.slice(
        words, F.col("skipped").cast("int") + 1, F.col("taken").cast("int")
    )
    text = F.when(F.expr("taken = size"), F.col("text")).otherwise(
        F.array_join(segment_words, "")
    )
    segments = deduplicate_by_id(docs.select("doc_id", "text", *columns)).join(
        mix, "doc_id"
    )
    return segments.select(
        "doc_id", text.alias("text"), *columns, "position", "epoch", "taken"
    )
