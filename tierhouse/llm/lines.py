"""Remove exact and near-duplicate lines.

Each distinct normalised line gets a SimHash of its words. The hash is split into
``max_distance + 2`` blocks, so by the pigeonhole principle two hashes within that Hamming distance
match on a pair of blocks. This finds lines with nearly identical words, but most similar lines
differ in more bits, so each line also gets character seeds derived from the similarity threshold.
Lines of similar length are joined on both key types. The candidate pairs are then verified by edit
distance and clustered into connected components.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.llm.documents import (
    attach_findings,
    evaluate_once,
    select_texts,
    filter_by_keys,
)
from tierhouse.llm.edits import within_edits
from tierhouse.llm.groups import connected_groups
from tierhouse.llm.neighbours import neighbours
from tierhouse.llm.seeds import allowed_edits, widest_seeds
from tierhouse.operators.conform import filter_without_pushdown
from tierhouse.operators.joins import lookup
from tierhouse.sources.scratch import materialize

SIMHASH_BITS = 63

# These columns form a 127-bit composite key that identifies a normalised line.
_LINE_KEY_COLUMNS = ["fingerprint", "simhash"]
_SHORTCUTS_FROM = 2_000


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    max_distance: int = 2,
    max_miss: float = 0.001,
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each connected component of similar lines.

    Each line is normalised to its lowercase alphanumeric words. Two lines are similar if their edit
    distance is at most ``1 - min_similarity`` times the length of the longer line. Occurrences are
    ordered by document id, then by line number.

    Similar lines are always found if their SimHashes differ in at most ``max_distance`` bits.
    Otherwise, the false negative rate for pairs at the similarity threshold is at most ``max_miss``
    for randomly placed edits, and higher for evenly spaced edits. With ``max_miss=0`` no pair is
    missed, but nearly all lines of similar length are compared.

    Returns one row per document: doc_id, n_lines, removed (zero-based line numbers) and text (the
    remaining lines, unchanged).

    Null text is treated as empty and has no lines. Lines without a letter or digit are always kept,
    and long lines are compared in full. Rows with a null id are dropped, rows that share an id are
    deduplicated, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1 or not 0 <= max_miss < 1:
        raise ValueError(
            "min_similarity must be a positive share, and max_miss a chance below 1"
        )
    texts_df = select_texts(docs)
    lines = F.split("text", "\n")
    lines_df = texts_df.select("doc_id", F.posexplode(lines).alias("number", "line"))
    lines_df = lines_df.select(F.struct("doc_id", "number").alias("place"), "line")
    hashes = F.inline(F.transform(F.array(_words(F.col("line"))), _line_hashes))
    hashed_df = filter_without_pushdown(
        lines_df.select("place", hashes), F.isnotnull("simhash")
    )
    hashed_df = hashed_df.withColumn("length", F.length("content"))
    occurrences_df = materialize(hashed_df.drop("content"))

    distinct_lines_df = occurrences_df.groupBy(*_LINE_KEY_COLUMNS, "length").agg(
        F.min("place").alias("node"), row_count("uses")
    )
    distinct_lines_df = materialize(distinct_lines_df)
    seed_config = widest_seeds(min_similarity, max_miss)
    edges_df = neighbours(
        hashed_df, distinct_lines_df, seed_config, block_masks(max_distance)
    )
    components_df = _cluster_similar_lines(
        lines_df, distinct_lines_df, edges_df, min_similarity
    )
    clustered_df = distinct_lines_df.join(components_df.hint("merge"), "node", "left")
    canonical_df = clustered_df.filter("uses > 1 OR component IS NOT NULL").select(
        *_LINE_KEY_COLUMNS, F.coalesce("component", "node").alias("keeper")
    )
    duplicates_df = (
        lookup(occurrences_df, canonical_df, _LINE_KEY_COLUMNS, "inner")
        .filter("place != keeper")
        .select("place.*")
    )

    removed_indices = F.coalesce(F.sort_array("removed"), F.array().cast("array<int>"))

    def join_remaining_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    return attach_findings(texts_df, duplicates_df, "removed", "number").select(
        "doc_id",
        F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        removed_indices.alias("removed"),
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(evaluate_once(lines, join_remaining_lines))
        .alias("text"),
    )


def simhash(features: Column) -> Column:
    """Compute the bitwise majority of the low 63 bits of a non-empty array of 64-bit hashes.

    Each 64-bit sum packs several counters, one lane per bit position (SWAR). Chunks of seven hashes
    are counted in 3-bit lanes, then those counts are summed in lanes wide enough for the whole
    array. Each wide lane starts at a bias chosen so that only a majority carries into its top bit.
    """
    size = F.size(features)

    def fill_lanes(width: int, value: int = 1) -> Column:
        return F.lit(sum(value << bit for bit in range(0, SIMHASH_BITS, width))).cast(
            "long"
        )

    def sum_lanes(values: Column, shift: int, mask: Column, initial: Column) -> Column:
        def add(acc: Column, value: Column) -> Column:
            return acc + (F.shiftright(value, shift) if shift else value).bitwiseAND(
                mask
            )

        return F.aggregate(values, initial, add)

    def compute_majority_bits(counts: Column, width: int) -> Column:
        bias = (
            F.lit((1 << width - 1) - 1).cast("long") - F.shiftright(size, 1)
        ) * fill_lanes(width)
        sums = (
            sum_lanes(counts, shift, fill_lanes(width, 7), bias)
            for shift in range(0, width, 3)
        )
        top_bits = (
            F.shiftright(total, width - 1).bitwiseAND(fill_lanes(width))
            for total in sums
        )
        return sum(F.shiftleft(bits, 3 * index) for index, bits in enumerate(top_bits))

    def reduce_counts(counts: Column) -> Column:
        return (
            F.when(size < 1 << 8, compute_majority_bits(counts, 9))
            .when(size < 1 << 20, compute_majority_bits(counts, 21))
            .otherwise(compute_majority_bits(counts, SIMHASH_BITS))
        )

    def combine_chunks(chunks: Column) -> Column:
        def count_bits(offset: int) -> Column:
            return F.transform(
                chunks,
                lambda chunk: sum_lanes(chunk, offset, fill_lanes(3), fill_lanes(3, 0)),
            )

        counts_by_offset = F.array(count_bits(2), count_bits(1), count_bits(0))
        return F.aggregate(
            counts_by_offset,
            fill_lanes(3, 0),
            lambda acc, counts: acc * 2 + reduce_counts(counts),
        )

    starts = F.sequence(F.lit(1), size, F.lit(7))
    return evaluate_once(
        F.transform(starts, lambda start: F.slice(features, start, 7)), combine_chunks
    )


def block_masks(max_distance: int) -> list[int]:
    """Return a bitmask per block pair. Hashes within ``max_distance`` bits match on at least one."""
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(offset, SIMHASH_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return [left | right for left, right in combinations(blocks, 2)]


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _line_hashes(words: Column) -> Column:
    features = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    return F.struct(
        F.xxhash64(words).alias("fingerprint"),
        F.when(F.size(words) > 0, evaluate_once(features, simhash)).alias("simhash"),
        F.array_join(words, " ").alias("content"),
    )


def _cluster_similar_lines(
    lines_df: DataFrame,
    distinct_lines_df: DataFrame,
    edges_df: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return (node, component) rows for distinct lines, each identified by its first occurrence.

    Each candidate edge forms a bucket, as does the tree it belongs to. If an edge fails
    verification, its subtrees can still be connected through other pairs in the tree's bucket.
    """
    endpoints_df = edges_df.withColumn(
        "fingerprint", F.explode(F.array("one", "other"))
    )
    endpoints_df = endpoints_df.selectExpr(
        "fingerprint", "explode(array(xxhash64(one, other), root)) AS bucket"
    )
    members_df = endpoints_df.distinct().join(
        distinct_lines_df.hint("merge"), "fingerprint"
    )
    members_df = materialize(
        members_df.selectExpr("bucket", "node", "-uses AS rank", "length")
    )

    def passes_length_filter(one: Column, other: Column) -> Column:
        max_length = F.greatest(one["length"], other["length"])
        return F.abs(one["length"] - other["length"]) <= allowed_edits(
            max_length, min_similarity
        )

    def load_contents(nodes_df: DataFrame) -> DataFrame:
        keys_df = nodes_df.select(F.xxhash64("node").alias("key")).distinct()
        matched_df = filter_by_keys(
            lines_df.withColumn("key", F.xxhash64("place")), keys_df, "key"
        )
        content = F.array_join(_words(F.col("line")), " ")
        return matched_df.select(F.col("place").alias("node"), content.alias("content"))

    is_similar = partial(_is_similar, min_similarity)
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return connected_groups(
        members_df, passes_length_filter, load_contents, is_similar, num_partitions
    )


def _is_similar(min_similarity: float, one: Column, other: Column) -> Column:
    """Check whether two lines are within the edit distance allowed by ``min_similarity``.

    Spark's ``levenshtein`` takes minutes on very long lines, so those use the ``within_edits`` UDF.
    """
    max_length = F.greatest(F.length(one), F.length(other))
    max_edits = allowed_edits(max_length, min_similarity)
    is_long = max_length > _SHORTCUTS_FROM
    # Spark evaluates the Python UDF for every row, so pass it empty strings for short lines.
    udf_inputs = (F.when(is_long, line).otherwise("") for line in (one, other))
    udf_result = F.udf(within_edits, "boolean", useArrow=False)(*udf_inputs, max_edits)

    def is_within_distance(threshold: Column) -> Column:
        return F.call_function("levenshtein", one, other, threshold) >= 0

    # Runtime grows with the threshold, so first try a much lower one that close duplicates meet.
    builtin_result = is_within_distance(
        F.shiftright(max_edits, 2)
    ) | is_within_distance(max_edits)
    return F.when(is_long, udf_result).otherwise(builtin_result)
