"""Exact similarity join for strings within edit distance two, without a cross join.

Each known string is split into six segments. Two edits affect at most two segments, so a matching
string contains the other four unchanged, at slightly shifted offsets. Hashing those four gives a
fixed number of signatures per string, regardless of length, and only strings that share a signature
are compared. (This extends the partition filter of Li et al., Pass-Join, 2011.)

Strings generated from one template can produce a hot signature. They differ only in the two
unhashed segments, so the filter is reapplied to those until comparing is cheaper than filtering.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2

_SEGMENTS = 6

# Each cut holds the two unhashed segment indices and their length deltas from a known string.
_KNOWN_CUTS = [
    (first, second, 0, 0) for first, second in combinations(range(_SEGMENTS), 2)
]
_PROBE_CUTS = [
    (first, second, *deltas)
    for first, second in combinations(range(_SEGMENTS), 2)
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
    # Two edits within one segment are covered by pairing that segment with an adjacent one.
    and (second == first + 1 or max(map(abs, deltas)) < MAX_EDITS)
]


def find_fuzzy_matches(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Return all (probe, known, distance) matches with a Levenshtein distance of at most two.

    Both inputs must have one column of distinct, non-null strings. Distances count code points.
    """
    texts = union_by_name(
        df.toDF("text").selectExpr(
            "text", "text AS free", "0L AS signature", f"{is_known} AS known"
        )
        for df, is_known in ((probes, "false"), (known, "true"))
    )
    candidates = []
    while True:
        signatures = materialize(_extend_signatures(texts))
        hot_keys, metrics = materialize_with_metrics(
            _hot_signatures(signatures), row_count("signatures")
        )
        if not metrics["signatures"]:
            candidates.append(_join_on_signature(signatures))
            break
        candidates.append(
            _join_on_signature(lookup(signatures, hot_keys, ["signature"], "left_anti"))
        )
        texts = lookup(signatures, hot_keys, ["signature"], "left_semi")

    distances = union_by_name(candidates).withColumn(
        "distance", F.levenshtein("probe", "known", MAX_EDITS)
    )
    return distances.filter("distance >= 0").distinct()


def _extend_signatures(texts: DataFrame) -> DataFrame:
    """Extend each row's signature once per valid cut; ``free`` holds the text not yet hashed."""

    def to_sql_array(cuts: list[tuple[int, ...]]) -> str:
        return f"array({', '.join(f'struct{cut}' for cut in cuts)})"

    def substr_sql(start: str, end: str) -> str:
        return f"substr(free, {start} + 1, {end} - {start})"

    cuts = F.expr(
        f"inline(if(known, {to_sql_array(_KNOWN_CUTS)}, {to_sql_array(_PROBE_CUTS)}))"
    )
    hashed_parts = [
        substr_sql("0", "start_1"),
        substr_sql("end_1", "start_2"),
        substr_sql("end_2", "length(free)"),
    ]
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")
        .select("*", cuts.alias("first", "second", "growth_1", "growth_2"))
        .selectExpr("*", "length(free) - growth_1 - growth_2 AS size")
        .selectExpr(
            "*",
            f"int(size * first / {_SEGMENTS}) AS start_1",
            f"int(size * (first + 1) / {_SEGMENTS}) + growth_1 AS end_1",
            f"int(size * second / {_SEGMENTS}) + growth_1 AS start_2",
            f"int(size * (second + 1) / {_SEGMENTS}) + growth_1 + growth_2 AS end_2",
        )
        .filter("size >= 0 AND end_1 >= start_1 AND end_2 >= start_2")
        .selectExpr(
            "text",
            f"{substr_sql('start_1', 'end_1')} || {substr_sql('start_2', 'end_2')} AS free",
            f"xxhash64(signature, size, first, second, {', '.join(hashed_parts)}) AS signature",
            "known",
        )
        .distinct()
    )


def _hot_signatures(signatures: DataFrame) -> DataFrame:
    """Return signatures whose candidate pairs would outnumber the rows of another filter pass."""
    return (
        signatures.groupBy("signature")
        .agg(
            F.expr("count_if(known) AS knowns"),
            F.expr("count_if(NOT known) AS probes"),
            F.expr("max(length(free)) FILTER (WHERE known) AS free_length"),
        )
        .filter(f"free_length > {MAX_EDITS}")
        .filter(
            f"knowns * probes > knowns * {len(_KNOWN_CUTS)} + probes * {len(_PROBE_CUTS)}"
        )
        .select("signature")
    )


def _join_on_signature(signatures: DataFrame) -> DataFrame:
    known = signatures.filter("known").selectExpr("signature", "text AS known")
    probes = signatures.filter("NOT known").selectExpr("signature", "text AS probe")
    return lookup(known, probes, ["signature"], "inner").select("probe", "known")
