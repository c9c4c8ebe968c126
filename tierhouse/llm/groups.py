"""Connected components of similar items that share buckets, without an all-pairs comparison.

A bucket of a million near-duplicates has a trillion pairs, but a million edges are enough to
connect it. The first pass therefore compares each member only with its bucket's representative.
The second pass checks the pairs that could still change the result: those in the same bucket but
in different components. The result is the same as comparing all pairs in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.conform import filter_without_pushdown
from tierhouse.operators.graph import connected_components
from tierhouse.operators.joins import fits_broadcast, lookup
from tierhouse.sources.scratch import materialize, materialize_with_metrics

PairPredicate = Callable[[Column, Column], Column]


def connected_groups(
    members: DataFrame,
    is_candidate: PairPredicate,
    load_content: Callable[[DataFrame], DataFrame],
    is_similar: PairPredicate,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return (node, component) for all nodes except each component's smallest, which is its id.

    ``members`` has columns bucket, node and rank, and is scanned several times. The member with
    the lowest rank represents its bucket. Two members are connected if their rows, as structs,
    satisfy ``is_candidate`` and their contents satisfy ``is_similar``. ``load_content`` fetches
    node and content only for nodes in candidate pairs. Pairs are small but can be expensive to
    compare, so ``num_partitions`` repartitions them to control parallelism.
    """

    def find_components(pairs: DataFrame, vertex: str) -> DataFrame:
        """Compute connected components over the ``vertex`` field of matching (one, other) pairs."""
        pairs = pairs.filter(is_candidate(F.col("one"), F.col("other"))).selectExpr(
            "one.node",
            "other.node AS partner",
            f"one.{vertex} AS a",
            f"other.{vertex} AS b",
        )
        if num_partitions:
            pairs = pairs.repartition(num_partitions, "node", "partner")
        pairs, metrics = materialize_with_metrics(pairs.distinct(), row_count())
        if not metrics["row_count"]:
            return pairs.selectExpr("a AS node", "b AS component")
        contents = materialize(
            load_content(pairs.selectExpr("explode(array(node, partner)) AS node"))
        )
        joined = lookup(pairs, contents, ["node"], "inner")
        joined = lookup(
            joined, contents.toDF("partner", "theirs"), ["partner"], "inner", pairs
        )
        if num_partitions and not fits_broadcast(contents):
            # Spark sizes a shuffle join's partitions by bytes, which would leave too few tasks.
            joined = joined.repartition(num_partitions, "node", "partner")
        return connected_components(
            filter_without_pushdown(
                joined, is_similar(F.col("content"), F.col("theirs"))
            )
        )

    row = F.struct("rank", "node", *members.drop("bucket", "rank", "node").columns)
    representatives = members.groupBy("bucket").agg(F.min(row).alias("other"))
    paired = lookup(
        members.select("bucket", row.alias("one")), representatives, ["bucket"], "inner"
    )
    groups = find_components(paired.filter("one.node != other.node"), "node")

    assigned = members.join(groups, "node", "left")
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    buckets = assigned.groupBy("bucket").agg(
        F.min_by("component", row).alias("leading"),
        F.expr("min(component) != max(component) AS mixed"),
    )
    unresolved = materialize(
        lookup(assigned, buckets.filter("mixed"), ["bucket"], "inner", members)
    )

    # Pair members outside the representative's component with the bucket's other components.
    left = unresolved.select("bucket", F.struct("*").alias("one"))
    right = unresolved.filter("component != leading").select(
        "bucket", F.struct("*").alias("other")
    )
    cross_component_pairs = lookup(left, right, ["bucket"], "inner").filter(
        "one.component = one.leading OR one.component < other.component"
    )
    return merge_groups(groups, find_components(cross_component_pairs, "component"))


def merge_groups(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap the component ids in ``groups`` using ``merges``, then append the ``merges`` rows."""
    mapping = merges.toDF("component", "moved_to")
    joined = lookup(groups, mapping, ["component"])
    component = F.coalesce("moved_to", "component").alias("component")
    return joined.select(groups.columns[0], component).union(merges)
