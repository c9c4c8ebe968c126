"""PageRank and connected components, implemented with iterative joins.

Each pass is materialized to scratch storage to truncate lineage, so losing an executor recomputes
at most one pass. Both algorithms run until convergence, with no iteration limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import count_or_zero, row_count
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.operators.skew import KeyHistogram, compute_key_histogram
from tierhouse.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_PASS = 6
_LINKS_PER_TASK = 100_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank for ``nodes`` (node) and unique ``edges`` (source, target, weight).

    Dangling nodes distribute their score evenly to all nodes. Returns node, weight_in, weight_out
    and score. Scores sum to 1, and each is within the relative ``tolerance`` of the exact solution.

    Up to scale, the scores solve ``x = base + damping * (incoming contributions from x)`` for any
    positive ``base``. Once a step changes no score by more than ``e * base``, every score is within
    relative error ``e`` of that solution; normalization can double the error.
    """
    node_weights = [
        nodes.select("node"),
        edges.selectExpr("source AS node", "weight AS weight_out"),
        edges.selectExpr("target AS node", "weight AS weight_in"),
    ]
    weight_sums = (
        count_or_zero(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    )
    nodes, node_metrics = materialize_with_metrics(
        union_by_name(node_weights).groupBy("node").agg(*weight_sums),
        row_count("nodes"),
        F.avg("weight_in").alias("mean_weight"),
    )
    if not node_metrics["nodes"]:
        return nodes.withColumn("score", F.lit(0.0))

    out_weights = nodes.selectExpr("node AS source", "weight_out")
    transitions = lookup(edges, out_weights, ["source"]).selectExpr(
        "source AS node", "target", "weight / weight_out AS share"
    )
    # A zero-share self-loop carries each node's weights and previous score through a step.
    self_loops = nodes.selectExpr("*", "node AS target", "0D AS share")
    links = materialize(union_by_name([transitions, self_loops]))
    histogram = compute_key_histogram(links, ["node"])

    base = 1 - damping
    initial_score = base + damping * F.col("weight_in") / (
        node_metrics["mean_weight"] or 1.0
    )
    scores = nodes.withColumn("score", initial_score)
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(
                _with_scores(links, scores, histogram), base, damping
            )
        scores, metrics = materialize_with_metrics(
            scores,
            F.expr("max(abs(score - previous)) AS change"),
            F.expr("sum(score) AS total"),
            F.expr("sum(if(weight_out = 0, score, 0)) AS stranded"),
        )
        if metrics["change"] <= 0.45 * tolerance * base:
            score = (F.col("score") / metrics["total"]).alias("score")
            return scores.select("node", "weight_in", "weight_out", score)
        # Match the base to the current scale, so later steps only have to correct relative scores.
        base = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / node_metrics["nodes"]


def _with_scores(
    links: DataFrame, scores: DataFrame, census: KeyHistogram
) -> DataFrame:
    """Join each link to its source node's score, salting the join for high-degree nodes.

    The shuffle of ``links`` is identical in every step, so it is reused within a pass.
    """
    scores = scores.select("node", "score").hint("merge")
    if not census.crowded:
        return links.join(scores, "node")
    num_salts = census.lanes()
    salted_links = links.withColumn("lane", F.pmod(F.xxhash64("target"), num_salts))
    replicated_scores = scores.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_links.join(replicated_scores, ["node", "lane"])


def _propagate_scores(
    scored_links: DataFrame, base: float, damping: float
) -> DataFrame:
    return scored_links.groupBy(F.col("target").alias("node")).agg(
        F.expr(f"{base}D + {damping}D * sum(score * share) AS score"),
        F.expr("max(score) FILTER (WHERE weight_in IS NOT NULL) AS previous"),
        F.expr("max(weight_in) AS weight_in"),
        F.expr("max(weight_out) AS weight_out"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, for undirected ``edges`` (a, b).

    Returns node and component for all connected nodes except each component's smallest. Uses the
    alternating large-star, small-star algorithm of Kiveris et al. (2014): the number of passes
    grows logarithmically with path length, and the edge count never increases.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    links, link_metrics = materialize_with_metrics(oriented.distinct(), row_count())
    # Graphs are often much smaller than the tables the session's shuffle partitions are sized for.
    num_partitions = 1 + link_metrics["row_count"] // _LINKS_PER_TASK
    while True:
        bidirectional = links.union(links.select("other", "node"))
        hubs = bidirectional.groupBy("node").agg(
            F.expr("least(node, min(other)) AS hub"), row_count("neighbours")
        )
        unconverged_count = F.expr(
            "count_if(hub < node AND neighbours > 1) AS unsettled"
        )
        hubs, metrics = materialize_with_metrics(
            hubs.coalesce(num_partitions), unconverged_count
        )
        if not metrics["unsettled"]:
            return links.withColumnRenamed("other", "component")

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = lookup(bidirectional.filter("other > node"), hubs, ["node"])
        links = materialize(
            large_star.selectExpr("other AS node", "hub AS other").coalesce(
                num_partitions
            )
        )

        # Small star: connect each node and its smaller neighbours to the smallest among them.
        min_neighbours = links.groupBy("node").agg(F.min("other").alias("hub"))
        small_star = lookup(links, min_neighbours, ["node"]).selectExpr(
            "if(other = hub, node, other) AS node", "hub AS other"
        )
        links = materialize(small_star.distinct().coalesce(num_partitions))
