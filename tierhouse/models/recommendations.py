"""Recommend products that a customer has not yet purchased.

Customers are clustered by purchase history (``taste`` is the cluster id) and recommended their
cluster's top products. Clustering alternates between computing each product's lift per cluster and
reassigning each customer to the cluster where their purchases score highest. Cluster counts are
smoothed with overall popularity, so clusters with sparse data fall back to the best sellers.

Every step is linear in the number of purchases, with no pairwise product or customer comparisons.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_to_key
from tierhouse.functions.measures import row_count
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.models.artifacts import write_report
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.operators.survivorship import top_per_key
from tierhouse.operators.windows import RunningSum, GroupTotal, ordered_scan
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tierhouse.sources.warehouse import Warehouse

RECOMMENDATIONS = "gold.product_recommendations"
HOLD_OUT_FROM = date(2017, 10, 1)

TASTES = 64

# Keep iterating while the reassignment count is at most this fraction of the previous iteration's.
_SETTLING = 0.8
_RANKS_PER_CHUNK = 10_000

# Smoothing prior: the minimum pseudo-count per cluster, distributed by overall popularity.
_PRIOR_PURCHASES = 200

_PAIR = ["customer_id", "product_key"]


def purchases(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null (customer, product) pairs from sales with a calendar date."""
    return filter_dated_sales(sales).select(_PAIR).dropna().distinct()


def popular_products(purchased: DataFrame) -> DataFrame:
    """Return each product's 1-based ``popularity`` rank and its ``overall_share`` of purchases."""
    buyer_counts = purchased.groupBy("product_key").agg(
        F.expr("-count(*) AS fewer_buyers")
    )
    return ordered_scan(
        buyer_counts,
        [],
        ["fewer_buyers", "product_key"],
        popularity=RunningSum(F.lit(1)),
        total=GroupTotal("fewer_buyers"),
    ).selectExpr("product_key", "popularity", "fewer_buyers / total AS overall_share")


def _initial_clusters(
    purchased: DataFrame, popularity: DataFrame, tastes: int
) -> DataFrame:
    """Seed one cluster per best seller and assign customers by their least popular seed product."""
    return (
        lookup(
            purchased, popularity.filter(F.col("popularity") <= tastes), ["product_key"]
        )
        .groupBy("customer_id")
        .agg(row_count("owned"), F.expr("coalesce(max(popularity), 1) AS taste"))
    )


def _cluster_sizes(members: DataFrame) -> DataFrame:
    """Broadcast one row per cluster with its total purchases and the maximum per member."""
    sizes = members.groupBy("taste").agg(
        F.sum("owned").alias("size"), F.max("owned").alias("most")
    )
    return F.broadcast(sizes)


def _count_buyers(purchased: DataFrame, members: DataFrame) -> DataFrame:
    member_purchases = lookup(purchased, members, ["customer_id"])
    return member_purchases.groupBy("product_key", "taste").agg(row_count("buyers"))


def _reassign_clusters(
    purchased: DataFrame, members: DataFrame, popularity: DataFrame, tastes: int
) -> DataFrame:
    """Reassign each customer to their highest-scoring cluster, using leave-one-out buyer counts."""
    counts = (
        _count_buyers(purchased, members)
        .join(_cluster_sizes(members), "taste")
        .join(popularity, "product_key")
        .withColumn("excess", F.expr("buyers - size * overall_share"))
    )

    # Integer votes make the sums order-independent, so tie-breaking is deterministic across runs.
    def build_votes_sql(own_purchases: int) -> str:
        expected = f"((size + {_PRIOR_PURCHASES}) * overall_share)"
        vote = f"int(1e4 * log1p(greatest(excess - {own_purchases}, 0) / {expected}))"
        return ", ".join(
            f"max(if(taste = {cluster}, {vote}, 0))" for cluster in range(1, tastes + 1)
        )

    # Pack the votes for all clusters into one row per product so the join does not fan out.
    product_votes = counts.groupBy("product_key").agg(
        F.expr(f"array({build_votes_sql(0)}) AS for_others"),
        F.expr(f"array({build_votes_sql(1)}) AS for_members"),
    )
    totals = (
        f"sum(if(taste = {n + 1}, for_members[{n}], for_others[{n}]))"
        for n in range(tastes)
    )
    member_purchases = lookup(purchased, members, ["customer_id"])
    return (
        lookup(
            member_purchases,
            materialize(product_votes),
            ["product_key"],
            keys_from=purchased,
        )
        .groupBy("customer_id", "owned", F.col("taste").alias("before"))
        .agg(F.expr(f"array({', '.join(totals)}) AS votes"))
        .withColumn("taste", F.expr("array_position(votes, array_max(votes))"))
        .drop("votes")
    )


def _explode_ranks(rows: DataFrame, max_rank: str) -> DataFrame:
    """Explode each row into ranks 1 to ``max_rank``, repartitioning in chunks to limit skew."""
    chunks = rows.withColumn(
        "rank", F.expr(f"explode(sequence(1L, {max_rank}, {_RANKS_PER_CHUNK}))")
    )
    ranks_sql = (
        f"explode(sequence(rank, least(rank + {_RANKS_PER_CHUNK - 1}, {max_rank})))"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("rank", F.expr(ranks_sql))


def _rank_products_by_cluster(
    purchased: DataFrame, members: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Rank each cluster's products by smoothed purchase share, to the depth its members need."""
    sizes = _cluster_sizes(members)
    max_rank = f"most + {places}"
    # Among products with no purchases in a cluster, only the most popular can rank within max_rank.
    ranks = _explode_ranks(
        members.groupBy("taste").agg(F.max("owned").alias("most")), max_rank
    )
    fallbacks = ranks.join(popularity, F.expr("rank = popularity"))
    fallbacks = fallbacks.selectExpr("product_key", "taste", "0L AS buyers")
    prior = f"({_PRIOR_PURCHASES} + size / 2)"
    scored = materialize(
        union_by_name([_count_buyers(purchased, members), fallbacks])
        .groupBy("product_key", "taste")
        .agg(F.sum("buyers").alias("buyers"))
        .join(sizes, "taste")
        .join(popularity, "product_key")
        .withColumn(
            "score", F.expr(f"(buyers + {prior} * overall_share) / (size + {prior})")
        )
        .selectExpr("taste", "most", "product_key", "score", "-score AS descending")
    )
    order_by = ["descending", "product_key"]
    rank = RunningSum(F.lit(1))
    ranked = ordered_scan(scored, ["taste"], order_by, rank=rank).filter(
        f"rank <= {max_rank}"
    )
    return ranked.select("taste", "rank", "product_key", "score")


def _top_unpurchased_products(
    purchased: DataFrame, members: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top ``places`` unpurchased products.

    For a customer with n purchased products, only the first n + ``places`` ranks are needed.
    """
    ranks = _explode_ranks(members, f"owned + {places}")
    candidates = lookup(ranks, rankings, ["taste", "rank"]).filter(
        "product_key IS NOT NULL"
    )
    unpurchased = candidates.join(purchased, _PAIR, "left_anti")
    top_products = top_per_key(unpurchased, ["customer_id"], ["rank"], places)
    return top_products.select("customer_id", "place", "product_key", "score")


def recommend(
    purchased: DataFrame, popularity: DataFrame, places: int = 5, tastes: int = TASTES
) -> DataFrame:
    """Recommend each customer's top unpurchased products, with their ``place`` and ``score``.

    ``tastes`` is the number of clusters: more capture finer preferences but need more purchases.
    Clustering stops when the reassignment count reaches zero or stops falling fast enough.
    """
    members = materialize(_initial_clusters(purchased, popularity, tastes))
    moves = [math.inf] * 2
    while 0 < moves[-1] <= _SETTLING * moves[-2]:
        moved_count = F.expr("count_if(taste != before) AS moved")
        members, metrics = materialize_with_metrics(
            _reassign_clusters(purchased, members, popularity, tastes), moved_count
        )
        members = members.drop("before")
        moves = [*moves, metrics["moved"]]
    return _top_unpurchased_products(
        purchased,
        members,
        _rank_products_by_cluster(purchased, members, popularity, places),
        places,
    )


def recommend_best_sellers(
    purchased: DataFrame, popularity: DataFrame, places: int = 5
) -> DataFrame:
    """Recommend the most popular unpurchased products, as a single-cluster baseline."""
    members = purchased.groupBy("customer_id").agg(
        row_count("owned"), F.lit(0).alias("taste")
    )
    ranking = popularity.selectExpr(
        "0 AS taste", "popularity AS rank", "product_key", "overall_share AS score"
    )
    return _top_unpurchased_products(purchased, members, ranking, places)


@scratch_scope()
def backtest(
    warehouse: Warehouse,
    hold_out_from: date = HOLD_OUT_FROM,
    places: int = 5,
    tastes: int = TASTES,
) -> DataFrame:
    """Write recommendations from purchases before ``hold_out_from`` and report holdout hits."""
    is_training = F.col("order_date_key") < date_to_key(hold_out_from)
    purchased = materialize(purchases(warehouse.sales.filter(is_training)))
    popularity = materialize(popular_products(purchased))
    stored = warehouse.replace(
        RECOMMENDATIONS, recommend(purchased, popularity, places, tastes)
    )

    baseline = recommend_best_sellers(purchased, popularity, places)
    hits = union_by_name([stored.withColumn("is_model", F.lit(True)), baseline]).join(
        purchases(warehouse.sales.filter(~is_training)), _PAIR, "left_semi"
    )
    hit_counts = (
        "count(is_model) AS model_hits",
        "count_if(is_model IS NULL) AS baseline_hits",
    )
    write_report(warehouse, RECOMMENDATIONS, hits.selectExpr(*hit_counts))
    return stored
