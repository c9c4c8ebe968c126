"""Exact frequent pair and frequent itemset mining for baskets of any size.

Itemsets are built level by level: two frequent itemsets that differ only in their last item form a
candidate. Baskets are kept as rows and never collected into arrays.

Items are paired directly only within baskets of bounded size. Larger baskets go through a prefix
filter (Bayardo et al., 2007): a pair with minimum support ``m`` must co-occur in a basket that is
not among the ``m - 1`` largest of either item. Those largest baskets are therefore held out of
candidate generation, and only checked for the candidates that other baskets generate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.operators.survivorship import top_per_key
from tierhouse.session import get_shuffle_partitions
from tierhouse.sources.scratch import materialize, materialize_with_metrics

LARGE_BASKET = 100

_ITEMSET_COLUMNS = ["prefix", "item"]
_MEMBER_COLUMNS = ["basket", *_ITEMSET_COLUMNS]
_PAIR_COLUMNS = ["prefix", "item", "partner"]


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) rows. ``size`` is null except in large baskets."""

    members: DataFrame
    count: int
    any_large: bool

    @classmethod
    def of(
        cls, df: DataFrame, basket: str, item: str, size_threshold: int = LARGE_BASKET
    ) -> Baskets:
        """Build baskets from ``df``, dropping rows with a null basket or item."""
        rows = df.select(basket, item).toDF("basket", "item").dropna().distinct()
        members = materialize(rows)
        sizes = members.groupBy("basket").agg(row_count("size"))
        count, max_size = sizes.agg(row_count(), F.max("size")).collect()[0]
        any_large = bool(count) and max_size > size_threshold
        if any_large:
            members = lookup(
                members,
                materialize(sizes.filter(F.col("size") > size_threshold)),
                ["basket"],
            )
        else:
            members = members.withColumn("size", F.lit(None).cast("long"))
        empty_prefix = F.array().cast(
            f"array<{rows.schema['item'].dataType.simpleString()}>"
        )
        return cls(members.withColumn("prefix", empty_prefix), count, any_large)


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs (item < partner) that occur in at least ``min_support`` baskets.

    ``baskets`` is the pair's support count; ``item_baskets`` and ``partner_baskets`` are per item.
    """
    items = materialize(
        _filter_by_support(baskets.members, _ITEMSET_COLUMNS, min_support).drop(
            "prefix"
        )
    )
    members = lookup(baskets.members, items, ["item"], "left_semi")
    pairs = materialize(
        _PairGenerator(members, min_support, baskets.any_large)
        .frequent()
        .drop("prefix")
    )
    with_item_support = lookup(pairs, items.toDF("item", "item_baskets"), ["item"])
    return lookup(
        with_item_support,
        items.toDF("partner", "partner_baskets"),
        ["partner"],
        keys_from=pairs,
    )


def frequent_sets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return itemsets in at least ``min_support`` baskets: sorted ``items`` and a ``baskets`` count."""
    levels = []
    occurrences = baskets.members
    generator = None
    pairs = None
    itemsets = _filter_by_support(occurrences, _ITEMSET_COLUMNS, min_support)
    next_level_exprs = "array_append(prefix, item) AS prefix", "partner AS item"
    itemsets, metrics = materialize_with_metrics(itemsets, row_count("sets"))
    while True:
        levels.append(
            itemsets.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(levels):
            return union_by_name(levels)
        if generator:
            occurrences = generator.meetings(pairs).selectExpr(
                "basket", "size", *next_level_exprs
            )
        members = materialize(
            lookup(occurrences, itemsets, _ITEMSET_COLUMNS, "left_semi")
        )
        generator = _PairGenerator(members, min_support, baskets.any_large)
        pairs, metrics = materialize_with_metrics(
            generator.frequent(), row_count("sets")
        )
        itemsets = pairs.selectExpr(*next_level_exprs, "baskets")


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    support = occurrences.groupBy(keys).agg(row_count("baskets"))
    return support.filter(F.col("baskets") >= min_support)


class _PairGenerator:
    """Generates pairs of items that share a prefix and co-occur in a basket."""

    def __init__(self, members: DataFrame, min_support: int, any_large: bool):
        self._min_baskets = min_support
        self._any_large = any_large
        self._ordinary = members.filter("size IS NULL")
        if any_large:
            self._large = materialize(members.filter("size IS NOT NULL"))
            held_out = top_per_key(
                self._large,
                _ITEMSET_COLUMNS,
                [F.desc("size"), "basket"],
                min_support - 1,
            )
            self._held = materialize(held_out.drop("place"))
            self._proposing = materialize(
                self._large.join(self._held, _MEMBER_COLUMNS, "left_anti")
            )

    def _proposed(
        self, filter_members: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        small_baskets = filter_members(self._ordinary)
        pairs = _join_item_pairs(small_baskets, small_baskets, ["basket", "prefix"])
        if not self._any_large:
            return pairs
        return union_by_name(
            [pairs, _join_item_pairs_salted(filter_members(self._proposing))]
        )

    def frequent(self) -> DataFrame:
        """Return frequent pairs with a ``baskets`` count, generating and counting candidates once."""
        if not self._any_large:
            return _filter_by_support(
                self._proposed(), _PAIR_COLUMNS, self._min_baskets
            )
        partial_support = (
            self._proposed().groupBy(_PAIR_COLUMNS).agg(row_count("baskets"))
        )

        # Extra support can only come from baskets that contain both items and are held out for one.
        item_counts = union_by_name(
            [self._large, self._held.withColumn("held", F.lit(True))]
        ).groupBy(_ITEMSET_COLUMNS)
        counts = F.expr(
            "struct(count(held) AS held, count_if(held IS NULL) AS large) AS room"
        )
        item_counts = materialize(item_counts.agg(counts))
        with_bounds = partial_support.join(item_counts, _ITEMSET_COLUMNS, "left").join(
            item_counts.toDF("prefix", "partner", "other"),
            ["prefix", "partner"],
            "left",
        )
        max_extra_support = (
            "least(coalesce(room.held + other.held, 0), room.large, other.large)"
        )
        candidates = with_bounds.filter(
            f"baskets + {max_extra_support} >= {self._min_baskets}"
        )
        candidates = materialize(candidates.select(*_PAIR_COLUMNS, "baskets"))

        extra_support = self._in_held_baskets(candidates).withColumn(
            "baskets", F.lit(1)
        )
        totals = (
            union_by_name([candidates, extra_support])
            .groupBy(_PAIR_COLUMNS)
            .agg(F.sum("baskets").alias("baskets"))
        )
        return totals.filter(F.col("baskets") >= self._min_baskets)

    def meetings(self, pairs: DataFrame) -> DataFrame:
        """Return per-basket co-occurrences of the items in ``pairs``, complete only for ``pairs``."""
        pair_items = pairs.selectExpr("prefix", "explode(array(item, partner)) AS item")
        pair_items = materialize(pair_items.distinct())
        candidates = self._proposed(
            lambda df: lookup(df, pair_items, _ITEMSET_COLUMNS, "left_semi")
        )
        return (
            union_by_name([candidates, self._in_held_baskets(pairs)])
            if self._any_large
            else candidates
        )

    def _in_held_baskets(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(_PAIR_COLUMNS)
        as_partner = {"item": "partner"}
        item_held_out = lookup(pairs, self._held, _ITEMSET_COLUMNS, "inner").join(
            self._large.withColumnsRenamed(as_partner),
            ["basket", "prefix", "partner"],
            "left_semi",
        )
        only_partner_held_out = lookup(
            pairs,
            self._held.withColumnsRenamed(as_partner),
            ["prefix", "partner"],
            "inner",
        ).join(self._proposing, _MEMBER_COLUMNS, "left_semi")
        return union_by_name([item_held_out, only_partner_held_out])


def _join_item_pairs(items: DataFrame, partners: DataFrame, on: list[str]) -> DataFrame:
    return items.join(partners.selectExpr(*on, "item AS partner"), on).filter(
        "item < partner"
    )


def _join_item_pairs_salted(members: DataFrame) -> DataFrame:
    """Pair the remaining items of large baskets, salting to split each basket across tasks."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    num_salts = f"least(ceil(size / {LARGE_BASKET}), {num_partitions})"
    on = ["basket", "prefix", "lane"]
    items = members.withColumn("lane", F.expr(f"pmod(xxhash64(item), {num_salts})"))
    partners = members.withColumn(
        "lane", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return _join_item_pairs(
        items.repartition(num_partitions, *on), partners.hint("merge"), on
    ).drop("lane")
