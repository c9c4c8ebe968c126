"""Compare graph, itemset and fuzzy-matching operators with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, exact_pagerank
from tests.support import assert_rows_equal, settings
from tierhouse.operators import graph, itemsets
from tierhouse.operators.fuzzy import find_fuzzy_matches
from tierhouse.operators.graph import connected_components, pagerank
from tierhouse.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tierhouse.session import create_literal_df


def table(spark, rows, schema):
    names = [column.split()[0] for column in schema.split(",")]
    return create_literal_df(spark, (dict(zip(names, row)) for row in rows), schema)


def test_pagerank_is_within_tolerance_with_cycles_dangling_and_isolated_nodes(spark):
    edges = {
        (1, 2): 5,
        (2, 1): 1,
        (3, 1): 2,
        (3, 4): 1,
        **{(n, 3): 1 for n in range(10, 40)},
    }
    nodes = sorted({99, *(node for edge in edges for node in edge)})
    scores = pagerank(
        table(spark, zip(nodes), "node long"),
        table(
            spark,
            ((*e, w) for e, w in edges.items()),
            "source long, target long, weight long",
        ),
    ).collect()
    assert {row.node: row.score for row in scores} == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-3
    )
    assert (3, 30, 3) in [row[:3] for row in scores]


def test_pagerank_spreads_hub_edges_across_salt_buckets(spark, as_if_huge, monkeypatch):
    salt_counts = Counter()
    original_with_scores = graph._with_scores

    def with_scores_spy(*args):
        scored_df = original_with_scores(*args)
        if not salt_counts:
            salt_counts.update(
                row.lane for row in scored_df.filter("node = 0").collect()
            )
        return scored_df

    monkeypatch.setattr(graph, "_with_scores", with_scores_spy)
    edges = {(0, n): 1 for n in range(1, 400)}
    scores = pagerank(
        table(spark, [(0,)], "node long"),
        table(
            spark,
            ((*edge, 1) for edge in edges),
            "source long, target long, weight long",
        ),
    ).collect()
    expected = exact_pagerank(list(range(400)), edges)
    assert {row.node: row.score for row in scores} == pytest.approx(expected, rel=1e-3)
    assert max(salt_counts.values()) < len(edges) / 4


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_huge):
    chain = random.Random(3).sample(range(1000, 2000), 120)
    hub_edges = [(500, n) for n in range(-3, 200)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (7000, 7001), (8000, 8000)]
    expected = {node: min(chain) for node in chain} | dict.fromkeys(
        [500, *range(-3, 200)], -3
    )
    result_df = connected_components(table(spark, edges + edges[:5], "a long, b long"))
    assert_rows_equal(
        result_df,
        [(7001, 7000), *(pair for pair in expected.items() if pair[0] != pair[1])],
    )


@pytest.mark.parametrize("large", [100, 4, 0], ids=["no large baskets", "some", "only"])
def test_frequent_pairs_and_sets_are_exact(spark, large):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(9), rng.choice([1, 2, 3, 4, 6]))) for _ in range(30)
    ]
    baskets += [list(range(11)), list(range(2, 12))]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    items_df = table(spark, [*rows, *rows[:9], (None, 1), (1, None)], "b long, i long")
    support_counts = Counter(
        s for b in baskets for n in range(len(b)) for s in combinations(b, n + 1)
    )
    frequent = {items: count for items, count in support_counts.items() if count >= 4}

    prepared = Baskets.of(items_df, "b", "i", large)
    assert prepared.count == len(baskets)
    assert_rows_equal(
        frequent_sets(prepared, 4), [(list(s), count) for s, count in frequent.items()]
    )
    assert_rows_equal(
        frequent_pairs(prepared, 4).select(
            "item", "partner", "baskets", "partner_baskets"
        ),
        [(*s, count, frequent[s[1:]]) for s, count in frequent.items() if len(s) == 2],
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    # Generating all item pairs for these baskets would produce ten billion rows.
    large_df = spark.range(200_000).selectExpr("id % 2 AS b", "id DIV 2 AS i")
    small_df = table(spark, [(5, 10), (5, 20), (5, -1)], "b long, i long")
    pairs_df = frequent_pairs(Baskets.of(large_df.union(small_df), "b", "i"), 3)
    assert_rows_equal(pairs_df.select("item", "partner", "baskets"), [(10, 20, 3)])


def test_pair_generation_for_many_large_baskets_is_balanced_across_partitions(
    spark, as_if_huge
):
    items_df = spark.range(12_000).selectExpr(
        "id % 12 AS b", "id DIV 12 + id % 12 * 450 AS i"
    )
    generator = itemsets._PairGenerator(
        Baskets.of(items_df, "b", "i").members, 3, any_large=True
    )
    pairs_df = generator.frequent()
    assert pairs_df.count() == 10 * 100 * 99 // 2
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = (
            generator.meetings(pairs_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        max(row["count"] for row in partition_sizes)
        < sum(row["count"] for row in partition_sizes) / 4
    )


def texts(spark, values):
    return table(spark, zip(values), "text string")


def misspell(rng: random.Random, text: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_fuzzy_matching_finds_all_matches_at_any_length(spark):
    rng, alphabet = random.Random(7), "ab é😀"
    lengths = [*range(15), 23, 40] * 6
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    probes = {misspell(rng, text, alphabet) for text in sorted(references) * 3}
    pairs = (
        (probe, text, edit_distance(probe, text))
        for probe in probes
        for text in references
    )
    result_df = find_fuzzy_matches(texts(spark, probes), texts(spark, references))
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= 2])


def test_fuzzy_matching_handles_names_with_a_common_prefix(spark):
    def make_names_df(salt: str):
        name_expr = f"'deluxe garden sprinkler, model ' || left(md5('{salt}' || id), 4)"
        return spark.range(400).selectExpr(name_expr).distinct()

    probe_df = make_names_df("p").toDF("probe")
    reference_df = make_names_df("k").toDF("known")
    all_pairs = product(
        *([name for (name,) in df.collect()] for df in (probe_df, reference_df))
    )
    scored_pairs = ((a, b, edit_distance(a[-4:], b[-4:])) for a, b in all_pairs)
    assert_rows_equal(
        find_fuzzy_matches(probe_df, reference_df),
        [pair for pair in scored_pairs if pair[2] <= 2],
    )


def test_fuzzy_matching_does_not_truncate_long_strings(spark):
    prefix = "long name " * 500
    probe_df = texts(spark, [prefix + "ab", prefix + "xyz"])
    result_df = find_fuzzy_matches(probe_df, texts(spark, [prefix]))
    assert_rows_equal(result_df, [(prefix + "ab", prefix, 2)])
