"""Test that joins, windows, key generation, rollups and sessions stay correct under data skew."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)
from tierhouse.operators.joins import lookup, prefilter, unknown_members
from tierhouse.operators.keys import ordered_keys, surrogate_keys
from tierhouse.operators.rollups import cube_levels, rollup_levels, subtotals
from tierhouse.operators.sessions import with_sessions
from tierhouse.operators.skew import compute_key_histogram
from tierhouse.operators.survivorship import (
    first_per_key,
    most_frequent_per_key,
    top_per_key,
)
from tierhouse.operators.windows import (
    Lead,
    LastNonNull,
    Lag,
    RunningSum,
    GroupTotal,
    order_statistics,
    ordered_scan,
    percentile_rank,
)
from tierhouse.session import create_literal_df

NUM_ROWS = 3000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of rows, a null key in a fifth, and mostly null values."""
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 < 7 THEN id % 500 END AS key",
        "if(id % 401 < 3, id % 17, NULL) AS value",
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_key_histogram_flags_only_buckets_with_hot_keys(skewed, as_if_huge):
    histogram = compute_key_histogram(skewed, ["key"])
    assert sum(histogram.sizes) == NUM_ROWS
    assert len(histogram.crowded) == 2
    assert not compute_key_histogram(skewed, ["id"]).crowded


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, skewed, as_if_huge, how):
    dimension_df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS key", "id AS member"
    )
    joined_df = lookup(skewed, dimension_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(dimension_df, "key", how).collect())


def test_salted_lookup_spreads_a_hot_key_across_partitions(spark, skewed, as_if_huge):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup(skewed, spark.range(500).toDF("key"), ["key"])
        assert max_partition_rows(joined_df.filter("key = 0")) < NUM_ROWS / 3 * 0.7


def test_small_dimension_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, spark.range(5).toDF("key"), ["key"])
    )


def test_lookup_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, spark.range(5).selectExpr("int(id) AS key"), ["key"])


def test_prefilter_keeps_all_candidate_matches_without_shuffling(spark, skewed):
    other_df = spark.range(250, 320)
    bucket_expr = F.expr("id DIV 100")
    assert_rows_equal(
        prefilter(skewed, other_df, bucket_expr).select("id"), zip(range(200, 400))
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert prefilter(skewed, other_df, bucket_expr) is skewed


def test_unknown_members_follows_not_in_semantics_unless_nulls_are_ignored(spark):
    def make_names_df(*values):
        return create_literal_df(
            spark, ({"name": value} for value in values), "name string"
        )

    candidates_df = make_names_df("a", "b", None)
    assert_rows_equal(
        unknown_members(candidates_df, make_names_df("a"), "name"), [("b",)]
    )
    assert_rows_equal(
        unknown_members(candidates_df, make_names_df("a", None), "name"), []
    )
    assert_rows_equal(
        unknown_members(
            candidates_df, make_names_df("a", None), "name", ignore_nulls=True
        ),
        [("b",)],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_scan_matches_native_window_functions(
    skewed, as_if_huge, keys
):
    result_df = ordered_scan(
        skewed,
        keys,
        ["id"],
        running=RunningSum("value"),
        total=GroupTotal("value"),
        before=Lag("id"),
        after=Lead("id"),
        known=LastNonNull("value"),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lag("id").over(window),
        F.lead("id").over(window),
        F.last("value", ignorenulls=True).over(window),
    )
    assert_rows_equal(result_df, expected_df.collect())


def test_order_statistics_are_exact(skewed, as_if_huge):
    df = skewed.selectExpr("key % 3 AS key", "id * id % 1009 AS value")
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (1, 50, 100)}
    groups = {}
    for key, value in df.collect():
        groups.setdefault(key, []).append(value)
    expected = [
        (
            key,
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in (1, 50, 100)),
        )
        for key, group in groups.items()
    ]
    assert_rows_equal(order_statistics(df, ["key"], "value", **ranks), expected)


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark, skewed):
    df = skewed.drop("id")
    keyed_rows = surrogate_keys(df, "n", start=10).collect()
    assert sorted(row.n for row in keyed_rows) == list(range(10, 10 + NUM_ROWS))
    assert_rows_equal((row[1:] for row in keyed_rows), df.collect())
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "21"}):
        assert_rows_equal(
            surrogate_keys(df.repartition(3, "value"), "n", start=10), keyed_rows
        )


def test_surrogate_keys_follow_cluster_order_regardless_of_partitioning(spark, skewed):
    df = skewed.selectExpr("key", "if(id < 2500, 201801, 201700 + id % 3) AS month")
    keyed_rows = sorted(surrogate_keys(df, "n", cluster_by="month").collect())
    assert [row.n for row in keyed_rows] == list(range(1, NUM_ROWS + 1))
    assert [row.month for row in keyed_rows] == sorted(row.month for row in keyed_rows)
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "21"}):
        assert_rows_equal(
            surrogate_keys(df.coalesce(2), "n", cluster_by="month"), keyed_rows
        )


def test_surrogate_keys_are_deterministic_when_hash_columns_are_not_unique(
    spark, skewed
):
    keyed_rows = surrogate_keys(skewed, "n", hash_of=["key"]).collect()
    assert sorted(row.n for row in keyed_rows) == list(range(1, NUM_ROWS + 1))
    with settings(spark, LARGE_SCALE_CONF | NO_COALESCE_CONF):
        assert_rows_equal(surrogate_keys(skewed, "n", hash_of=["key"]), keyed_rows)


def test_expanded_duplicates_get_unique_keys_and_are_spread_across_partitions(spark):
    rows = [{"name": "hot", "times": 400_000}, {"name": "rare", "times": 2}]
    keyed_df = surrogate_keys(
        create_literal_df(spark, rows, "name string, times long"), "n", 1, "times"
    )
    summary = keyed_df.selectExpr(
        "min(n)", "max(n)", "count(DISTINCT n)", "count(*)"
    ).first()
    assert tuple(summary) == (1, 400_002, 400_002, 400_002)
    assert keyed_df.select(F.spark_partition_id()).distinct().count() > 3


def test_ordered_keys_match_global_row_number(skewed):
    df = skewed.drop("id")
    expected_df = df.select(
        F.row_number().over(Window.orderBy("value", "key")) + 4, "*"
    )
    assert_rows_equal(ordered_keys(df, "n", ["value"], start=5), expected_df.collect())


@pytest.mark.parametrize(
    ("levels", "native"), [(cube_levels, "cube"), (rollup_levels, "rollup")]
)
def test_subtotals_match_native_grouping_sets(skewed, levels, native):
    df = skewed.selectExpr(
        "*", "nullif(id % 4, 0) AS a", "string(id % 5) AS b", "id % 2 AS c"
    )
    attributes = ["a", "b", "c"]
    result_df = subtotals(
        df, attributes, levels(attributes), {"s": "id"}, {"k": "key", "v": "value"}
    )
    expected_df = getattr(df, native)(attributes).agg(
        F.grouping_id(), F.sum("id"), F.count_distinct("key"), F.count_distinct("value")
    )
    assert_rows_equal(
        result_df.select(*attributes, "grouping_id", "s", "k", "v"),
        expected_df.collect(),
    )


def test_sessions_are_identical_with_and_without_skew_handling(spark, skewed):
    timestamp_expr = "TIMESTAMP_NTZ'1969-12-25' + make_dt_interval(0, 0, int(id * id % 2003) * 10) AS t"
    events_df = skewed.dropna(subset="key").selectExpr("key", timestamp_expr)
    expected = with_sessions(events_df, "key", "t", 30).collect()
    with settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(with_sessions(events_df, "key", "t", 30), expected)

    timestamps = sorted(row.t for row in expected if row.key == 0)
    num_gaps = sum(
        (b - a).total_seconds() > 1800 for a, b in zip(timestamps, timestamps[1:])
    )
    assert max(row.session_no for row in expected if row.key == 0) == num_gaps + 1 > 10


def test_first_and_most_frequent_name_can_differ(spark):
    names = ["Zoe", "zoe", "Ann"]
    df = create_literal_df(
        spark, ({"id": 1, "name": name} for name in names), "id int, name string"
    )
    assert_rows_equal(first_per_key(df, ["id"], ["name"]), [(1, "Ann")])
    assert_rows_equal(
        most_frequent_per_key(df, ["id"], ["name"]), [(1, "Zoe", 2, 3, 2)]
    )


def test_top_per_key_applies_a_partial_limit_before_the_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(top_per_key(skewed, ["key"], ["id"], 3)).split("Exchange")[
            1
        ]
    )
