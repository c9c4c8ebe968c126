"""Tests for queries with no exact SQL equivalent: sketches, PageRank, fuzzy matching, extract."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests.brute_force import edit_distance, exact_pagerank
from tests.support import assert_rows_equal, write_data_dir, collect_records, run_sql
from tierhouse.analytics import estimates, queries, sql
from tierhouse.functions.sql import folded, trimmed
from tierhouse.marts import extract
from tierhouse.marts.dashboard import FILTER_ATTRIBUTES, Filters
from tierhouse.marts.queries import DEFAULT_SLICE, dashboard_extract
from tierhouse.marts.sql import DASHBOARD_FILTERED_SLICE, HEADLINE_KPIS, KPI_CUBE
from tierhouse.quality.queries import match_misspelled_products
from tierhouse.quality.sql import LOG_ONLY_PRODUCTS
from tierhouse.sources.sandbox import Sandbox


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def small_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def index_by_key(rows, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in rows}


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    actual = index_by_key(
        collect_records(queries.approx_visitor_rollups(spark, data_dir)), "full_date"
    )
    exact = index_by_key(run_sql(data_dir, sql.EXACT_TRAILING_VISITORS), "full_date")
    assert actual.keys() == exact.keys()
    for day, expected in exact.items():
        counts = {
            name: approx_count(expected[name])
            for name in expected
            if name.startswith("visitors")
        }
        assert actual[day] == expected | counts


def test_cube_estimates_are_within_five_percent(spark, data_dir):
    key_columns = ("grouping_id", *FILTER_ATTRIBUTES)
    actual = index_by_key(
        queries.approx_kpi_cube(spark, data_dir).collect(), *key_columns
    )
    exact = index_by_key(run_sql(data_dir, KPI_CUBE), *key_columns)
    assert actual.keys() == exact.keys()
    for cell, expected in exact.items():
        counts = approx_count(expected["orders"]), approx_count(expected["customers"])
        assert actual[cell][-4:] == (
            expected["sales_lines"],
            expected["revenue"],
            *counts,
        )


def test_merged_cell_sketches_estimate_filtered_slice(spark, large_dir):
    warehouse = Sandbox(spark, large_dir)
    filters = Filters(market=["Europe", "USCA"], order_year=[2015, 2017])
    sketches_df = estimates.sales_cell_sketches(warehouse.sales, warehouse.customers)
    actual = estimates.estimate_slice(sketches_df, filters).first()
    sales_df = filters.sales(warehouse.sales, warehouse.customers)
    assert actual.sales_lines == sales_df.count()
    assert actual.approx_customers == approx_count(
        sales_df.select("customer_id").dropna().distinct().count()
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    statement = """
        SELECT market, list(value ORDER BY value) AS sorted_values FROM (
            SELECT market, sum(item_total) AS value FROM stored_sales
            WHERE order_id IS NOT NULL AND item_total IS NOT NULL GROUP BY market, order_id
        ) GROUP BY market"""
    market_values = {
        row["market"]: row["sorted_values"] for row in run_sql(data_dir, statement)
    }
    actual = queries.approx_order_value_quantiles(spark, data_dir).collect()
    expected = [
        (m, pct, len(market_values[m]))
        for m in market_values
        for pct in (25, 50, 90, 99)
    ]
    assert_rows_equal((row[:3] for row in actual), expected)
    for market, pct, orders, value in actual:
        low_rank = bisect_left(market_values[market], value)
        high_rank = bisect_right(market_values[market], value)
        assert low_rank < high_rank
        assert (
            low_rank * 100 <= (pct + 0.5) * orders
            and high_rank * 100 >= (pct - 0.5) * orders
        )


def test_large_quantile_preserves_decimal_precision(spark, tmp_path):
    value = Decimal("1234567890123456.78")
    input_dir = write_data_dir(
        tmp_path, stored_sales=[{"order_id": 1, "item_total": value}]
    )
    actual = queries.approx_order_value_quantiles(spark, input_dir).collect()
    assert [row.order_value for row in actual] == [value] * 4


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    actual = queries.approx_heavy_hitters(spark, data_dir).collect()
    for kind, expr in (("ip", trimmed("ip")), ("product", folded("product"))):
        values = run_sql(
            data_dir, f"SELECT {expr} AS v FROM access_feed WHERE v IS NOT NULL"
        )
        counts, total = Counter(row["v"] for row in values), len(values)
        hitters = {row.hitter: row for row in actual if row.kind == kind}
        assert {
            v for v, count in counts.items() if count >= total / 100
        } <= hitters.keys()
        for hitter, row in hitters.items():
            assert row.total_rows == total and counts[hitter] >= total / 200
            assert abs(row.approx_rows - counts[hitter]) <= total / 400


def test_navigation_rank_matches_exact_pagerank(spark, small_dir, as_if_huge):
    edges = {
        (e["source"], e["target"]): e["moves"]
        for e in run_sql(small_dir, sql.PRODUCT_MOVES)
    }
    viewed_products_sql = """SELECT DISTINCT product_key FROM stored_views
                WHERE ip IS NOT NULL AND event_timestamp IS NOT NULL AND product_key IS NOT NULL"""
    products = [row["product_key"] for row in run_sql(small_dir, viewed_products_sql)]
    actual = queries.product_navigation_rank(spark, small_dir).collect()
    scores = {row.product_key: row.score for row in actual}
    assert scores == pytest.approx(exact_pagerank(products, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    for product, in_weight, out_weight, _ in actual:
        assert in_weight == sum(
            n for (_, target), n in edges.items() if target == product
        )
        assert out_weight == sum(
            n for (source, _), n in edges.items() if source == product
        )


def test_fuzzy_suggestions_match_brute_force_comparison(spark, small_dir):
    names_sql = f"SELECT DISTINCT {folded('product_name')} AS n FROM order_feed WHERE n IS NOT NULL"
    sold_names = [row["n"] for row in run_sql(small_dir, names_sql)]
    expected = []
    for name in (row["name_key"] for row in run_sql(small_dir, LOG_ONLY_PRODUCTS)):
        candidates = [
            pair
            for pair in ((edit_distance(name, s), s) for s in sold_names)
            if pair[0] <= 2
        ]
        distance, suggestion = min(candidates, default=(None, None))
        expected.append((name, suggestion, distance, len(candidates)))
    assert any(row[3] for row in expected) and not all(row[3] for row in expected)
    assert_rows_equal(match_misspelled_products(spark, small_dir), expected)


def test_extract_breakdowns_reconcile_with_fact_totals(spark, small_dir):
    warehouse = Sandbox(spark, small_dir)
    export_dir = Path(extract.export_dashboard(warehouse).removeprefix("file:"))
    extract_df = warehouse.read(extract.DASHBOARD_EXTRACT)
    lines = b"".join(
        file.read_bytes() for file in export_dir.glob("*.json")
    ).splitlines()
    exported = [json.loads(line) for line in lines]
    assert len(exported) == extract_df.count()
    assert {row["module"]: row["roles"] for row in exported} == extract.MODULE_ROLES

    (headline,) = run_sql(small_dir, HEADLINE_KPIS)
    (home,) = extract_df.filter("module = 'home' AND grouping_id = 15").collect()
    assert (home.orders, home.customers) == (headline["orders"], headline["customers"])
    totals_df = (
        extract_df.filter("module != 'home'")
        .groupBy("module", "breakdown")
        .sum("revenue", "events")
    )
    assert {tuple(row[2:]) for row in totals_df.collect()} == {
        (headline["revenue"], None),
        (None, warehouse.views.count()),
        (None, None),
    }


def test_filtered_extract_sums_to_exact_slice_revenue(spark, sample_dir):
    filtered_df = DEFAULT_SLICE.keep(
        dashboard_extract(spark, sample_dir).filter("module = 'financial'")
    )
    exact = run_sql(sample_dir, DASHBOARD_FILTERED_SLICE)
    assert_rows_equal(
        filtered_df.groupBy("label").sum("revenue"),
        [(f"2017{row['order_month']:02}", row["revenue"]) for row in exact],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_visitor_rollups,
        queries.approx_kpi_cube,
        queries.approx_order_value_quantiles,
        queries.approx_heavy_hitters,
        queries.product_navigation_rank,
        match_misspelled_products,
        dashboard_extract,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
