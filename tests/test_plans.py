"""Check physical plans for filter pushdown, column pruning and unnecessary scans or shuffles."""

from __future__ import annotations

import re

from tests.support import get_physical_plan
from tierhouse.analytics.queries import rolling_product_demand, visitor_sessions
from tierhouse.marts.queries import dashboard_filtered_slice, headline_kpis, kpi_cube
from tierhouse.plans import bronze, facts
from tierhouse.plans.queries import gold_sales_star
from tierhouse.sources.delivery import ORDERS, Delivery
from tierhouse.sources.sandbox import Sandbox


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_dashboard_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(dashboard_filtered_slice(spark, sample_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    for condition in (
        "In(market",
        "In(customer_segment",
        "EqualTo(shipping_mode",
        "20171231",
    ):
        assert condition in pushed_filters


def test_headline_kpis_prunes_the_sales_scan_to_four_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(headline_kpis(spark, sample_dir))
    )
    assert sorted(schema.count(":") for schema in schemas) == [1, 4]


def test_file_parsing_does_not_shuffle(spark, sample_dir):
    lines_df = Delivery.from_extracts(spark, sample_dir).lines(ORDERS)
    assert count_shuffles(bronze.accepted_rows(ORDERS, lines_df)) == 0


def test_sales_fact_shuffles_once_and_reads_no_pii(spark, sample_dir):
    warehouse = Sandbox(spark, sample_dir)
    fact_df = facts.fact_sales(warehouse.order_feed, warehouse.products)
    assert count_shuffles(fact_df) == 1
    assert not re.search("email|password|street", get_physical_plan(fact_df))


def test_isolating_skewed_duplicates_does_not_parse_timestamps_in_a_filter(
    spark, odd_dir, as_if_huge
):
    warehouse = Sandbox(spark, odd_dir)
    plan = get_physical_plan(
        facts.fact_access_log(warehouse.access_feed, warehouse.products)
    )
    assert "Union" in plan and not re.search(r"Filter .*regexp_replace", plan)


def test_sessionization_without_skew_shuffles_once(spark, sample_dir):
    assert count_shuffles(visitor_sessions(spark, sample_dir)) == 1


def test_window_functions_run_after_aggregation(spark, sample_dir):
    plan = get_physical_plan(rolling_product_demand(spark, sample_dir))
    assert plan.index("Window") < plan.index("HashAggregate")


def test_cube_does_not_expand_fact_rows_to_all_grouping_sets(spark, sample_dir):
    assert "Expand" not in get_physical_plan(kpi_cube(spark, sample_dir))


def test_cube_scans_and_joins_the_fact_table_once(spark, sample_dir):
    plan = get_physical_plan(kpi_cube(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("HashJoin")) == (2, 1)


def test_surrogate_key_assignment_does_not_recompute_shuffle_joins(
    spark, odd_dir, as_if_huge
):
    warehouse = Sandbox(spark, odd_dir)
    assert "order_feed" not in get_physical_plan(
        facts.fact_sales(warehouse.order_feed, warehouse.products)
    )


def test_write_partitioned_by_validation_result_does_not_sort(spark, tmp_path):
    table_ddl = "(line string, verdict string) USING parquet PARTITIONED BY (verdict)"
    spark.sql(f"CREATE TABLE judged_lines {table_ddl} LOCATION '{tmp_path}'")
    insert_sql = (
        "INSERT INTO judged_lines SELECT string(id), string(id % 2) FROM range(9)"
    )
    assert "Sort" not in spark.sql(f"EXPLAIN {insert_sql}").first()[0]


def test_star_join_with_small_dimensions_does_not_shuffle(spark, sample_dir):
    assert count_shuffles(gold_sales_star(spark, sample_dir)) == 0


def test_dimensions_above_the_threshold_are_not_broadcast(
    spark, sample_dir, as_if_huge
):
    assert "Broadcast" not in get_physical_plan(gold_sales_star(spark, sample_dir))
