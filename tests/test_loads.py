"""Tests for full loads on synthetic data: keys, quarantine, reruns, failures and resuming."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, write_data_dir
from tierhouse.operators.constraints import ConstraintViolation
from tierhouse.plans import bronze, dimensions, facts, gold, queries, silver
from tierhouse.plans.gate import load_bronze_strictly
from tierhouse.plans.publishing import quarantine_table_name
from tierhouse.plans.runs import StepCounts, Run, Step, StepFailed, run_log
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DEPARTMENT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    LOAD_TIME,
    SILVER_TABLES,
)
from tierhouse.sources.delivery import ORDERS, Delivery
from tierhouse.sources.sandbox import Sandbox, ScratchWarehouse

KETTLE = {"product_name": "Kettle", "product_card_id": "1", "item_price": "5"}
VALID_LINE = KETTLE | {
    "customer_id": "1",
    "department_id": "1",
    "department_name": "Home",
}


def make_silver_warehouse(spark, data_dir) -> Sandbox:
    warehouse = Sandbox(spark, data_dir, layers=["bronze"])
    Run(warehouse).execute(silver.build_silver_stages(warehouse))
    return warehouse


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    return make_silver_warehouse(spark, odd_dir)


def test_surrogate_keys_are_sequential_and_facts_reference_existing_products(loaded):
    for df in (loaded.products, loaded.sales, loaded.views):
        keys = sorted(row[0] for row in df.collect())
        assert keys == list(range(1, len(keys) + 1))
    for fact_df in (loaded.sales, loaded.views):
        matched_df = fact_df.dropna(subset="product_key")
        assert matched_df.join(loaded.products, "product_key", "left_anti").isEmpty()


def test_tables_have_declared_schemas_and_load_timestamps(loaded):
    for table in SILVER_TABLES:
        df = loaded.read(table.name)
        assert df.schema == table.schema
        assert table is DIM_DATE or df.filter(F.col(LOAD_TIME).isNull()).isEmpty()


def test_dimension_key_violations_are_quarantined_with_reason(loaded):
    rejected_departments = loaded.read(quarantine_table_name(DIM_DEPARTMENT)).collect()
    assert {
        (row.department_id is None, row.reason) for row in rejected_departments
    } == {
        (True, "null_key"),
        (False, "repeated_key"),
    }
    rejected_customers_df = loaded.read(quarantine_table_name(DIM_CUSTOMER))
    assert_rows_equal(
        rejected_customers_df.select("customer_id", "reason"), [(None, "null_key")]
    )


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, loaded):
    warehouse = Sandbox(spark, odd_dir, layers=["bronze"])
    dimension_steps, (sales_step, views_step) = silver.build_silver_stages(warehouse)

    def write_and_fail() -> StepCounts:
        failing_expr = (
            "if(sales_id < 100, sales_id, raise_error('executor lost')) AS sales_id"
        )
        warehouse.replace(FACT_SALES.name, loaded.sales.selectExpr(failing_expr))

    run = Run(warehouse, workers=1)
    with pytest.raises(
        StepFailed, match="silver.fact_sales.*executor lost"
    ) as exc_info:
        run.execute(
            [dimension_steps, [replace(sales_step, run=write_and_fail), views_step]]
        )
    assert (
        warehouse.snapshot(FACT_SALES.name)
        is warehouse.snapshot(FACT_ACCESS_LOG.name)
        is None
    )
    (failure,) = run.history().filter("status = 'failed'").collect()
    assert failure.step_no == 5 and "executor lost" in failure.error

    log_df = Run(warehouse, exc_info.value.run_id).execute(
        silver.build_silver_stages(warehouse)
    )
    assert sorted(row.step_no for row in log_df.filter("seconds >= 0").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert run_log(warehouse).filter("target = 'total'").count() == 1
    for table in SILVER_TABLES:
        assert warehouse.snapshot(table.name).version == 1
        expected_df = loaded.read(table.name).drop(LOAD_TIME)
        assert_rows_equal(
            warehouse.read(table.name).drop(LOAD_TIME), expected_df.collect()
        )


def test_existing_facts_join_to_original_products_until_reload_completes(
    spark, tmp_path
):
    def write_order_feed(count: int):
        lines = [
            KETTLE | {"order_id": str(n), "product_name": str(n)} for n in range(count)
        ]
        return write_data_dir(tmp_path / str(count), order_feed=lines)

    def collect_order_products() -> list[tuple]:
        views = gold.published_views(warehouse)
        joined_df = views["fact_sales"].join(views["dim_products"], "product_key")
        rows = joined_df.select("order_number", "product_name").collect()
        assert_rows_equal(
            gold.sales_star(warehouse).select("order_number", "product_name"), rows
        )
        return rows

    def fail() -> StepCounts:
        raise OSError("executor lost")

    warehouse = make_silver_warehouse(spark, write_order_feed(20))
    gold.publish_views(warehouse)
    warehouse.replace(
        ORDERS.table.name, Sandbox(spark, write_order_feed(25)).order_feed
    )
    dimension_steps, (sales_step, views_step) = silver.build_silver_stages(warehouse)
    with pytest.raises(StepFailed) as exc_info:
        Run(warehouse).execute(
            [dimension_steps, [replace(sales_step, run=fail), views_step]]
        )
    assert_rows_equal(collect_order_products(), [(n, str(n)) for n in range(20)])

    Run(warehouse, exc_info.value.run_id).execute(silver.build_silver_stages(warehouse))
    assert_rows_equal(collect_order_products(), [(n, str(n)) for n in range(25)])


def test_strict_load_preserves_products_when_reload_of_nonempty_fact_is_rejected(
    spark, tmp_path
):
    stored = {
        "stored_sales": [{"sales_id": 1}],
        "stored_products": [{"product_key": 9}],
    }
    input_dir = write_data_dir(
        tmp_path, order_feed=[VALID_LINE | {"market": "m" * 101}], **stored
    )
    warehouse = Sandbox(spark, input_dir)
    silver.load_silver_strict(warehouse)
    assert_rows_equal(warehouse.products.select("product_key"), [(9,)])


def test_strict_bronze_load_rejects_only_invalid_tables(spark, odd_dir):
    delivery = Delivery.from_extracts(spark, odd_dir)
    delivery = replace(
        delivery, specs=delivery.specs.withColumn("load_type", F.lit("x" * 31))
    )
    warehouse = Sandbox(spark, odd_dir)
    results_df = load_bronze_strictly(warehouse, delivery, tolerated=4)
    assert_rows_equal(
        results_df.filter("accepted").select("target").distinct(),
        [("etl.field_dictionary",)],
    )
    assert warehouse.order_feed.count() == Sandbox(spark, odd_dir).order_feed.count()
    assert warehouse.read("etl.rejected_source_metadata").count() == 5


def test_resume_reruns_step_with_overwritten_table_and_downstream_steps(spark):
    warehouse = ScratchWarehouse(spark)
    executed_targets = []

    def make_step(target: str) -> Step:
        def write() -> StepCounts:
            executed_targets.append(target)
            return StepCounts(warehouse.replace(target, spark.range(1)).count())

        return Step(target, write)

    stages = [[make_step("gold.a"), make_step("gold.b")], [make_step("gold.c")]]
    run = Run(warehouse, workers=1)
    run.execute(stages)
    warehouse.replace("gold.b", spark.range(5))
    run.execute(stages)
    run.execute(stages)
    assert executed_targets == ["gold.a", "gold.b", "gold.c", "gold.b", "gold.c"]


def test_duplicate_product_name_fans_out_sales_by_default(spark, tmp_path):
    warehouse = Sandbox(
        spark,
        write_data_dir(tmp_path, order_feed=[KETTLE, KETTLE | {"item_price": "6"}]),
    )
    products_df = dimensions.dim_product(warehouse.order_feed, warehouse.access_feed)
    assert facts.fact_sales(warehouse.order_feed, products_df).count() == 4
    single_match_df = facts.fact_sales(warehouse.order_feed, products_df, "smallest")
    assert_rows_equal(single_match_df.select("product_key"), [(1,), (1,)])
    with pytest.raises(ValueError, match="2 products are named 'kettle'"):
        facts.fact_sales(warehouse.order_feed, products_df, "error")


def test_null_product_name_in_orders_excludes_log_only_products_by_default(
    spark, tmp_path
):
    events = [{"product": " KETTLE "}, {"product": "Ghost"}]
    warehouse = Sandbox(
        spark, write_data_dir(tmp_path, order_feed=[KETTLE, {}], access_feed=events)
    )

    def get_products(**options):
        products_df = dimensions.product_members(
            warehouse.order_feed, warehouse.access_feed, **options
        )
        return products_df.select("product_name", "is_in_catalog")

    assert_rows_equal(get_products(), [("Kettle", True)])
    assert_rows_equal(
        get_products(ignore_nulls=True), [("Kettle", True), ("Ghost", False)]
    )


@pytest.mark.parametrize(
    ("change", "held_back"),
    [
        ({}, set()),
        (
            {"department_name": "Garden", "market": "m" * 101},
            {"dim_department", "fact_sales"},
        ),
        (
            {"category_name": "c" * 201},
            {"dim_product", "fact_sales", "fact_access_log"},
        ),
    ],
)
def test_strict_load_leaves_rejected_tables_unchanged(
    spark, tmp_path, change, held_back
):
    lines = [VALID_LINE, VALID_LINE | change]
    events = [{"product": "Kettle"}]
    warehouse = Sandbox(
        spark, write_data_dir(tmp_path, order_feed=lines, access_feed=events)
    )
    results = {
        row.target: row for row in silver.load_silver_strict(warehouse).collect()
    }
    for table in SILVER_TABLES:
        result = results[table.name]
        assert result.published == (table.short_name not in held_back)
        assert warehouse.read(table.name).count() == (
            result.rows if result.published else 0
        )


def test_registry_populates_ids_and_audit_columns_and_rejects_incomplete_specs(
    spark, odd_dir
):
    registry = queries.register_sources(spark, odd_dir).collect()
    assert sorted(row.source_id for row in registry) == [1, 2, 3, 4, 5]
    assert all(row.created_date and row.created_by for row in registry)

    specs_df = Delivery.from_extracts(spark, odd_dir).specs
    null_name_df = specs_df.withColumn("source_name", F.lit(None).cast("string"))
    with pytest.raises(ConstraintViolation):
        bronze.write_source_registry(
            ScratchWarehouse(spark), null_name_df, {ORDERS: spark.range(1)}
        )


def test_gold_views_reflect_later_loads_without_republishing(spark, odd_dir):
    warehouse = Sandbox(spark, odd_dir)
    silver.load_calendar(warehouse)
    gold.publish_views(warehouse)
    gold.publish_views(warehouse)
    view = warehouse.sql_name("gold.dim_customers")
    count_before = spark.table(view).count()
    assert (
        silver.load_customers(warehouse).rows_loaded
        == spark.table(view).count()
        != count_before
    )
