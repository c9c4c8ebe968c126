"""Tests that merges preserve existing keys and load timestamps and are idempotent."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_data import LOADED_AT
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, write_data_dir, settings
from tierhouse.marts import monthly
from tierhouse.plans import incremental, silver
from tierhouse.plans.publishing import quarantine_table_name
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    LOAD_TIME,
)
from tierhouse.sources.sandbox import Sandbox


def upsert(warehouse, orders):
    return incremental.upsert_sales(
        warehouse, incremental.plan_sales_upsert(warehouse, orders)
    )


MERGES = {
    DIM_CUSTOMER: lambda warehouse, orders, _: incremental.merge_customers(
        warehouse, orders
    ),
    DIM_PRODUCT: incremental.merge_products,
    FACT_SALES: lambda warehouse, orders, _: upsert(warehouse, orders),
    FACT_ACCESS_LOG: lambda warehouse, _, access: incremental.append_views(
        warehouse, access
    ),
}
parametrize_merges = pytest.mark.parametrize(
    "table", MERGES, ids=lambda table: table.short_name
)


@parametrize_merges
def test_merge_preserves_load_timestamps_and_is_idempotent(spark, odd_dir, table):
    warehouse = Sandbox(spark, odd_dir)
    old_keys = {row[table.key] for row in warehouse.read(table.name).collect()}
    MERGES[table](warehouse, warehouse.order_feed, warehouse.access_feed)
    merged = warehouse.read(table.name).collect()

    assert warehouse.read(table.name).schema == table.schema
    assert all(
        (row[LOAD_TIME] == LOADED_AT) == (row[table.key] in old_keys) for row in merged
    )
    new_keys = sorted(row[table.key] for row in merged if row[LOAD_TIME] > LOADED_AT)
    assert new_keys
    if table is not DIM_CUSTOMER:
        assert new_keys == list(
            range(max(old_keys) + 1, max(old_keys) + 1 + len(new_keys))
        )

    MERGES[table](warehouse, warehouse.order_feed, warehouse.access_feed)
    assert_rows_equal(warehouse.read(table.name), merged)


@parametrize_merges
def test_failed_merge_leaves_table_unchanged(spark, odd_dir, table, monkeypatch):
    warehouse = Sandbox(spark, odd_dir)
    rows_before = warehouse.read(table.name).collect()
    original_stage = warehouse.stage

    def failing_stage(name, df, part=None):
        failing_df = df.withColumn("poison", F.raise_error("disk full").cast("int"))
        return original_stage(name, failing_df if name == table.name else df, part)

    monkeypatch.setattr(warehouse, "stage", failing_stage)
    with pytest.raises(PySparkException, match="disk full"):
        MERGES[table](warehouse, warehouse.order_feed, warehouse.access_feed)
    assert_rows_equal(warehouse.read(table.name), rows_before)


def test_appends_only_duplicate_events_beyond_stored_count(spark, tmp_path):
    stored = {"event_timestamp": LOADED_AT, "ip": " 1.1.1.1 ", "url": None}
    incoming = {
        "event_date": "4/1/2018 6:00",
        "ip": "1.1.1.1",
        "product": " kettle",
        "event_hour": "6",
    }
    products = [{"product_key": key, "product_name": "Kettle"} for key in (4, 9)]
    input_dir = write_data_dir(
        tmp_path,
        stored_views=[stored | {"log_id": 3}, stored | {"log_id": 7}],
        access_feed=[incoming] * 3,
        stored_products=products,
    )
    warehouse = Sandbox(spark, input_dir)
    assert incremental.append_views(warehouse, warehouse.access_feed).rows_loaded == 1
    appended_df = warehouse.views.filter("log_id > 7").drop(LOAD_TIME)
    assert_rows_equal(appended_df, [(8, 4, LOADED_AT, 20180401, 6, "1.1.1.1", None)])


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_surrogate_keys_continue_from_table_max_including_unmatched_rows(
    spark, tmp_path, plans
):
    input_dir = write_data_dir(
        tmp_path,
        stored_sales=[
            {"sales_id": 40, "order_id": 90_000, "order_item_id": 1},
            {"sales_id": 50},
        ],
        stored_views=[{"log_id": 60, "event_timestamp": LOADED_AT}, {"log_id": 70}],
        order_feed=[{"order_id": "1", "order_item_id": "1"}] * 2,
        access_feed=[{"event_date": "1/5/2017 6:00"}] * 2,
    )
    warehouse = Sandbox(spark, input_dir)
    with settings(spark, plans):
        upsert(warehouse, warehouse.order_feed)
        incremental.append_views(warehouse, warehouse.access_feed)
    assert_rows_equal(warehouse.sales.select("sales_id"), zip([40, 50, 51]))
    assert_rows_equal(warehouse.views.select("log_id"), zip([60, 70, 71, 72]))


def test_date_correction_clears_old_month_and_skips_unaffected_partitions(
    spark, tmp_path
):
    stored = [
        {"sales_id": 1, "order_id": 1, "order_item_id": 1, "order_date_key": 20170105},
        {"sales_id": 2, "order_id": 2, "order_item_id": 1, "order_date_key": 20170205},
    ]
    correction = {"order_id": "1", "order_item_id": "1", "order_date": "3/5/2017"}
    warehouse = Sandbox(
        spark, write_data_dir(tmp_path, stored_sales=stored, order_feed=[correction])
    )
    monthly.rebuild(warehouse)
    february_partition = warehouse.snapshot(monthly.MONTHLY_REVENUE).parts["201702"]

    changes = incremental.plan_sales_upsert(warehouse, warehouse.order_feed)
    for _ in range(2):
        assert monthly.refresh(warehouse, changes) == [201701, 201703]
        mart_df = warehouse.read(monthly.MONTHLY_REVENUE)
        assert_rows_equal(
            mart_df.select("month_key", "sales_lines"), [(201702, 1), (201703, 1)]
        )
    assert (
        warehouse.snapshot(monthly.MONTHLY_REVENUE).parts["201702"]
        == february_partition
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_line(order_id: int, order_date: str) -> dict:
        return {
            "order_id": str(order_id),
            "order_item_id": "1",
            "order_date": order_date,
        }

    initial_lines = [
        make_line(1, "1/5/2017"),
        make_line(2, "2/5/2017"),
        make_line(3, "unreadable"),
    ]
    warehouse = Sandbox(
        spark, write_data_dir(tmp_path / "first", order_feed=initial_lines)
    )
    silver.load_sales(warehouse)
    before = warehouse.snapshot(FACT_SALES.name).parts

    incoming = Sandbox(
        spark,
        write_data_dir(tmp_path / "second", order_feed=[make_line(1, "3/5/2017"), {}]),
    )
    result = upsert(warehouse, incoming.order_feed)
    after = warehouse.snapshot(FACT_SALES.name).parts
    assert after == {
        "0": before["0"],
        "201702": before["201702"],
        "201703": after["201703"],
    }
    actions_df = result.rows.select("order_id", "action")
    assert_rows_equal(actions_df, [(1, "replaced"), (2, "kept"), (3, "kept")])
    assert (
        result.counts.rows_rejected
        == warehouse.read(quarantine_table_name(FACT_SALES)).count()
        == 1
    )
