"""Tests for the results of repair, erasure, compaction and export. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, write_data_dir
from tierhouse.plans import gold, silver
from tierhouse.schemas import FACT_ACCESS_LOG, FACT_SALES, ORDER_LINES
from tierhouse.sources.sandbox import EXTRACTS, Sandbox
from tierhouse.upkeep import compaction, erasure, exports, repair


def stop(*_):
    raise OSError("connection reset")


def snapshot_tables(warehouse) -> dict[str, list]:
    table_names = (table.name for table in EXTRACTS.values())
    return {
        name: sorted(map(repr, warehouse.read(name).collect())) for name in table_names
    }


def test_repair_is_atomic_lossless_and_idempotent(spark, odd_dir, monkeypatch):
    warehouse = Sandbox(spark, odd_dir)
    before = snapshot_tables(warehouse)
    sales_rows = warehouse.sales.drop("product_key").collect()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "release", stop)
        repair.repair(warehouse)
    assert snapshot_tables(warehouse) == before

    log_rows = repair.repair(warehouse).collect()
    assert_rows_equal(warehouse.read(repair.REPAIR_LOG), log_rows)
    removed = warehouse.read(repair.get_removed_rows_table_name(FACT_SALES)).drop(
        "action"
    )
    assert_rows_equal(warehouse.sales.union(removed).drop("product_key"), sales_rows)

    repaired = snapshot_tables(warehouse)
    assert repair.repair(warehouse).isEmpty() and snapshot_tables(warehouse) == repaired


def test_erasure_nulls_only_matching_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    feed = [
        {
            "customer_id": " 007 ",
            "customer_email": "a@example.com",
            "sales_amount": "1",
        },
        {
            "customer_id": "8",
            "order_customer_id": "7",
            "customer_fname": "",
            "sales_amount": "2",
        },
        {"customer_id": "8", "customer_email": "b@example.com", "sales_amount": "3"},
    ]
    sales = [{"sales_id": n, "customer_id": n} for n in (7, 8)]
    data_dir = write_data_dir(
        tmp_path, order_feed=feed, stored_sales=sales, stored_customers=sales[1:]
    )
    warehouse = Sandbox(spark, data_dir)
    (old_file,) = warehouse.replace(ORDER_LINES.name, warehouse.order_feed).inputFiles()
    warehouse.replace_parts(FACT_SALES.name, warehouse.sales, F.col("sales_id"), None)
    unaffected_partition = warehouse.snapshot(FACT_SALES.name).parts["8"]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "release", stop)
        erasure.erase_customers(warehouse, erasure.find_deleted_customers(warehouse))

    erasure.erase_customers(warehouse, erasure.find_deleted_customers(warehouse))
    assert_rows_equal(warehouse.read(erasure.RECEIPTS), [(7, 2, 5, 1, None, 0)])
    assert_rows_equal(
        warehouse.order_feed.select("customer_id", "customer_email", "sales_amount"),
        [(None, None, "1"), (None, None, "2"), ("8", "b@example.com", "3")],
    )
    assert_rows_equal(
        warehouse.sales.select("sales_id", "customer_id"), [(7, None), (8, 8)]
    )
    assert warehouse.snapshot(FACT_SALES.name).parts["8"] == unaffected_partition
    assert not Path(old_file.removeprefix("file://")).exists()
    assert Sandbox(spark, data_dir).order_feed.count() == 3


def test_compaction_preserves_rows_and_skips_compacted_months(spark, odd_dir):
    warehouse = Sandbox(spark, odd_dir)
    fact = FACT_ACCESS_LOG
    compaction.compact_fact(warehouse, fact)
    partitions_before = warehouse.snapshot(fact.name).parts
    late_views = (
        warehouse.views.filter("date_key IS NOT NULL").orderBy("log_id").limit(1)
    )
    (added_file,) = warehouse.append(fact.name, late_views).inputFiles()
    expected_rows = warehouse.views.collect()

    (month_stats,) = (
        compaction.compact_fact(warehouse, fact).filter("files > 1").collect()
    )
    assert_rows_equal(warehouse.views, expected_rows)
    assert (
        compaction.get_monthly_file_stats(warehouse, fact)
        .filter("files > 1 OR mixed")
        .isEmpty()
    )
    rewritten = warehouse.snapshot(fact.name).parts.items() - partitions_before.items()
    assert [name for name, _ in rewritten] == [str(month_stats.month)]
    assert not Path(added_file.removeprefix("file://")).exists()


def test_export_keeps_previous_output_on_failure_and_rejects_writes(
    spark, odd_dir, tmp_path
):
    warehouse = Sandbox(spark, odd_dir)
    silver.load_calendar(warehouse)
    query = "WITH days AS (FROM dim_dates) SELECT date AS day FROM days;"
    export_path = exports.export_query(warehouse, query, str(tmp_path))
    for bad_query in (
        "SELECT int(raise_error('no')) AS n FROM dim_dates",
        "DROP VIEW dim_dates",
    ):
        with pytest.raises(PySparkException):
            exports.export_query(warehouse, bad_query, str(tmp_path))
    assert exports.ExportStore(spark, str(tmp_path)).current() == export_path
    assert spark.read.parquet(export_path).select("day").count() == 1461


def test_market_star_schema_excludes_other_markets(spark, tmp_path):
    sales = [
        {"sales_id": 1, "customer_id": 1, "market": " EUROPE"},
        {"sales_id": 2, "customer_id": 2, "market": "LATAM"},
    ]
    warehouse = Sandbox(
        spark, write_data_dir(tmp_path, stored_sales=sales, stored_customers=sales)
    )
    markets = ["Europe", "LATAM", "Moon / Mars"]
    export_dirs = exports.export_market_stars(
        warehouse, markets, str(tmp_path / "stars")
    )
    customers = exports.union_star_tables(spark, export_dirs, gold.DIM_CUSTOMERS)
    assert_rows_equal(
        customers.select("star", "customer_key"), [("Europe", 1), ("LATAM", 2)]
    )
    for view in gold.VIEWS[:-1]:
        table = exports.read_star_table(spark, export_dirs["Moon / Mars"], view)
        assert table.dtypes == view.of(warehouse).dtypes
        assert table.count() == (1461 if view is gold.DIM_DATES else 0)
