"""Tests for merging successive deliveries into a loaded warehouse, using synthetic files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_data import LOADED_AT
from tests.support import assert_rows_equal, write_data_dir, get_physical_plan, run_sql
from tests.test_cli import ORDER_LINE, write_delivery_files
from tierhouse.marts.monthly import MONTHLY_REVENUE
from tierhouse.plans import queries, sql
from tierhouse.plans.refresh import merge_delivery
from tierhouse.schemas import FACT_SALES, ORDER_LINES
from tierhouse.sources.delivery import Delivery
from tierhouse.sources.sandbox import Sandbox

NEXT_YEAR_LINE = ORDER_LINE | {
    "order_id": "2",
    "order_date": "2/1/2019",
    "department_id": "9",
}


class FailAfterSalesPublish(Sandbox):
    """Sandbox that, when armed, fails after publishing the sales fact, before the run logs it."""

    armed = False

    def publish(self, name, staged, replacing=None, notes=None):
        super().publish(name, staged, replacing, notes)
        if self.armed and name == FACT_SALES.name:
            self.armed = False
            raise OSError("connection reset")


def make_delivery(spark, directory, lines, viewed_products) -> Delivery:
    paths = (
        option.partition("=")[2]
        for option in write_delivery_files(directory, lines, viewed_products)
    )
    return Delivery.from_files(spark, *paths)


def make_file_lines(*lines: dict) -> list[dict]:
    csv_lines = (
        ",".join(line.get(name, "") for name in ORDER_LINES.columns) for line in lines
    )
    return [
        {
            "file_name": "orders.csv",
            "line_no": line_no,
            "line_bytes": text.encode("cp1252"),
        }
        for line_no, text in enumerate(csv_lines, start=2)
    ]


def test_merge_scans_each_fact_once_for_matches_and_avoids_rescans_for_counts(
    spark, odd_dir, monkeypatch
):
    plans = []

    def capture_plans(cls, method_name):
        action = getattr(cls, method_name)

        def wrapper(self, *args):
            plans.append(
                get_physical_plan(self._df if cls is DataFrameWriter else self)
            )
            return action(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    df_cls = type(spark.range(0))
    for cls, method_name in [
        (DataFrameWriter, "parquet"),
        (df_cls, "collect"),
        (df_cls, "count"),
    ]:
        capture_plans(cls, method_name)
    warehouse = Sandbox(spark, odd_dir, layers=["silver"])
    merge_delivery(warehouse, Delivery.from_extracts(spark, odd_dir))

    scans = "\n".join(
        line for plan in plans for line in plan.splitlines() if "FileScan" in line
    )
    # The sales fact is not yet partitioned by month, so rewriting it takes a second scan.
    assert (
        scans.count("stored_views.parquet"),
        scans.count("stored_sales.parquet"),
    ) == (1, 2)
    assert "etl/rejected_" not in scans and "struct<action:string>" not in scans


def test_report_scans_unchanged_partitions_once_and_skips_bronze_and_dimensions(
    spark, tmp_path
):
    input_dir = write_data_dir(
        tmp_path,
        order_file_lines=make_file_lines(ORDER_LINE),
        next_order_file_lines=make_file_lines(NEXT_YEAR_LINE),
    )
    plan = get_physical_plan(queries.apply_delivery(spark, input_dir))
    assert plan.count("stored_views.parquet") == 1
    assert "/bronze/" not in plan and "/silver/dim_" not in plan


def test_report_handles_replayed_delivery_with_null_keys_and_duplicates(
    spark, tmp_path
):
    line_without_amount = ORDER_LINE | {"sales_amount": ""}
    lines = make_file_lines(line_without_amount, line_without_amount, {})
    input_dir = write_data_dir(
        tmp_path,
        order_file_lines=lines,
        next_order_file_lines=lines,
        stored_sales=[{"sales_id": 5}],
        stored_views=[{"log_id": 3, "event_timestamp": LOADED_AT}, {"log_id": 4}],
    )
    metrics = [
        ("bronze.order_lines", 0, 0, 3, None, None),
        ("bronze.access_logs", 0, 0, 0, None, None),
        ("silver.dim_department", 0, 1, 1, None, None),
        ("silver.dim_customer", 0, 1, 1, None, None),
        ("silver.dim_product", 0, 0, 1, None, None),
        ("silver.fact_sales", 0, 1, 2, 1, None),
        ("silver.fact_access_log", 0, 0, 2, 2, None),
        ("gold.monthly_mart", 1, 0, 1, None, None),
    ]
    expected = [(delivery_no, *row) for delivery_no in (1, 2) for row in metrics]
    assert_rows_equal(queries.apply_delivery(spark, input_dir), expected)


def test_apply_delivery_matches_chained_sql_merges(spark, odd_dir, tmp_path):
    table_names = ("stored_customers", "stored_products", "stored_sales")
    tables = {name: run_sql(odd_dir, f"FROM {name}") for name in table_names}
    expected = []
    for delivery_no, prefix in enumerate(["", "next_"], start=1):
        for feed, ingest_sql in [
            ("order", sql.INGEST_ORDER_FILES),
            ("access", sql.INGEST_ACCESS_FILES),
        ]:
            ingest_sql = ingest_sql.replace(
                f"{feed}_file_lines", f"{prefix}{feed}_file_lines"
            )
            tables[f"{feed}_feed"] = run_sql(odd_dir, ingest_sql)
        merges = {
            "dim_customer": sql.MERGE_CUSTOMER_DIMENSION,
            "dim_product": f"""SELECT *, coalesce(previous_key, {delivery_no}e6::BIGINT + row_number()
                OVER ()) AS product_key FROM ({sql.MERGED_PRODUCTS})""",
            "fact_sales": f"SELECT *, row_number() OVER () sales_id FROM ({sql.UPSERT_SALES_FACT})",
        }
        for name, (target, merge_sql) in zip(table_names, merges.items()):
            input_dir = write_data_dir(tmp_path / f"{delivery_no}{name}", **tables)
            rows = tables[name] = run_sql(input_dir, merge_sql)
            changed_count = sum(
                row["action"] in ("updated", "promoted", "replaced") for row in rows
            )
            unmatched_count = sum(row.get("product_key") is None for row in rows)
            revenue = sum(row.get("sales_amount") or 0 for row in rows)
            measures = (
                (unmatched_count, revenue) if target == "fact_sales" else (None, None)
            )
            expected.append(
                (delivery_no, f"silver.{target}", changed_count, len(rows), *measures)
            )

    actual = queries.apply_delivery(spark, odd_dir).drop("rows_rejected").collect()
    assert len(actual) == 16
    assert_rows_equal([row for row in actual if row.target[7:] in merges], expected)
