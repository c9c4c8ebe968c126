"""End-to-end CLI tests, from source files to reports, using synthetic data."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import assert_rows_equal
from tierhouse import cli
from tierhouse.marts.monthly import MONTHLY_REVENUE
from tierhouse.schemas import ORDER_LINES, SOURCE_METADATA
from tierhouse.sources.warehouse import Warehouse

ORDER_LINE = {
    "order_id": "1",
    "order_item_id": "1",
    "customer_id": "7",
    "customer_fname": "Zoë",
    "customer_country": "EE.UU.",
    "department_id": "2",
    "product_card_id": "3",
    "product_name": "Kettle™",
    "order_date": "1/31/2018 22:56",
    "sales_amount": "199.9900055",
    "order_status": "COMPLETE",
    "delivery_status": "Late delivery",
}


def write_delivery_files(directory, order_lines, viewed_products) -> list[str]:
    files = {
        "orders": [
            ",".join(line.get(c, "") for c in ORDER_LINES.columns)
            for line in order_lines
        ],
        "access": [
            f"{name},,9/1/2017 6:00,Sep,6,,10.0.0.1,/{name}" for name in viewed_products
        ],
        "dictionary": ["order_id,The order's number"],
    }
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_bytes(
            "\r\n".join(["header", *lines]).encode("cp1252")
        )
    return [f"--{name}={directory / name}.csv" for name in files]


def test_initial_and_incremental_loads_end_to_end(spark, tmp_path, capsys):
    root = str(tmp_path / "the warehouse")
    common_args = [root, "--catalog-prefix", "cli_"]
    warehouse = Warehouse(spark, root, "cli_")

    initial_args = write_delivery_files(
        tmp_path / "first", [ORDER_LINE], ["KETTLE™", "a", "b", "c", "d"]
    )
    assert cli.main(["refresh", *common_args, *initial_args]) == cli.OK
    assert cli.main(["check", *common_args]) == cli.OK
    assert cli.main(["build-marts", *common_args]) == cli.OK
    registry_df = warehouse.read(SOURCE_METADATA.name).select(
        "source_file_name", "row_count"
    )
    assert_rows_equal(
        registry_df, [("orders.csv", 1), ("access.csv", 5), ("dictionary.csv", 1)]
    )

    corrected = ORDER_LINE | {"order_date": "2/1/2018", "sales_amount": "100"}
    incremental_args = write_delivery_files(
        tmp_path / "second", [corrected, corrected | {"order_id": "2"}], ["a", "e"]
    )
    assert cli.main(["apply-delivery", *common_args, *incremental_args]) == cli.OK
    assert_rows_equal(
        warehouse.read(MONTHLY_REVENUE), [(201802, None, 2, 2, Decimal(200), None)]
    )
    assert spark.table("cli_gold.fact_access_logs").count() == 6
    assert cli.main(["check", *common_args]) == cli.CHECKS_FAILED

    capsys.readouterr()
    assert (
        cli.main(
            ["sql", *common_args, "SELECT customer_name FROM cli_gold.dim_customers"]
        )
        == cli.OK
    )
    assert cli.main(["history", *common_args]) == cli.OK
    stdout = capsys.readouterr().out
    assert "Zoë" in stdout and "silver.fact_sales" in stdout

    export_command = [
        "sql",
        *common_args,
        "SELECT * FROM dim_dates",
        "--output",
        str(tmp_path / "days"),
    ]
    assert cli.main(export_command) == cli.OK
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 1461
    for maintenance_command in (["repair"], ["compact"], ["erase", "--customer=8"]):
        assert cli.main([*maintenance_command, *common_args]) == cli.OK

    output_path = str(tmp_path / "kpis")
    assert cli.main(["query", "headline_kpis", root, "--output", output_path]) == cli.OK
    assert_rows_equal(spark.read.parquet(output_path), [(Decimal(200), None, 2, 1, 1)])


def test_failed_load_reports_cause_and_resume_hint(spark, tmp_path, capsys):
    assert cli.main(["load-silver", str(tmp_path), "--run-id", "nightly"]) == cli.ERROR
    message = capsys.readouterr().err
    assert (
        "bronze.order_lines has not been loaded" in message
        and "--run-id nightly" in message
    )


def test_load_resumes_after_missing_file_arrives(spark, tmp_path, capsys):
    file_args = write_delivery_files(tmp_path / "landing", [ORDER_LINE], ["a"])
    late_file = tmp_path / "late.csv"
    root = str(tmp_path / "warehouse")
    command = [
        "load-bronze",
        root,
        *file_args,
        f"--access={late_file}",
        "--run-id=nightly",
    ]
    assert cli.main(command) == cli.ERROR
    assert "failed at bronze.access_logs" in capsys.readouterr().err

    late_file.write_text("header\na,,,,,,,")
    assert cli.main(command) == cli.OK
    warehouse = Warehouse(spark, root)
    assert (
        warehouse.access_feed.count()
        == warehouse.snapshot(ORDER_LINES.name).version
        == 1
    )


def test_lists_queries_and_rejects_unknown_query(capsys):
    assert cli.main(["list"]) == cli.OK
    assert "kpi_cube" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])
