"""Test small queries on synthetic rows, each with one known data quality defect."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.support import assert_rows_equal, write_data_dir
from tierhouse.plans.queries import gold_dim_departments
from tierhouse.quality.single_checks import check_date_range, check_department_key
from tierhouse.recipes.cleansing import ip_octets
from tierhouse.recipes.tables import late_or_unprofitable_lines


def test_date_range_extends_to_valid_dates_only(spark, tmp_path):
    sales = [{"sales_id": 1, "order_date_key": 17000101, "shipping_date_key": 20300231}]
    start_date = date(1700, 1, 1)
    end_date = date(2018, 12, 31)
    result_df = check_date_range(spark, write_data_dir(tmp_path, stored_sales=sales))
    assert_rows_equal(
        result_df, [(start_date, end_date, (end_date - start_date).days + 1)]
    )


def test_canceled_status_filter_ignores_case_and_whitespace(spark, tmp_path):
    statuses = enumerate(["CANCELED", " canceled", "closed"])
    loss = {"profit_per_order": Decimal(-1)}
    sales = [
        loss | {"sales_id": sales_id, "order_status": status}
        for sales_id, status in statuses
    ]
    result_df = late_or_unprofitable_lines(
        spark, write_data_dir(tmp_path, stored_sales=sales)
    )
    assert_rows_equal(result_df.select("sales_id"), [(2,)])


def test_department_queries_read_the_stored_dimension(spark, tmp_path):
    departments = [(1, "Home"), (1, "Garden"), (2, "Toys"), (None, "Lost")]
    rows = [
        {"department_id": key, "department_name": name} for key, name in departments
    ]
    input_dir = write_data_dir(
        tmp_path, stored_departments=rows, order_feed=[{"department_id": "5"}]
    )
    assert_rows_equal(gold_dim_departments(spark, input_dir), departments)
    assert_rows_equal(check_department_key(spark, input_dir), [(1, 2), (None, 1)])


def test_ip_octets_are_parsed_right_to_left_and_null_when_more_than_four(
    spark, tmp_path
):
    expected = {
        "10.9.1.2": (2, 1, 9, 10),
        "9.1": (1, 9, None, None),
        ".2.x.4": (4, None, 2, None),
        "10.9.1.2.3": (None,) * 4,
    }
    input_dir = write_data_dir(tmp_path, stored_views=[{"ip": ip} for ip in expected])
    assert_rows_equal(
        ip_octets(spark, input_dir),
        [(ip, 1, *octets) for ip, octets in expected.items()],
    )
