"""Tests for table publishing: atomic writes, constraint enforcement and sandbox isolation."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierhouse.operators.constraints import ConstraintAudit, ConstraintViolation, audit
from tierhouse.plans.publishing import publish_table
from tierhouse.schemas import DIM_DEPARTMENT, FACT_SALES, ID, LOAD_TIME, Field, Table
from tierhouse.session import create_literal_df
from tierhouse.sources.filesystem import Folder, VersionLog
from tierhouse.sources.sandbox import Sandbox, ScratchWarehouse
from tierhouse.sources.scratch import materialize, scratch_scope
from tierhouse.sources.warehouse import MissingTable, Warehouse

NUMBERS_TABLE = "gold.numbers"


@pytest.fixture
def warehouse(spark):
    return ScratchWarehouse(spark)


def departments(spark, *pairs):
    rows = ({"department_id": key, "department_name": name} for key, name in pairs)
    return create_literal_df(spark, rows, "department_id long, department_name string")


def test_reading_missing_table_raises_table_not_found(warehouse):
    with pytest.raises(MissingTable, match=NUMBERS_TABLE):
        warehouse.read(NUMBERS_TABLE)


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    old_version = warehouse.replace(NUMBERS_TABLE, spark.range(3))
    warehouse.replace(
        NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).selectExpr("id + 10 AS id")
    )
    assert_rows_equal(old_version, [(0,), (1,), (2,)])
    assert_rows_equal(
        Warehouse(spark, warehouse.folder.path).read(NUMBERS_TABLE),
        [(10,), (11,), (12,)],
    )
    (unreferenced_dir,) = warehouse.unreferenced_folders()
    assert unreferenced_dir.rpartition("/")[2] in old_version.inputFiles()[0]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk on fire'), id) AS id"
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(PySparkException, match="disk on fire"):
            write(NUMBERS_TABLE, failing_df)
    assert_rows_equal(warehouse.read(NUMBERS_TABLE), [(0,), (1,)])


def test_partition_overwrite_skips_other_partitions_and_drops_empty_ones(
    spark, warehouse
):
    partition_expr = F.col("id") % 3
    warehouse.replace_parts(
        NUMBERS_TABLE, spark.range(6), partition_expr, replacing=None
    )
    unaffected_partition = warehouse.snapshot(NUMBERS_TABLE).parts["0"]
    warehouse.replace_parts(
        NUMBERS_TABLE, spark.range(10, 11), partition_expr, replacing=["1", "2"]
    )
    assert_rows_equal(warehouse.read(NUMBERS_TABLE), [(0,), (3,), (10,)])
    assert warehouse.snapshot(NUMBERS_TABLE).parts["0"] == unaffected_partition
    assert warehouse.unreferenced_folders() == []


def test_compact_merges_only_appended_partitions_and_preserves_rows_and_metadata(
    spark, warehouse
):
    warehouse.replace_parts(
        NUMBERS_TABLE, spark.range(1), F.col("id"), None, notes={"last_batch": 4}
    )
    for number in (1, 2, 2):
        warehouse.append(NUMBERS_TABLE, spark.range(number, number + 1))
    warehouse.compact(NUMBERS_TABLE)
    assert warehouse.part_names(NUMBERS_TABLE) == ["0", "appended@compacted"]
    assert warehouse.snapshot(NUMBERS_TABLE).notes == {"last_batch": 4}
    assert_rows_equal(warehouse.read(NUMBERS_TABLE), [(0,), (1,), (2,), (2,)])


def test_multi_table_publish_is_atomic(spark, warehouse, monkeypatch):
    def publish(number: int) -> None:
        df = spark.range(number, number + 1)
        warehouse.publish_together(
            {name: (warehouse.stage(name, df), None) for name in tables}
        )

    tables = [NUMBERS_TABLE, "gold.others"]
    publish(1)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "release", lambda *_: None)
        publish(2)
        publish(3)
    assert [warehouse.read(name).first().id for name in tables] == [1, 1]
    publish(4)
    assert [warehouse.read(name).first().id for name in tables] == [4, 4]


def test_version_log_finds_latest_version(spark, tmp_path):
    version_log = VersionLog(Folder(spark, str(tmp_path)), "versions")
    for version in range(20):
        assert version_log.last() == version
        version_log.create(version + 1, {})


def test_exposed_table_reflects_each_commit(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(1))
    warehouse.create_layers()
    warehouse.expose(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, spark.range(5, 6))
    assert_rows_equal(spark.table(warehouse.sql_name(NUMBERS_TABLE)), [(0,), (5,)])
    warehouse.replace_parts(
        NUMBERS_TABLE, spark.range(3), F.col("id") % 2, replacing=None
    )
    warehouse.replace_parts(
        NUMBERS_TABLE, spark.range(7, 8), F.col("id") % 2, replacing=["1"]
    )
    assert_rows_equal(
        spark.table(warehouse.sql_name(NUMBERS_TABLE)), [(0,), (2,), (7,)]
    )
    warehouse.replace_parts(NUMBERS_TABLE, spark.range(0), F.col("id"), replacing=None)
    assert_rows_equal(spark.table(warehouse.sql_name(NUMBERS_TABLE)), [])


@pytest.mark.parametrize("bad_row", [(1, "Other"), (None, "Keyless")])
def test_primary_key_violation_is_rejected_and_table_is_unchanged(
    spark, warehouse, bad_row
):
    publish_table(warehouse, DIM_DEPARTMENT, departments(spark, (5, "Old")))
    with pytest.raises(ConstraintViolation, match="silver.dim_department was refused"):
        publish_table(
            warehouse, DIM_DEPARTMENT, departments(spark, (1, "Home"), bad_row)
        )
    (row,) = warehouse.departments.collect()
    assert row[:2] == (5, "Old") and row[LOAD_TIME] is not None


def test_audit_counts_each_constraint_violation_type(spark):
    table = Table(
        "silver.t", (Field("id", ID), Field("name", max_length=2, required=True)), "id"
    )
    pairs = [
        (1, "😀😀"),
        (1, "abc"),
        (1, None),
        (None, "a"),
        (None, "b"),
        (-63, "c"),
        (65, "d"),
    ]
    df = departments(spark, *pairs).toDF("id", "name")
    assert audit(df, table) == ConstraintAudit(
        7, 2, 1, incomplete_rows=1, overlong_rows=1
    )
    assert audit(df.filter("name IN ('😀😀', 'c', 'd')"), table).passed
    assert audit(df.limit(0), table) == ConstraintAudit(0)


def test_sandbox_reads_source_warehouse_without_modifying_it(spark, warehouse):
    warehouse.replace(FACT_SALES.name, spark.range(1))
    sandbox = Sandbox(spark, warehouse.folder.path)
    sandbox.append(FACT_SALES.name, spark.range(7, 8))
    assert_rows_equal(sandbox.sales, [(0,), (7,)])
    assert_rows_equal(warehouse.sales, [(0,)])


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            root.removeprefix("file:")
        )
    assert unscoped_file.exists() and not scoped_file.exists()
