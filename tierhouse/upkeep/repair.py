"""Repair data quality violations and record every change in an audit log.

Each table is staged once, with audit columns recording the actions applied to each row and with
removed rows in a separate partition. The log and quarantine tables are derived from the staged
files. All changes are published atomically after referential integrity is validated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import storage_month
from tierhouse.functions.measures import row_count
from tierhouse.functions.text import folded
from tierhouse.operators.conform import conform, union_by_name
from tierhouse.operators.constraints import enforce_constraints
from tierhouse.operators.joins import lookup
from tierhouse.plans.facts import DAY_KEYS, ORDER_LINE_KEY
from tierhouse.quality import rules
from tierhouse.quality.listings import ForeignKey, count_orphans
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    Table,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.scratch import materialize, scratch_scope
from tierhouse.sources.warehouse import (
    DEFAULT_PARTITION,
    TableChange,
    Snapshot,
    Warehouse,
)

REPAIR_LOG = "etl.repair_log"

# Maps each dimension to the tables that have a foreign key to it.
REFERENCING_TABLES = {
    DIM_CUSTOMER: (FACT_SALES,),
    DIM_PRODUCT: (FACT_SALES, FACT_ACCESS_LOG),
    DIM_DEPARTMENT: (DIM_PRODUCT,),
}

_REMOVED = "removed"
_AUDIT_COLUMN_TYPES = {
    "trimmed": "boolean",
    "relinked": "boolean",
    "action": "string",
    "kept_key": "bigint",
}


def get_removed_rows_table_name(table: Table) -> str:
    """Return the name of the quarantine table for rows that repairs remove from ``table``."""
    return f"etl.removed_{table.short_name}"


@scratch_scope()
def repair(warehouse: Warehouse) -> DataFrame:
    """Repair the silver tables, and return this run's log: table_name, row_key, action, kept_key.

    Actions apply in this order: names and URLs are ``trimmed``; products with the same name are
    ``merged`` into the catalog product with the smallest key, and their facts ``relinked``;
    ``duplicate`` order lines are removed; lines that ship before their order date or violate an
    amount formula are ``quarantined``; and a dimension member is ``inferred`` for each remaining
    orphan foreign key. The repair is idempotent.
    """
    spark = warehouse.spark
    staged_products = _stage_table(
        warehouse, DIM_PRODUCT, _flag_duplicate_products(warehouse.products)
    )
    key_mapping_df = staged_products.read(spark, [_REMOVED]).selectExpr(
        "product_key", "kept_key AS survivor"
    )
    dfs_to_stage = {
        DIM_CUSTOMER: warehouse.customers,
        DIM_DEPARTMENT: warehouse.departments,
        FACT_SALES: _assign_sales_repair_actions(warehouse.sales, key_mapping_df),
        FACT_ACCESS_LOG: _remap_product_keys(warehouse.views, key_mapping_df),
    }
    other_snapshots = run_concurrently(
        spark,
        lambda table: _stage_table(warehouse, table, dfs_to_stage[table]),
        dfs_to_stage,
    )
    staged = {DIM_PRODUCT: staged_products, **dict(zip(dfs_to_stage, other_snapshots))}

    repaired = {
        table: _exclude_removed_rows(table, snapshot)
        for table, snapshot in staged.items()
    }
    log_entries = [
        _build_log_entries(table, snapshot.read(spark))
        for table, snapshot in staged.items()
    ]
    for dimension, child_tables in REFERENCING_TABLES.items():
        inferred = _add_inferred_members(warehouse, dimension, repaired, child_tables)
        repaired[dimension] = replace(
            inferred, parts=repaired[dimension].parts | inferred.parts
        )
        inferred_df = _add_missing_audit_columns(
            inferred.read(spark).withColumn("action", F.lit("inferred"))
        )
        log_entries.append(_build_log_entries(dimension, inferred_df))
    _validate_referential_integrity(warehouse, repaired)

    staged_log = warehouse.stage_addition(REPAIR_LOG, union_by_name(log_entries))
    changes: dict[str, TableChange] = {REPAIR_LOG: (staged_log, ())}
    for table, snapshot in repaired.items():
        changes[table.name] = snapshot, warehouse.part_names(table.name)
    for table in (DIM_PRODUCT, FACT_SALES):
        removed_df = (
            staged[table].read(spark, [_REMOVED]).select(*table.columns, "action")
        )
        changes[get_removed_rows_table_name(table)] = (
            warehouse.stage_addition(get_removed_rows_table_name(table), removed_df),
            (),
        )
    warehouse.publish_together(changes)
    return staged_log.read(spark)


def _flag_duplicate_products(products: DataFrame) -> DataFrame:
    normalized_df = products.withColumn("name_key", folded("product_name"))
    survivor_key = F.min_by(
        "product_key", F.struct(~F.col("is_in_catalog"), "product_key")
    )
    name_counts = normalized_df.groupBy("name_key").agg(
        survivor_key.alias("kept_key"), row_count()
    )
    joined_df = lookup(
        normalized_df, materialize(name_counts.filter("row_count > 1")), ["name_key"]
    )
    return joined_df.withColumn(
        "action", F.expr("if(product_key != kept_key, 'merged', NULL)")
    )


def _remap_product_keys(fact_df: DataFrame, key_mapping_df: DataFrame) -> DataFrame:
    return lookup(fact_df, key_mapping_df, ["product_key"]).withColumns(
        {
            "relinked": F.isnotnull("survivor"),
            "product_key": F.coalesce("survivor", "product_key"),
        }
    )


def _assign_sales_repair_actions(
    sales: DataFrame, key_mapping_df: DataFrame
) -> DataFrame:
    line_counts = sales.groupBy(ORDER_LINE_KEY).agg(
        F.min("sales_id").alias("kept_key"), row_count()
    )
    duplicate_keys = materialize(line_counts.filter("row_count > 1"))
    is_invalid = rules.ships_before_order()
    for amount_column in rules.FORMULAS:
        is_invalid |= rules.violates_formula(amount_column)
    action = F.when(F.expr("sales_id != kept_key"), "duplicate").when(
        is_invalid, "quarantined"
    )
    joined_df = lookup(
        _remap_product_keys(sales, key_mapping_df),
        duplicate_keys,
        ORDER_LINE_KEY,
        keys_from=sales,
    )
    return joined_df.withColumns(
        {"action": action, "kept_key": F.nullif("kept_key", "sales_id")}
    )


def _add_missing_audit_columns(df: DataFrame) -> DataFrame:
    missing_columns = _AUDIT_COLUMN_TYPES.keys() - df.columns
    return df.withColumns(
        {name: F.lit(None).cast(_AUDIT_COLUMN_TYPES[name]) for name in missing_columns}
    )


def _stage_table(warehouse: Warehouse, table: Table, df: DataFrame) -> Snapshot:
    """Trim a table's name and URL columns, and stage its rows with their audit columns."""
    if table in rules.TRIMMED_COLUMNS:
        trimmed_columns = {name: F.trim(name) for name in rules.TRIMMED_COLUMNS[table]}
        df = df.withColumns(
            {"trimmed": rules.has_untrimmed_text(table), **trimmed_columns}
        )
    data_partition = (
        storage_month(DAY_KEYS[table]).cast("string")
        if table in DAY_KEYS
        else F.lit(DEFAULT_PARTITION)
    )
    partition_expr = F.when(F.isnull("action"), data_partition).otherwise(_REMOVED)
    return warehouse.stage(
        table.name,
        _add_missing_audit_columns(df).select(*table.columns, *_AUDIT_COLUMN_TYPES),
        partition_expr,
    )


def _exclude_removed_rows(table: Table, staged: Snapshot) -> Snapshot:
    partitions = {name: path for name, path in staged.parts.items() if name != _REMOVED}
    return Snapshot(table.schema, partitions)


def _add_inferred_members(
    warehouse: Warehouse,
    dimension: Table,
    snapshots: dict[Table, Snapshot],
    child_tables: Sequence[Table],
) -> Snapshot:
    def read_keys(table: Table) -> DataFrame:
        in_dimension = F.lit(table is dimension).alias("known")
        return (
            snapshots[table]
            .read(warehouse.spark)
            .select(dimension.key, in_dimension)
            .dropna()
        )

    grouped_keys = union_by_name(map(read_keys, [dimension, *child_tables])).groupBy(
        dimension.key
    )
    orphan_keys = grouped_keys.agg(F.max("known").alias("known")).filter("NOT known")
    inferred_df = conform(
        orphan_keys.withColumn("is_in_catalog", F.lit(False)), dimension
    )
    return replace(
        warehouse.stage_addition(dimension.name, inferred_df), schema=dimension.schema
    )


def _build_log_entries(table: Table, audit_df: DataFrame) -> DataFrame:
    unpivot_template = """stack(3, if(trimmed, 'trimmed', NULL), bigint(NULL),
                          if(relinked, 'relinked', NULL), bigint({}),
                          action, kept_key) AS (action, kept_key)"""
    relinked_key_expr = "product_key" if table in DAY_KEYS else "NULL"
    row_id_exprs = f"'{table.name}' AS table_name", f"{table.key} AS row_key"
    return audit_df.selectExpr(
        *row_id_exprs, unpivot_template.format(relinked_key_expr)
    ).filter("action IS NOT NULL")


def _validate_referential_integrity(
    warehouse: Warehouse, snapshots: dict[Table, Snapshot]
) -> None:
    spark = warehouse.spark
    table_dfs = {table: snapshot.read(spark) for table, snapshot in snapshots.items()}
    run_concurrently(
        spark,
        lambda table: enforce_constraints(table_dfs[table], table, check_lengths=False),
        table_dfs,
    )
    foreign_keys = {
        f"{child.name}.{dimension.key}": ForeignKey(
            table_dfs[child], table_dfs[dimension], dimension.key
        )
        for dimension, child_tables in REFERENCING_TABLES.items()
        for child in child_tables
    }
    if violations := count_orphans(foreign_keys).filter("orphan_rows > 0").collect():
        raise ValueError(f"The repair would leave orphan keys: {violations}")
