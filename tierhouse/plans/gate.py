"""Strict bronze load that rejects tables with too many invalid rows and never truncates strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.conform import union_by_name
from tierhouse.plans import bronze
from tierhouse.plans.publishing import ACCEPTED, quarantine_table_name
from tierhouse.plans.runs import StepCounts
from tierhouse.schemas import SOURCE_METADATA, SOURCE_SPECS, Field
from tierhouse.session import run_concurrently
from tierhouse.sources.delimited import TOO_LONG
from tierhouse.sources.delivery import SOURCES, Delivery, Source
from tierhouse.sources.warehouse import DEFAULT_PARTITION, Snapshot, Warehouse


def load_bronze_strictly(
    warehouse: Warehouse, delivery: Delivery, tolerated: int
) -> DataFrame:
    """Overwrite each raw table that has at most ``tolerated`` rejected lines.

    The registry is overwritten only if all specs are valid. Invalid rows are always quarantined,
    and a table that fails validation is left unchanged without blocking the others. Returns one row
    per table and length-limited column, with the maximum observed length, the number of values over
    the limit and the table's validation result.
    """

    def validate_and_load(source: Source) -> DataFrame:
        staged, counts = bronze.stage_lines(warehouse, source, delivery.lines(source))
        bronze.replace_quarantined(warehouse, source, staged)
        is_accepted = counts.rows_rejected <= tolerated
        if is_accepted:
            accepted_snapshot = staged.part(
                ACCEPTED, DEFAULT_PARTITION, bronze.raw_schema(source)
            )
            warehouse.publish(source.table.name, accepted_snapshot)
        fields = source.table.fields
        complete_rows_df = staged.read(warehouse.spark).filter(
            F.col("field_count") == len(fields)
        )
        return _build_validation_report(
            warehouse,
            source.table.name,
            _measure_field_lengths(complete_rows_df, fields),
            counts,
            is_accepted,
        )

    report_dfs = run_concurrently(warehouse.spark, validate_and_load, SOURCES)
    return union_by_name(
        [*report_dfs, _validate_and_register(warehouse, delivery.specs)]
    )


def _validate_and_register(warehouse: Warehouse, specs_df: DataFrame) -> DataFrame:
    fields = SOURCE_SPECS.fields
    too_long_expr = " OR ".join(
        f"length({f.name}) > {f.max_length}" for f in fields if f.max_length
    )
    rejected_df = specs_df.filter(too_long_expr).withColumn("reason", F.lit(TOO_LONG))
    counts = StepCounts(
        0,
        warehouse.replace(quarantine_table_name(SOURCE_METADATA), rejected_df).count(),
    )
    is_accepted = not counts.rows_rejected
    if is_accepted:
        source_dfs = {source: _rows(warehouse, source.table.name) for source in SOURCES}
        bronze.write_source_registry(warehouse, specs_df, source_dfs)
    return _build_validation_report(
        warehouse,
        SOURCE_METADATA.name,
        _measure_field_lengths(specs_df, fields),
        counts,
        is_accepted,
    )


def _rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table for row counting, or return an empty DataFrame if it was never published."""
    return (warehouse.snapshot(name) or Snapshot(SOURCE_SPECS.schema, {})).read(
        warehouse.spark
    )


def _measure_field_lengths(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    metric_exprs = (
        f"""struct('{field.name}' AS column_name, {field.max_length} AS declared_length,
                   coalesce(max(length({field.name})), 0) AS longest,
                   count_if(length({field.name}) > {field.max_length}) AS overlong_rows)"""
        for field in fields
        if field.max_length
    )
    return df.selectExpr(f"array({', '.join(metric_exprs)}) AS measures").select(
        F.inline("measures")
    )


def _build_validation_report(
    warehouse: Warehouse,
    target: str,
    length_stats_df: DataFrame,
    counts: StepCounts,
    is_accepted: bool,
) -> DataFrame:
    return length_stats_df.selectExpr(
        f"'{target}' AS target",
        "*",
        f"{counts.rows_rejected}L AS bad_rows",
        f"{is_accepted} AS accepted",
        f"{_rows(warehouse, target).count()}L AS published_rows",
    )
