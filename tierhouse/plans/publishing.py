"""Write-audit-publish helpers used to load every declared table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.functions.measures import row_count
from tierhouse.operators.conform import conform
from tierhouse.operators.constraints import enforce_constraints
from tierhouse.plans.runs import StepCounts
from tierhouse.schemas import STORAGE_MONTH, Table
from tierhouse.sources.warehouse import DEFAULT_PARTITION, Snapshot, Warehouse

ACCEPTED, REJECTED = "accepted", "rejected"

# Table metadata keys for the last applied delivery and its row counts.
DELIVERY, COUNTS = "delivery_id", "counts"

# The merge action column, and the actions that count as an update to an existing row.
ACTION = "action"
_UPDATE_ACTIONS = ("updated", "promoted", "replaced")


@dataclass(frozen=True)
class PublishResult:
    """A published table's row counts and written rows, including any extra columns."""

    counts: StepCounts
    rows: DataFrame


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds a silver table's rejected rows."""
    return f"etl.rejected_{table.short_name}"


def stage_by_validity(
    warehouse: Warehouse, name: str, df: DataFrame
) -> tuple[Snapshot, StepCounts]:
    """Stage rows in one pass into ``accepted`` (``reason`` is null) and ``rejected`` partitions."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count_if(reason IS NULL) AS rows_loaded"),
        F.expr("count(reason) AS rows_rejected"),
    )
    partition_col = F.expr(f"if(reason IS NULL, '{ACCEPTED}', '{REJECTED}')")
    return warehouse.stage(name, observed_df, partition_col), StepCounts(
        **observation.get
    )


def stage_and_count(
    warehouse: Warehouse, name: str, df: DataFrame, partition_col: Column | None = None
) -> tuple[Snapshot, int]:
    """Stage rows, and count them during the same write."""
    observation = Observation()
    staged = warehouse.stage(name, df.observe(observation, row_count()), partition_col)
    return staged, observation.get["row_count"]


def stage_table(
    warehouse: Warehouse, table: Table, df: DataFrame, extra_cols: Sequence[str] = ()
) -> Snapshot:
    """Stage rows in the table's schema with a load time, partitioned by ``storage_month`` if present."""
    if STORAGE_MONTH not in df.columns:
        return warehouse.stage(table.name, conform(df, table, extra_cols))
    conformed_df = conform(df, table, [*extra_cols, STORAGE_MONTH])
    return warehouse.stage(table.name, conformed_df, F.col(STORAGE_MONTH))


def publish_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    replace_partitions: Collection[str] | None = None,
    notes: Mapping[str, Any] | None = None,
    rejected: int = 0,
    hold: str | None = None,
) -> PublishResult:
    """Overwrite a table, or selected partitions, after validating key and not-null constraints.

    Validation reads the staged files, so it sees exactly what readers will. An ``action`` column is
    written and returned if present, but the table exposes only its declared columns. Row counts,
    including rows ``rejected`` upstream, are published in the table's ``notes`` metadata.
    """
    extra_cols = [ACTION] if ACTION in df.columns else []
    observation = Observation()
    if extra_cols:
        df = df.observe(
            observation,
            F.count_if(F.col(ACTION).isin(*_UPDATE_ACTIONS)).alias("changed"),
        )
    staged = stage_table(warehouse, table, df, extra_cols)
    staged_df = staged.read(warehouse.spark)
    audit = enforce_constraints(staged_df, table, check_lengths=False)
    changed_count = observation.get["changed"] if extra_cols else 0
    counts = StepCounts(audit.rows, rejected, changed_count)
    snapshot = Snapshot(table.schema, staged.parts, hold=hold)
    warehouse.publish(
        table.name,
        snapshot,
        replace_partitions,
        {**(notes or {}), COUNTS: asdict(counts)},
    )
    return PublishResult(counts, staged_df)


def publish_with_quarantine(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> StepCounts:
    """Publish like :func:`publish_table`, quarantining rows with a non-null ``reason``."""
    df = conform(df, table, keep=["reason"]).withColumn(
        DELIVERY, F.lit(None).cast("string")
    )
    staged, counts = stage_by_validity(warehouse, table.name, df)
    accepted = staged.part(ACCEPTED, DEFAULT_PARTITION, table.schema)
    enforce_constraints(accepted.read(warehouse.spark), table, check_lengths=False)
    warehouse.publish(
        quarantine_table_name(table), staged.part(REJECTED, DEFAULT_PARTITION)
    )
    warehouse.publish(table.name, accepted)
    return counts


def quarantine_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, delivery_id: str | None
) -> int:
    """Overwrite the delivery's partition of the quarantine table with ``df`` and return the row count."""
    name = quarantine_table_name(table)
    partition = f"delivery-{delivery_id}"
    tagged_df = df.withColumn(DELIVERY, F.lit(delivery_id).cast("string"))
    staged, count = stage_and_count(warehouse, name, tagged_df)
    warehouse.publish(
        name, staged.part(DEFAULT_PARTITION, partition), replacing=[partition]
    )
    return count
