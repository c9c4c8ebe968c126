"""Bronze layer: ingest files into string-typed tables, with a quarantine and a source registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.measures import row_count
from tierhouse.functions.text import masked_email
from tierhouse.operators.conform import (
    conform,
    filter_without_pushdown,
    load_time,
    union_by_name,
)
from tierhouse.operators.keys import surrogate_keys
from tierhouse.plans.publishing import (
    ACCEPTED,
    COUNTS,
    DELIVERY,
    REJECTED,
    stage_by_validity,
    publish_table,
)
from tierhouse.plans.runs import StepCounts, Step, Stage
from tierhouse.schemas import FILE_LINES, REJECTED_LINES, SOURCE_METADATA
from tierhouse.sources.delimited import parse_lines
from tierhouse.sources.delivery import SOURCES, Delivery, Source
from tierhouse.sources.warehouse import DEFAULT_PARTITION, Snapshot, Warehouse

MASKED_ORDER_LINES = "bronze.masked_order_lines"


def raw_schema(source: Source) -> StructType:
    """Return the raw table schema: the source's fields plus file name and line number."""
    return StructType(
        [*source.table.schema, FILE_LINES["file_name"], FILE_LINES["line_no"]]
    )


def part_name(source: Source, batch_id: str = "") -> str:
    """Return the partition name for a source's rows in its raw table and the shared quarantine."""
    return f"{source.name}@{batch_id}"


def _parse_source_lines(source: Source, lines_df: DataFrame) -> DataFrame:
    return parse_lines(lines_df, source.layout).withColumn("source", F.lit(source.name))


def accepted_rows(source: Source, lines_df: DataFrame) -> DataFrame:
    """Parse the lines and return the valid rows that a load would write to the source's table."""
    accepted_df = filter_without_pushdown(
        _parse_source_lines(source, lines_df), F.col("reason").isNull()
    )
    return accepted_df.selectExpr(*source.table.columns)


def rejected_lines(source: Source, lines_df: DataFrame) -> DataFrame:
    """Return the lines a load would quarantine, with their location, reason and original bytes."""
    rejected_df = filter_without_pushdown(
        _parse_source_lines(source, lines_df), F.col("reason").isNotNull()
    )
    return rejected_df.select(REJECTED_LINES.columns)


def stage_lines(
    warehouse: Warehouse, source: Source, lines_df: DataFrame
) -> tuple[Snapshot, StepCounts]:
    """Parse and stage each line as accepted or rejected, in a single pass with no shuffle."""
    return stage_by_validity(
        warehouse, source.table.name, _parse_source_lines(source, lines_df)
    )


def load_source(
    warehouse: Warehouse,
    source: Source,
    lines_df: DataFrame,
    max_rejected: int | None = None,
) -> StepCounts:
    """Overwrite a source's raw table and its quarantine partitions.

    If more than ``max_rejected`` lines are rejected, quarantine them and raise ``ValueError``,
    leaving the raw table unchanged.
    """
    staged, counts = stage_lines(warehouse, source, lines_df)
    replace_quarantined(warehouse, source, staged)
    _enforce_reject_limit(counts, max_rejected)
    warehouse.publish(
        source.table.name, staged.part(ACCEPTED, DEFAULT_PARTITION, raw_schema(source))
    )
    return counts


def replace_quarantined(warehouse: Warehouse, source: Source, staged: Snapshot) -> None:
    """Replace all of a source's quarantine partitions with the rejects from :func:`stage_lines`."""
    rejected = staged.part(REJECTED, part_name(source), REJECTED_LINES.schema)
    quarantine_partitions = warehouse.part_names(REJECTED_LINES.name)
    stale_partitions = [
        name for name in quarantine_partitions if name.startswith(part_name(source))
    ]
    warehouse.publish(REJECTED_LINES.name, rejected, replacing=stale_partitions)


def append_source(
    warehouse: Warehouse,
    source: Source,
    lines_df: DataFrame,
    delivery: str,
    max_rejected: int | None = None,
) -> StepCounts:
    """Like :func:`load_source`, but append the delivery and prefix file names with ``delivery/``."""
    prefixed_df = lines_df.withColumn(
        "file_name", F.concat(F.lit(f"{delivery}/"), "file_name")
    )
    staged, counts = stage_lines(warehouse, source, prefixed_df)
    partition = part_name(source, delivery)
    current_snapshot = warehouse.snapshot(source.table.name)
    rejected = staged.part(REJECTED, partition, REJECTED_LINES.schema)
    warehouse.publish(REJECTED_LINES.name, rejected, replacing=[partition])
    _enforce_reject_limit(counts, max_rejected)
    accepted = staged.part(
        ACCEPTED,
        delivery,
        current_snapshot.schema if current_snapshot else raw_schema(source),
    )
    commit_metadata = {DELIVERY: delivery, COUNTS: asdict(counts)}
    warehouse.publish(source.table.name, accepted, [delivery], commit_metadata)
    return counts


def landed_rows(warehouse: Warehouse, source: Source, delivery: str) -> DataFrame:
    """Read the feed rows that :func:`append_source` appended for one delivery."""
    return warehouse.read(source.table.name, [delivery]).select(source.table.columns)


def _enforce_reject_limit(counts: StepCounts, max_rejected: int | None) -> None:
    if max_rejected is not None and counts.rows_rejected > max_rejected:
        raise ValueError(
            f"{counts.rows_rejected} malformed lines; see {REJECTED_LINES.name}"
        )


def source_registry(
    specs_df: DataFrame, source_dfs: Mapping[Source, DataFrame]
) -> DataFrame:
    """Build one registry row per spec, with defaults, audit columns and destination row count."""
    row_counts_df = union_by_name(
        df.agg(F.lit(source.table.short_name).alias("destination_table"), row_count())
        for source, df in source_dfs.items()
    )
    registry_df = (
        surrogate_keys(specs_df, "source_id")
        .join(row_counts_df, "destination_table", "left")
        .withColumns({"created_date": load_time(), "created_by": F.current_user()})
    )
    return conform(registry_df, SOURCE_METADATA)


def write_source_registry(
    warehouse: Warehouse, specs_df: DataFrame, source_dfs: Mapping[Source, DataFrame]
) -> StepCounts:
    """Overwrite the source registry, unless a spec is missing a required setting."""
    return publish_table(
        warehouse, SOURCE_METADATA, source_registry(specs_df, source_dfs)
    ).counts


def bronze_steps(
    warehouse: Warehouse, delivery: Delivery, sources: Sequence[Source] = SOURCES
) -> list[Stage]:
    """Build the stages of a full bronze load: load the sources, then register their row counts."""

    def load(source: Source) -> StepCounts:
        return load_source(
            warehouse, source, delivery.lines(source), delivery.max_rejected
        )

    def register_sources() -> StepCounts:
        source_dfs = {source: warehouse.read(source.table.name) for source in SOURCES}
        return write_source_registry(warehouse, delivery.specs, source_dfs)

    load_steps = [Step(source.table.name, partial(load, source)) for source in sources]
    return [load_steps, [Step(SOURCE_METADATA.name, register_sources)]]


def without_personal_data(orders: DataFrame) -> DataFrame:
    """Mask emails in the order feed and drop the password and street columns."""
    masked_df = orders.withColumn("customer_email", masked_email("customer_email"))
    return masked_df.drop("customer_password", "customer_street")
