"""End-to-end loads: full refresh, incremental merge of a delivery, and table copy."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.marts import monthly
from tierhouse.plans import incremental
from tierhouse.plans.bronze import append_source, bronze_steps, landed_rows
from tierhouse.plans.gold import publish_views
from tierhouse.plans.publishing import COUNTS, DELIVERY, PublishResult, publish_table
from tierhouse.plans.runs import StepCounts, Run, Step, Stage
from tierhouse.plans.silver import build_silver_stages
from tierhouse.quality.report import CHECKS, QUALITY_REPORT, write_report
from tierhouse.schemas import (
    ACCESS_LOGS,
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    ORDER_LINES,
    SILVER_TABLES,
    Table,
)
from tierhouse.sources.delivery import ACCESS, DICTIONARY, ORDERS, Delivery, Source
from tierhouse.sources.warehouse import Warehouse

GOLD_VIEWS = "gold.views"


def full_refresh(
    warehouse: Warehouse, delivery: Delivery, run_id: str | None = None
) -> DataFrame:
    """Rebuild bronze and silver from a delivery, run data quality checks and publish the gold views.

    Failed checks are reported and do not block publishing. A failed step raises ``StepFailed``;
    call again with its ``run_id`` to resume from that step. Returns the run log.
    """
    stages = [
        *bronze_steps(warehouse, delivery),
        *build_silver_stages(warehouse),
        *_final_stages(warehouse),
    ]
    return Run(warehouse, run_id).execute(stages)


def apply_delivery(
    warehouse: Warehouse, delivery: Delivery, delivery_id: str | None = None
) -> DataFrame:
    """Run :func:`merge_delivery`, then refresh the dictionary, registry, quality report and gold views."""
    merge_log_df = merge_delivery(warehouse, delivery, delivery_id)
    stages = [
        *bronze_steps(warehouse, delivery, [DICTIONARY]),
        *_final_stages(warehouse),
    ]
    refresh_log_df = Run(warehouse).execute(stages)
    return merge_log_df.union(
        refresh_log_df.withColumn("step_no", F.col("step_no") + merge_log_df.count())
    )


def merge_delivery(
    warehouse: Warehouse, delivery: Delivery, delivery_id: str | None = None
) -> DataFrame:
    """Append a delivery to bronze and merge it into silver and the monthly mart. Returns the run log.

    ``delivery_id`` identifies the delivery and defaults to a fingerprint of its lines. Resubmitting
    a delivery resumes at its first unfinished step, and is a no-op once it has been fully applied.
    """
    run_id = delivery_id or delivery.fingerprint()
    read_orders, read_access = (
        partial(landed_rows, warehouse, source, run_id) for source in (ORDERS, ACCESS)
    )

    def ingest_source(source: Source) -> StepCounts:
        return append_source(
            warehouse, source, delivery.lines(source), run_id, delivery.max_rejected
        )

    def upsert() -> PublishResult:
        changes = incremental.plan_sales_upsert(warehouse, read_orders())
        return incremental.upsert_sales(warehouse, changes, run_id)

    def make_step(target: str, write_fn: Callable[[], object]) -> Step:
        # A run can stop after writing a table but before logging it, so check the table's metadata.
        def run() -> StepCounts:
            snapshot = warehouse.snapshot(target)
            if snapshot is None or snapshot.notes.get(DELIVERY) != run_id:
                write_fn()
            return StepCounts(**warehouse.snapshot(target).notes[COUNTS])

        return Step(target, run)

    def bind_merge(
        merge_fn: Callable[..., object], *feed_readers: Callable[[], DataFrame]
    ):
        return lambda: merge_fn(
            warehouse, *(read_feed() for read_feed in feed_readers), run_id
        )

    stages = [
        [
            make_step(source.table.name, partial(ingest_source, source))
            for source in (ORDERS, ACCESS)
        ],
        [
            make_step(
                DIM_DEPARTMENT.name,
                bind_merge(incremental.merge_departments, read_orders),
            ),
            make_step(
                DIM_CUSTOMER.name, bind_merge(incremental.merge_customers, read_orders)
            ),
            make_step(
                DIM_PRODUCT.name,
                bind_merge(incremental.merge_products, read_orders, read_access),
            ),
        ],
        [
            make_step(FACT_SALES.name, upsert),
            make_step(
                FACT_ACCESS_LOG.name, bind_merge(incremental.append_views, read_access)
            ),
        ],
        [make_step(monthly.MONTHLY_REVENUE, bind_merge(monthly.catch_up))],
    ]
    return Run(warehouse, run_id).execute(stages, once=True)


def copy_tables(
    source: Warehouse, target: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Copy the bronze and silver tables from ``source`` to ``target``. Returns the run log.

    With a sandbox as the source, this imports an existing warehouse's extracts, preserving their keys.
    """

    def copy_table(table: Table) -> StepCounts:
        counts = publish_table(target, table, source.read(table.name)).counts
        target.expose(table.name)
        return counts

    target.create_layers()
    tables = (ORDER_LINES, ACCESS_LOGS, *SILVER_TABLES)
    steps = [Step(table.name, partial(copy_table, table)) for table in tables]
    return Run(target, run_id).execute([steps])


def _final_stages(warehouse: Warehouse) -> list[Stage]:
    def run_checks() -> StepCounts:
        write_report(warehouse)
        return StepCounts(len(CHECKS))

    return [
        [Step(QUALITY_REPORT, run_checks)],
        [Step(GOLD_VIEWS, partial(publish_views, warehouse))],
    ]
