"""Load the silver layer: four dimensions and two facts, rebuilt from the bronze tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import asdict
from functools import cache, partial

from pyspark.sql import DataFrame

from tierhouse.functions.dates import calendar
from tierhouse.operators.constraints import ConstraintAudit, audit
from tierhouse.operators.joins import fits_broadcast
from tierhouse.plans import dimensions, facts
from tierhouse.plans.publishing import (
    stage_table,
    publish_table,
    publish_with_quarantine,
)
from tierhouse.plans.runs import StepCounts, Step, Stage
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    Table,
)
from tierhouse.session import create_literal_df, run_concurrently
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import Snapshot, Warehouse

CUSTOMER_HISTORY = "silver.dim_customer_history"
SOLD_DESCRIPTIONS = "etl.sold_descriptions"

_FACTS = (FACT_SALES, FACT_ACCESS_LOG)

_VALIDATION_RESULT_SCHEMA = """
    target string, rows bigint, null_keys bigint, repeated_keys bigint, overlong_rows bigint,
    accepted boolean, published boolean
"""


def load_departments(
    warehouse: Warehouse, orders: DataFrame | None = None
) -> StepCounts:
    """Overwrite the department dimension, quarantining rows that violate the key constraint."""
    candidates = dimensions.department_candidates(orders or warehouse.order_feed)
    return publish_with_quarantine(warehouse, DIM_DEPARTMENT, candidates)


def load_customers(warehouse: Warehouse) -> StepCounts:
    """Overwrite the customer dimension, quarantining the row with a null or unparseable ID."""
    candidates = dimensions.customer_candidates(warehouse.order_feed)
    return publish_with_quarantine(warehouse, DIM_CUSTOMER, candidates)


@scratch_scope()
def load_products(warehouse: Warehouse, orders: DataFrame | None = None) -> StepCounts:
    """Overwrite the product dimension with new surrogate keys. Both facts must be reloaded next.

    If facts already exist, readers see the previous products and facts until all three are ready.
    """
    products = dimensions.dim_product(
        orders or warehouse.order_feed, warehouse.access_feed
    )
    has_facts = any(warehouse.part_names(fact.name) for fact in _FACTS)
    return publish_table(
        warehouse, DIM_PRODUCT, products, hold=uuid.uuid4().hex if has_facts else None
    ).counts


def load_calendar(warehouse: Warehouse) -> StepCounts:
    """Overwrite the date dimension."""
    return publish_table(warehouse, DIM_DATE, calendar(warehouse.spark)).counts


def load_sales(warehouse: Warehouse) -> StepCounts:
    """Overwrite the sales fact, using surrogate keys from the latest product load."""
    return _load_fact(
        warehouse, FACT_SALES, partial(facts.fact_sales, warehouse.order_feed)
    )


def load_views(warehouse: Warehouse) -> StepCounts:
    """Overwrite the page-event fact, using surrogate keys from the latest product load."""
    build = partial(facts.fact_access_log, warehouse.access_feed)
    return _load_fact(warehouse, FACT_ACCESS_LOG, build)


@scratch_scope()
def _load_fact(
    warehouse: Warehouse, fact: Table, build: Callable[..., DataFrame]
) -> StepCounts:
    product_snapshot = warehouse.latest(DIM_PRODUCT.name)
    hold_id = product_snapshot and product_snapshot.hold
    products = product_snapshot.read(warehouse.spark) if hold_id else warehouse.products
    counts = publish_table(warehouse, fact, build(products), hold=hold_id).counts
    table_names = [table.name for table in (DIM_PRODUCT, *_FACTS)]
    if hold_id and all(
        snapshot and snapshot.hold == hold_id
        for snapshot in map(warehouse.latest, table_names)
    ):
        warehouse.release(hold_id, table_names)
    return counts


@scratch_scope()
def load_customer_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite the SCD Type 2 customer history table and return the written data."""
    return warehouse.replace(
        CUSTOMER_HISTORY, dimensions.customer_versions(warehouse.order_feed)
    )


def build_silver_stages(warehouse: Warehouse) -> list[Stage]:
    """Build the stages of a full silver load: dimensions, then the facts that reference them."""
    attributes_lock = threading.Lock()

    @cache
    def get_dimension_attributes() -> DataFrame:
        orders = warehouse.order_feed
        if fits_broadcast(orders):
            return orders
        return warehouse.replace(
            SOLD_DESCRIPTIONS, dimensions.distinct_dimension_attributes(orders)
        )

    def load_from_attributes(load_fn: Callable[..., StepCounts]) -> StepCounts:
        """Load departments or products, sharing one scan of the order feed unless it is small."""
        with attributes_lock:
            orders = get_dimension_attributes()
        return load_fn(warehouse, orders)

    stages = (
        {
            DIM_DEPARTMENT: partial(load_from_attributes, load_departments),
            DIM_CUSTOMER: partial(load_customers, warehouse),
            DIM_PRODUCT: partial(load_from_attributes, load_products),
            DIM_DATE: partial(load_calendar, warehouse),
        },
        {
            FACT_SALES: partial(load_sales, warehouse),
            FACT_ACCESS_LOG: partial(load_views, warehouse),
        },
    )
    return [
        [Step(table.name, load_fn) for table, load_fn in stage.items()]
        for stage in stages
    ]


def load_silver_strict(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver without quarantining rows: each table is published in full or left unchanged.

    A table is rejected for null or duplicate keys, or for text over its declared length, which is
    never truncated. Products and both facts stay unpublished if products are rejected, or if a
    rejected fact still has rows using the old product keys. Returns a validation result per table.
    """
    spark = warehouse.spark
    orders = warehouse.order_feed
    access_logs = warehouse.access_feed
    staged = _stage_and_audit(
        warehouse,
        {
            DIM_DEPARTMENT: partial(dimensions.department_members, orders),
            DIM_CUSTOMER: partial(dimensions.customer_candidates, orders),
            DIM_PRODUCT: partial(dimensions.dim_product, orders, access_logs),
            DIM_DATE: partial(calendar, spark),
        },
    )
    product_snapshot, _ = staged[DIM_PRODUCT]
    fact_builders = {
        FACT_SALES: partial(facts.fact_sales, orders, product_snapshot.read(spark)),
        FACT_ACCESS_LOG: partial(
            facts.fact_access_log, access_logs, product_snapshot.read(spark)
        ),
    }
    staged |= _stage_and_audit(warehouse, fact_builders)

    rejected = {table for table, (_, result) in staged.items() if not result.passed}
    stale_snapshots = (
        warehouse.snapshot(fact.name) for fact in rejected.intersection(_FACTS)
    )
    if DIM_PRODUCT in rejected or any(
        stale and not stale.read(spark).isEmpty() for stale in stale_snapshots
    ):
        rejected |= {DIM_PRODUCT, *_FACTS}
    warehouse.publish_together(
        {
            table.name: (Snapshot(table.schema, snapshot.parts), None)
            for table, (snapshot, _) in staged.items()
            if table not in rejected
        }
    )
    validation_results = [
        {
            "target": table.name,
            "accepted": result.passed,
            "published": table not in rejected,
        }
        | asdict(result)
        for table, (_, result) in staged.items()
    ]
    return create_literal_df(spark, validation_results, _VALIDATION_RESULT_SCHEMA)


def _stage_and_audit(
    warehouse: Warehouse, builders: dict[Table, Callable[[], DataFrame]]
) -> dict[Table, tuple[Snapshot, ConstraintAudit]]:
    def stage_and_audit_table(table: Table) -> tuple[Snapshot, ConstraintAudit]:
        with scratch_scope():
            staged = stage_table(warehouse, table, builders[table]())
        return staged, audit(staged.read(warehouse.spark), table)

    return dict(
        zip(
            builders, run_concurrently(warehouse.spark, stage_and_audit_table, builders)
        )
    )
