"""Registry of gold-layer marts and the steps that rebuild them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tierhouse.marts import extract, monthly, subjects
from tierhouse.plans.runs import StepCounts, Step, Stage
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import Warehouse

MARTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "gold.mart_executive_yearly": lambda w: subjects.executive_yearly(w.sales),
    "gold.mart_financial_monthly": lambda w: subjects.financial_monthly(w.sales),
    "gold.mart_sales_by_category": lambda w: subjects.sales_by_category(
        w.sales, w.products
    ),
    "gold.mart_customer_segments": lambda w: subjects.customer_segments(
        w.sales, w.customers
    ),
    "gold.mart_digital_hourly": lambda w: subjects.digital_hourly(w.views),
    "gold.mart_shipping_operations": lambda w: subjects.shipping_operations(w.sales),
    "gold.mart_geography_rollup": lambda w: subjects.geography_rollup(w.sales),
}


@scratch_scope()
def rebuild_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite one of :data:`MARTS` and return the written table."""
    return warehouse.replace(name, MARTS[name](warehouse))


def mart_steps(warehouse: Warehouse) -> list[Stage]:
    """Return the load stages that rebuild every stored mart and the dashboard extract."""
    writers = {name: partial(rebuild_mart, name=name) for name in MARTS}
    writers[monthly.MONTHLY_REVENUE] = monthly.rebuild
    writers[extract.DASHBOARD_EXTRACT] = extract.export_dashboard

    def write_table(name: str) -> StepCounts:
        writers[name](warehouse)
        return StepCounts(warehouse.read(name).count())

    return [[Step(name, partial(write_table, name)) for name in writers]]
