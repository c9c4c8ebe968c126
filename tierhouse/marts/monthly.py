"""Monthly revenue mart, partitioned by month so that a refresh rewrites only affected months."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import is_calendar_key, month_from_key
from tierhouse.functions.measures import distinct, sum_money_measures, row_count
from tierhouse.operators.conform import union_by_name
from tierhouse.plans.incremental import REVISION, SalesChanges
from tierhouse.plans.publishing import COUNTS, DELIVERY, stage_and_count
from tierhouse.plans.runs import StepCounts
from tierhouse.schemas import FACT_SALES
from tierhouse.sources.warehouse import Warehouse

MONTHLY_REVENUE = "gold.mart_monthly_revenue"
SOURCE_COLUMNS = (
    "order_date_key",
    "market",
    "order_id",
    "sales_amount",
    "profit_per_order",
)


def _order_month() -> Column:
    return month_from_key("order_date_key")


def _filter_date_range(sales: DataFrame, last_day: date) -> DataFrame:
    return sales.filter(is_calendar_key("order_date_key", end=last_day))


def monthly_revenue(sales: DataFrame, last_day: date = date.max) -> DataFrame:
    """Aggregate lines, orders, revenue and profit by month and market, from the calendar start."""
    return (
        _filter_date_range(sales, last_day)
        .groupBy(_order_month().alias("month_key"), "market")
        .agg(
            row_count("sales_lines"),
            *distinct("orders"),
            *sum_money_measures("revenue", "profit"),
        )
    )


def rebuild(warehouse: Warehouse, last_day: date = date.max) -> None:
    """Rebuild the entire mart from the stored sales fact table."""
    mart = monthly_revenue(warehouse.sales, last_day)
    revisions = _read_revisions(warehouse)
    warehouse.replace_parts(MONTHLY_REVENUE, mart, F.col("month_key"), None, revisions)


def refresh(
    warehouse: Warehouse, changes: SalesChanges, last_day: date = date.max
) -> list[int]:
    """Recompute the months where a planned upsert adds or removes lines, and return their keys.

    Distinct order counts cannot be updated from deltas, so those months are fully re-aggregated.
    """
    changed_sales = _filter_date_range(
        union_by_name([changes.winners, changes.replaced]), last_day
    )
    months = sorted(
        month for (month,) in changed_sales.select(_order_month()).distinct().collect()
    )
    if months:
        upserted_sales = union_by_name(
            [changes.kept(warehouse), changes.winners]
        ).filter(_order_month().isin(months))
        mart = monthly_revenue(upserted_sales, last_day)
        partitions = [str(month) for month in months]
        warehouse.replace_parts(MONTHLY_REVENUE, mart, F.col("month_key"), partitions)
    return months


def catch_up(warehouse: Warehouse, delivery: str | None = None) -> StepCounts:
    """Recompute the months changed by upserts since the mart last recorded their revisions."""
    snapshot = warehouse.snapshot(MONTHLY_REVENUE)
    revisions = _read_revisions(warehouse)
    sales, stale_months = warehouse.sales, None
    if snapshot is not None:
        changed_keys = (
            name
            for name, revision in revisions.items()
            if snapshot.notes.get(name) != revision
        )
        stale_months = [name.removeprefix(REVISION) for name in changed_keys]
        mixed_partitions = [
            name for name in warehouse.part_names(FACT_SALES.name) if not name.isdigit()
        ]
        sales = warehouse.read(FACT_SALES.name, stale_months + mixed_partitions)
        sales = sales.filter(
            _order_month().isin([int(month) for month in stale_months])
        )

    mart = monthly_revenue(sales).hint("rebalance", "month_key")
    staged, rows_written = stage_and_count(
        warehouse, MONTHLY_REVENUE, mart, F.col("month_key")
    )
    counts = StepCounts(rows_written, rows_changed=rows_written)
    metadata = revisions | {DELIVERY: delivery, COUNTS: asdict(counts)}
    warehouse.publish(MONTHLY_REVENUE, staged, stale_months, metadata)
    return counts


def _read_revisions(warehouse: Warehouse) -> dict[str, str]:
    metadata = warehouse.snapshot(FACT_SALES.name).notes
    return {
        name: revision
        for name, revision in metadata.items()
        if name.startswith(REVISION)
    }
