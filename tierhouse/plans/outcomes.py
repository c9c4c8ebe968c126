"""Per-delivery load metrics: rows changed, rows rejected and the resulting table totals."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierhouse.marts.monthly import MONTHLY_REVENUE
from tierhouse.operators.conform import union_by_name
from tierhouse.schemas import (
    ACCESS_LOGS,
    FACT_ACCESS_LOG,
    FACT_SALES,
    ORDER_LINES,
    TOTAL,
)
from tierhouse.session import create_literal_df
from tierhouse.sources.warehouse import Snapshot

_RAW_TABLES = (ORDER_LINES.name, ACCESS_LOGS.name)
_FACTS = (FACT_SALES.name, FACT_ACCESS_LOG.name)
_COUNT_COLUMNS = ("rows_changed", "rows_rejected", "rows_after", "unlinked_rows")
_UNLINKED_COUNT_EXPR = "count_if(product_key IS NULL) AS unlinked_rows"

# Aggregates for the tables that must be scanned. Other tables' metrics come from the run log.
_MEASURES = {
    FACT_SALES.name: (_UNLINKED_COUNT_EXPR, "sum(sales_amount) AS revenue"),
    FACT_ACCESS_LOG.name: (_UNLINKED_COUNT_EXPR,),
    MONTHLY_REVENUE: ("sum(revenue) AS revenue",),
}


@dataclass(frozen=True)
class LoadOutcome:
    """A row of a delivery's run log, with a snapshot of its target table after that delivery."""

    delivery_no: int
    step: Row
    table: Snapshot


def outcome_report(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Return one row per outcome. Outcomes must be in order and start from an empty bronze layer."""
    schema = ", ".join(
        ["delivery_no int", "target string", *(f"{n} bigint" for n in _COUNT_COLUMNS)]
    )
    metric_dfs = [create_literal_df(spark, _logged_metrics(outcomes), schema)]
    for target in _MEASURES:
        snapshots = {
            outcome.delivery_no: outcome.table
            for outcome in outcomes
            if outcome.step.target == target
        }
        metric_dfs += _compute_table_metrics(spark, target, snapshots)
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    revenue = F.sum("revenue").cast(TOTAL).alias("revenue")
    report_df = (
        union_by_name(metric_dfs).groupBy("delivery_no", "target").agg(*totals, revenue)
    )
    return report_df.replace(MONTHLY_REVENUE, "gold.monthly_mart", "target")


def _logged_metrics(outcomes: Sequence[LoadOutcome]) -> Iterator[dict[str, Any]]:
    """Yield metrics from the run log. Raw tables add a partition per run; dimensions are overwritten."""
    raw_row_counts = defaultdict(dict)
    for outcome in outcomes:
        step = outcome.step
        rows_after = 0 if step.target in _MEASURES else step.rows_loaded
        if step.target in _RAW_TABLES:
            raw_row_counts[step.target][step.run_id] = step.rows_loaded
            rows_after = sum(raw_row_counts[step.target].values())
        yield {
            "delivery_no": outcome.delivery_no,
            "target": step.target,
            "rows_changed": step.rows_changed,
            "rows_rejected": step.rows_rejected,
            "rows_after": rows_after,
            "unlinked_rows": 0 if step.target in _FACTS else None,
        }


def _compute_table_metrics(
    spark: SparkSession, target: str, snapshots: dict[int, Snapshot]
) -> Iterator[DataFrame]:
    """Yield a table's subtotals after each delivery. Partitions shared by snapshots are read once."""
    deliveries_by_partition = defaultdict(list)
    for delivery_no, snapshot in snapshots.items():
        for partition in snapshot.parts.items():
            deliveries_by_partition[partition].append(delivery_no)
    partitions_by_deliveries = defaultdict(list)
    for (name, _), deliveries in deliveries_by_partition.items():
        partitions_by_deliveries[tuple(deliveries)].append(name)

    for deliveries, partitions in partitions_by_deliveries.items():
        df = snapshots[deliveries[0]].read(spark, partitions)
        yield df.selectExpr("count(*) AS rows_after", *_MEASURES[target]).withColumns(
            {"target": F.lit(target), "delivery_no": F.explode(F.lit(list(deliveries)))}
        )
