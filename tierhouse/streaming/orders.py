"""Streaming jobs for order lines: bronze ingestion, daily revenue and current customers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.measures import sum_money_measures, row_count
from tierhouse.functions.parsing import as_time
from tierhouse.operators.conform import drop_unreadable, typed_columns
from tierhouse.operators.joins import prefilter
from tierhouse.operators.survivorship import last_per_key
from tierhouse.plans.bronze import part_name, raw_schema, stage_lines
from tierhouse.plans.dimensions import CUSTOMER_SOURCES, TRACKED_COLUMNS
from tierhouse.plans.facts import order_block, typed_order_lines
from tierhouse.plans.publishing import ACCEPTED, REJECTED
from tierhouse.schemas import DIM_CUSTOMER, REJECTED_LINES, TOTAL
from tierhouse.sources.delimited import read_lines
from tierhouse.sources.delivery import Source
from tierhouse.sources.scratch import materialize, materialize_with_metrics
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.sinks import Batch, LiveTable, create_if_missing, start


def _sum_daily_sales(days: DataFrame) -> DataFrame:
    return days.groupBy("order_day", "market").agg(
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )


def _get_latest_customers(sightings: DataFrame) -> DataFrame:
    return last_per_key(sightings, ["customer_id"], ["last_order_at"])


DAILY_REVENUE = LiveTable("etl.live_daily_revenue", _sum_daily_sales, "order_day")
CURRENT_CUSTOMERS = LiveTable(
    "etl.live_customers", _get_latest_customers, "customer_id"
)
SEEN_LINES = LiveTable("etl.seen_order_lines", lambda df: df, "order_day")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _make_bronze_writer(
    warehouse: Warehouse, source: Source
) -> Callable[[Batch], None]:
    """Build a batch writer that appends valid lines to the raw table and quarantines the rest."""
    targets = {
        ACCEPTED: (source.table.name, raw_schema(source)),
        REJECTED: (REJECTED_LINES.name, REJECTED_LINES.schema),
    }
    for table, schema in targets.values():
        create_if_missing(warehouse, table, schema)

    def write_batch(batch: Batch) -> None:
        staged, _ = stage_lines(warehouse, source, batch.rows)
        partition = part_name(source, f"{batch.stream}@{batch.number}")
        for status, (table, schema) in targets.items():
            if batch.is_new_to(table):
                warehouse.publish(
                    table, staged.part(status, partition, schema), (), batch.note
                )

    return write_batch


def ingest_lines(
    warehouse: Warehouse, source: Source, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream numbered lines into the source's raw table, quarantining invalid ones."""
    return start(
        warehouse,
        f"{source.name}_lines",
        lines_df,
        _make_bronze_writer(warehouse, source),
        every,
    )


def ingest_files(
    warehouse: Warehouse,
    source: Source,
    folder: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Like :func:`ingest_lines`, but ingest files as they are moved into a landing folder."""
    # The stream only discovers files. A batch read loads them, so they can be split across tasks.
    reader = warehouse.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # Disable __globPaths__, or Spark treats each discovered file name as a glob pattern.
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        __globPaths__=False,
    )
    paths_df = reader.load(folder).select("path")
    write_lines = _make_bronze_writer(warehouse, source)

    def write_batch(batch: Batch) -> None:
        paths = [path for (path,) in batch.rows.collect()]
        if paths:
            write_lines(replace(batch, rows=read_lines(warehouse.spark, folder, paths)))

    return start(warehouse, f"{source.name}_files", paths_df, write_batch, every)


def track_daily_revenue(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_REVENUE``: deduplicated line counts and revenue per day and market.

    A line can be redelivered at any time, so five columns of every line are stored in a
    deduplication state table. Each batch is compared only with the state for its own days and
    order blocks.
    """
    lines_df = (
        typed_order_lines(orders)
        .withColumn("order_day", F.col("ordered_at").cast("date"))
        .select("order_id", "order_item_id", "order_day", "market", "sales_amount")
        .transform(drop_unreadable, "order_id", "order_item_id", "order_day")
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("order_day", "market").agg(
            row_count("sales_lines"), *sum_money_measures("revenue")
        )

    def write_batch(batch: Batch) -> None:
        # The state table is written last, so a retried batch finds the same new lines.
        if not batch.is_new_to(SEEN_LINES.name):
            return
        days_metric = F.collect_set(F.col("order_day").cast("string")).alias("days")
        new_lines_df, metrics = materialize_with_metrics(
            batch.rows.distinct(), days_metric
        )
        if warehouse.part_names(SEEN_LINES.name):
            day_filter = F.col("order_day").isin(
                [*map(date.fromisoformat, metrics["days"])]
            )
            seen_df = SEEN_LINES.read(warehouse).filter(day_filter)
            new_lines_df = materialize(
                new_lines_df.subtract(prefilter(seen_df, new_lines_df, order_block()))
            )
        DAILY_REVENUE.add(batch, aggregate_by_day(new_lines_df))
        SEEN_LINES.add(batch, new_lines_df)

    create_if_missing(warehouse, SEEN_LINES.name, lines_df.schema)
    create_if_missing(warehouse, DAILY_REVENUE.name, aggregate_by_day(lines_df).schema)
    return start(warehouse, "daily_revenue", lines_df, write_batch, every)


def track_customers(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_CUSTOMERS``: name, segment and address as of each one's latest order."""
    attribute_columns = ["first_name", "last_name", *TRACKED_COLUMNS]
    updates_df = (
        orders.select(*typed_columns(DIM_CUSTOMER, CUSTOMER_SOURCES), "order_date")
        .select(
            "customer_id",
            *attribute_columns,
            as_time("order_date").alias("last_order_at"),
        )
        .transform(drop_unreadable, "customer_id", "last_order_at")
    )

    def write_batch(batch: Batch) -> None:
        CURRENT_CUSTOMERS.add(batch, batch.rows)

    create_if_missing(warehouse, CURRENT_CUSTOMERS.name, updates_df.schema)
    return start(warehouse, "current_customers", updates_df, write_batch, every)
