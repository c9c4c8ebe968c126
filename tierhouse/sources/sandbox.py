"""Sandbox warehouses for running jobs against existing data without modifying it."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierhouse import schemas
from tierhouse.functions.dates import calendar
from tierhouse.sources.scratch import create_scratch_folder
from tierhouse.sources.warehouse import LAYERS, DEFAULT_PARTITION, Snapshot, Warehouse

# A data directory contains one Parquet extract, <name>.parquet, for each of these tables.
EXTRACTS = {
    "order_feed": schemas.ORDER_LINES,
    "access_feed": schemas.ACCESS_LOGS,
    "stored_departments": schemas.DIM_DEPARTMENT,
    "stored_customers": schemas.DIM_CUSTOMER,
    "stored_products": schemas.DIM_PRODUCT,
    "stored_sales": schemas.FACT_SALES,
    "stored_views": schemas.FACT_ACCESS_LOG,
}


def get_extract_path(data_dir: str, extract: str) -> str:
    """Return the path of an extract in ``data_dir``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{extract}.parquet"


class ScratchWarehouse(Warehouse):
    """An empty warehouse under ``spark.checkpoint.dir``, with catalog names of its own."""

    def __init__(self, spark: SparkSession):
        root = create_scratch_folder(spark, "warehouse").path
        super().__init__(
            spark, root, catalog_prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
        )


class Sandbox(ScratchWarehouse):
    """A scratch warehouse that starts as a shallow clone of a data directory or another warehouse.

    No data is copied: each table is read in place until a job overwrites it, and all writes go
    to scratch storage. Layers not listed in ``layers`` start empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, layers: Collection[str] = LAYERS
    ):
        super().__init__(spark)
        self._original = Warehouse(spark, data_dir)
        self._layers = layers

    def snapshot(self, name: str) -> Snapshot | None:
        sandbox_snapshot = super().snapshot(name)
        if sandbox_snapshot or name.partition(".")[0] not in self._layers:
            return sandbox_snapshot
        source_snapshot = self._original.snapshot(name) or self._extract(name)
        return source_snapshot and replace(source_snapshot, version=0)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        if name == schemas.DIM_DATE.name and self.snapshot(name) is None:
            return calendar(self.spark)
        return super().read(name, partitions)

    def _extract(self, name: str) -> Snapshot | None:
        for extract, table in EXTRACTS.items():
            if table.name == name:
                path = get_extract_path(self._original.folder.path, extract)
                return Snapshot(table.schema, {DEFAULT_PARTITION: path})
        return None
