"""Versioned Parquet tables with atomic commits.

Jobs follow the write-audit-publish pattern: stage rows in a new folder, validate them, then publish
them by creating one small manifest file. A failure before that leaves the table unchanged::

    <root>/silver/fact_sales/data-<unique>/part-*.parquet
    <root>/silver/fact_sales/_published/0000000002.json

A manifest maps each logical partition (*part*) to a folder, so an append or a single-month refresh
writes only the new rows. Appended partitions are named ``<label>@<anything>``. Each table supports
only one writer at a time.

Multi-table changes are published under a shared transaction ID (*hold*). Readers keep seeing the
previous versions until the transaction is committed, which also takes just one small file.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse import schemas
from tierhouse.sources.filesystem import Folder, NewFolder, VersionLog

LAYERS = ("bronze", "silver", "gold", "etl")
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "part_name"
_STAGED_FOLDER_PATTERN = f"data-[0-9a-f]{{32}}(?:/{_PARTITION_COLUMN}=[^/]*)?"


class MissingTable(LookupError):
    """Raised when reading a table that has not been published."""


@dataclass(frozen=True)
class Snapshot:
    """A table version: its schema, partition paths (``parts``) and commit metadata (``notes``).

    While the transaction ``hold`` is uncommitted, readers see version ``shown`` instead.
    """

    schema: StructType
    parts: Mapping[str, str]
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    hold: str | None = None
    shown: int = 0

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        folders = [
            path
            for name, path in self.parts.items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return spark.sql(self._select_nothing())
        return spark.read.schema(self.schema).parquet(*folders)

    def read_with_origin(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add the lineage columns ``part``, ``file`` and ``file_bytes``."""
        df = self.read(spark, partitions)
        if not self.parts.keys() & (self.parts if partitions is None else partitions):
            return df.selectExpr("*", "'' AS file", "0L AS file_bytes", "'' AS part")
        folders = (
            "".join(re.findall(f"{_STAGED_FOLDER_PATTERN}$", path))
            for path in self.parts.values()
        )
        partition_lookup = F.lit("\n".join(map("{}\t{}".format, folders, self.parts)))
        folder = F.regexp_extract("file", f"({_STAGED_FOLDER_PATTERN})/[^/]*$", 1)
        partition = F.try_element_at(
            F.str_to_map(partition_lookup, F.lit("\n"), F.lit("\t")), folder
        )
        df = df.selectExpr(
            "*", "_metadata.file_path file", "_metadata.file_size file_bytes"
        )
        return df.withColumn("part", partition)

    def part(
        self, name: str, renamed: str, schema: StructType | None = None
    ) -> Snapshot:
        """Return a possibly empty snapshot of one renamed partition, projected to ``schema``."""
        partitions = {renamed: self.parts[name]} if name in self.parts else {}
        return Snapshot(schema or self.schema, partitions)

    def writes(self) -> dict[str, list[str]]:
        """Map each referenced data folder to the partition subfolders in use."""
        subfolders_by_folder: dict[str, list[str]] = {}
        for path in self.parts.values():
            folder, *subfolder = path.split(f"/{_PARTITION_COLUMN}=")
            subfolders_by_folder.setdefault(folder, []).extend(subfolder)
        return subfolders_by_folder

    def as_sql(self) -> str:
        """Build a SQL query that selects the snapshot's rows."""
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        selects = []
        for folder, partitions in self.writes().items():
            where_clause = f" WHERE string({_PARTITION_COLUMN}) IN ({', '.join(map(repr, partitions))})"
            selects.append(
                f"SELECT {columns} FROM parquet.`{folder}`{where_clause if partitions else ''}"
            )
        return " UNION ALL ".join(selects) or self._select_nothing()

    def _select_nothing(self) -> str:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return f"SELECT {', '.join(nulls)} WHERE false"


# A staged snapshot and the partitions it overwrites; None overwrites the whole table.
TableChange = tuple[Snapshot, Collection[str] | None]


class Warehouse:
    """A collection of tables under one root folder, addressed as ``layer.table``.

    ``catalog_prefix`` is prepended to the layer names in Spark's catalog, so that several
    warehouses can share a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.catalog_prefix = catalog_prefix
        self._publishing = threading.Lock()
        self._staged: dict[str, NewFolder] = {}

    @property
    def order_feed(self) -> DataFrame:
        return self.read(schemas.ORDER_LINES.name).select(schemas.ORDER_LINES.columns)

    @property
    def access_feed(self) -> DataFrame:
        return self.read(schemas.ACCESS_LOGS.name).select(schemas.ACCESS_LOGS.columns)

    @property
    def departments(self) -> DataFrame:
        return self.read(schemas.DIM_DEPARTMENT.name)

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.DIM_CUSTOMER.name)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.DIM_PRODUCT.name)

    @property
    def calendar(self) -> DataFrame:
        return self.read(schemas.DIM_DATE.name)

    @property
    def sales(self) -> DataFrame:
        return self.read(schemas.FACT_SALES.name)

    @property
    def views(self) -> DataFrame:
        return self.read(schemas.FACT_ACCESS_LOG.name)

    def location(self, name: str) -> str:
        """Return the storage location of ``layer.table``."""
        return f"{self.folder.path}/{_get_relative_path(name)}"

    def table_names(self) -> list[str]:
        """List the tables published under this root."""
        return [
            ".".join(path.split("/")[-3:-1])
            for path in self.folder.paths("*/*/_published")
        ]

    def snapshot(self, name: str) -> Snapshot | None:
        """Return the snapshot visible to readers, or None if there is none."""
        latest = self.latest(name)
        return self._version(name, latest.shown) if latest and latest.hold else latest

    def existing(self, name: str) -> Snapshot:
        """Return the table's :meth:`snapshot`, or raise :class:`MissingTable`."""
        snapshot = self.snapshot(name)
        if snapshot is None:
            raise MissingTable(f"{name} has not been loaded under {self.folder.path}")
        return snapshot

    def latest(self, name: str) -> Snapshot | None:
        """Return the latest snapshot under this root, with ``hold`` set only if uncommitted."""
        latest = self._version(name, self._pointers(name).last())
        if latest and latest.hold and self.folder.has(_get_release_path(latest.hold)):
            return replace(latest, hold=None)
        return latest

    def part_names(self, name: str) -> list[str]:
        """Return the table's partition names, or an empty list if it was never published."""
        snapshot = self.snapshot(name)
        return list(snapshot.parts) if snapshot else []

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current snapshot. The DataFrame is not affected by later writes."""
        return self.existing(name).read(self.spark, partitions)

    def stage(
        self, name: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> Snapshot:
        """Write rows to a staging folder so they can be validated before publishing.

        ``partition_expr`` partitions the rows; its values must be valid folder names.
        """
        folder = NewFolder(self.spark, self.location(name), "data")
        self._staged[folder.path] = folder
        if partition_expr is None:
            rows.write.parquet(folder.path)
            return Snapshot(rows.schema, {DEFAULT_PARTITION: folder.path})
        rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.path)
        partitions = {
            path.rpartition("=")[2]: path
            for path in folder.paths(f"{_PARTITION_COLUMN}=*")
        }
        return Snapshot(rows.schema, partitions)

    def stage_addition(self, name: str, rows: DataFrame) -> Snapshot:
        """Stage rows as a uniquely named partition, ready to be appended to the table."""
        return self.stage(name, rows).part(
            DEFAULT_PARTITION, renamed=f"appended@{uuid.uuid4().hex}"
        )

    def publish(
        self,
        name: str,
        staged: Snapshot,
        replacing: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish staged rows, overwriting the whole table or the partitions in ``replacing``.

        The metadata in ``notes`` is committed atomically with the rows. Existing metadata is
        retained unless the whole table is overwritten.
        """
        with self._publishing:
            previous = self.snapshot(name) or Snapshot(staged.schema, {})
            retained_partitions, previous_metadata = {}, {}
            if replacing is not None:
                retained_partitions = {
                    p: path for p, path in previous.parts.items() if p not in replacing
                }
                previous_metadata = previous.notes
            version = self._pointers(name).last() + 1
            manifest = {
                "schema": staged.schema.jsonValue(),
                "parts": {**retained_partitions, **staged.parts},
                "notes": {**previous_metadata, **(notes or {})},
                "version": version,
                "hold": staged.hold,
                "shown": previous.version,
            }
            self._pointers(name).create(version, manifest)
            self._follow(name)

    def release(self, transaction_id: str, names: Collection[str]) -> None:
        """Commit a transaction, atomically making its changes to the tables ``names`` visible."""
        with self._publishing:
            if not self.folder.has(_get_release_path(transaction_id)):
                self.folder.create(
                    _get_release_path(transaction_id), {"tables": list(names)}
                )
            for name in names:
                self._follow(name)

    def publish_together(self, changes: Mapping[str, TableChange]) -> None:
        """Publish changes to several tables in one atomic transaction."""
        transaction_id = uuid.uuid4().hex
        for name, (staged, replacing) in changes.items():
            self.publish(name, replace(staged, hold=transaction_id), replacing)
        self.release(transaction_id, changes)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the written rows."""
        staged = self.stage(name, rows)
        self.publish(name, staged)
        return staged.read(self.spark)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically append rows as a new partition and return the written rows."""
        staged = self.stage_addition(name, rows)
        self.publish(name, staged, replacing=())
        return staged.read(self.spark)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        replacing: Collection[str] | None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions (None for all) with ``rows``, dropping any left empty."""
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = (
            rows.withColumn(_PARTITION_COLUMN, partition_expr)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )
        self.publish(
            name, self.stage(name, rebalanced_df, partition_expr), replacing, notes
        )

    def compact(self, name: str) -> None:
        """Compact partitions from appends and streams into one per label, preserving metadata."""
        appended_partitions = [p for p in self.part_names(name) if "@" in p]
        for label in {p.partition("@")[0] for p in appended_partitions}:
            partitions = [p for p in appended_partitions if p.startswith(f"{label}@")]
            if len(partitions) > 1:
                compacted = self.stage(
                    name, self.read(name, partitions).hint("rebalance")
                )
                self.publish(
                    name,
                    compacted.part(DEFAULT_PARTITION, f"{label}@compacted"),
                    replacing=partitions,
                )

    def unreferenced_folders(self) -> list[str]:
        """List unreferenced data folders left by old versions and rejected or failed writes.

        Deletion is left to a retention policy, since a running query may still be reading a
        folder and a running load may be about to publish one.
        """
        names = self.table_names()
        snapshots = filter(None, [*map(self.snapshot, names), *map(self.latest, names)])
        referenced = {folder for snapshot in snapshots for folder in snapshot.writes()}
        return [
            path for path in self.folder.paths("*/*/data-*") if path not in referenced
        ]

    def discard_superseded(self, name: str) -> list[str]:
        """Delete the table's unreferenced folders staged by this instance and return the rest."""
        table_prefix = f"{self.location(name)}/"
        unreferenced = [
            path
            for path in self.unreferenced_folders()
            if path.startswith(table_prefix)
        ]
        for path in self._staged.keys() & unreferenced:
            self._staged[path].discard()
        return [path for path in unreferenced if path not in self._staged]

    def sql_name(self, name: str) -> str:
        """Return the name of ``layer.table`` in the Spark catalog."""
        return self.catalog_prefix + name

    def create_layers(self) -> None:
        """Create a catalog database for each layer if it does not exist."""
        for layer in LAYERS:
            database = self.sql_name(layer)
            location = self.location(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
            )

    def expose(self, name: str) -> None:
        """Register the table as a catalog view, which is then refreshed on every publish."""
        query = self.existing(name).as_sql()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def _follow(self, name: str) -> None:
        if self.spark.catalog.tableExists(self.sql_name(name)) and self.snapshot(name):
            self.expose(name)

    def _pointers(self, name: str) -> VersionLog:
        return VersionLog(self.folder, f"{_get_relative_path(name)}/_published")

    def _version(self, name: str, version: int) -> Snapshot | None:
        manifest = self._pointers(name).read(version)
        return manifest and Snapshot(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )


def _get_release_path(transaction_id: str) -> str:
    return f"etl/releases/{transaction_id}.json"


def _get_relative_path(name: str) -> str:
    return name.replace(".", "/")
