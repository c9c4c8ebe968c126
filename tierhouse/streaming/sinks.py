"""Exactly-once micro-batch sinks for warehouse tables.

Spark replays interrupted batches. Each table commits the last batch ID per stream atomically with
that batch's rows, which makes writes idempotent.

Rows can arrive months late and must all be counted, which rules out watermarks. State is therefore
stored in tables, where it uses no executor memory. Each batch appends only its own partial result,
so its cost depends on the batch size rather than the table's history. Partial results are merged
on read, and compacted once several of a similar size have accumulated.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.sources.filesystem import literal_path
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import DEFAULT_PARTITION, Snapshot, Warehouse

FILES_PER_BATCH = 200

# Size-tiered compaction: both the row-count ratio between tiers and the partition count at which a
# tier is merged. A row is rewritten about once each time its table grows by this factor.
MERGE_FACTOR = 8


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a named stream."""

    warehouse: Warehouse
    stream: str
    number: int
    rows: DataFrame

    @property
    def note(self) -> dict[str, int]:
        """Commit metadata recording the batch ID, to be published with the batch's rows."""
        return {f"last_batch.{self.stream}": self.number}

    def is_new_to(self, table: str) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        metadata = self.warehouse.snapshot(table).notes
        return all(
            metadata.get(key, -1) < batch_id for key, batch_id in self.note.items()
        )


@dataclass(frozen=True)
class LiveTable:
    """An incrementally maintained, merge-on-read table.

    ``combine`` merges partial results and must be associative and commutative. Rows are stored
    sorted by ``order`` to enable data skipping for filters on that column.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    order: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the merged result of all committed batches."""
        snapshot = warehouse.existing(self.name)
        df = snapshot.read(warehouse.spark)
        return self.combine(df) if len(snapshot.parts) > 1 else df

    def add(self, batch: Batch, df: DataFrame) -> None:
        """Append a batch's partial result unless already committed, then compact full tiers."""
        warehouse = batch.warehouse
        if batch.is_new_to(self.name):
            self._write(warehouse, df, (), batch.note)
        partitions_by_tier = defaultdict(list)
        for partition_name in warehouse.part_names(self.name):
            partitions_by_tier[partition_name.partition("-")[0]].append(partition_name)
        for partitions in partitions_by_tier.values():
            if len(partitions) >= MERGE_FACTOR:
                self._write(
                    warehouse, warehouse.read(self.name, partitions), partitions, {}
                )

    def settle(self, warehouse: Warehouse) -> None:
        """Compact all partial results into one stored result. The stream must be stopped."""
        if len(partitions := warehouse.part_names(self.name)) > 1:
            self._write(
                warehouse, warehouse.read(self.name, partitions), partitions, {}
            )

    def _write(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        replacing: Collection[str],
        metadata: Mapping,
    ) -> None:
        staged = warehouse.stage(
            self.name, self.combine(df).sortWithinPartitions(self.order)
        )
        tier = int(math.log(staged.read(warehouse.spark).count() + 1, MERGE_FACTOR))
        partition = staged.part(DEFAULT_PARTITION, f"tier{tier}-{uuid.uuid4().hex}")
        warehouse.publish(self.name, partition, replacing, metadata)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet folder or single file as a stream of bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark can stream a single file only if its path is a glob pattern.
    parent, slash, name = literal_path(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_if_missing(warehouse: Warehouse, table: str, schema: StructType) -> None:
    """Publish an empty table if none exists, so it can be read before the first rows arrive."""
    if warehouse.snapshot(table) is None:
        warehouse.publish(table, Snapshot(schema, {}))


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_writer: Callable[[Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, whose progress is kept in the warehouse.

    With ``every`` (such as ``"5 minutes"``) it keeps running; without, it stops once it has taken
    all files that are there now.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_writer(Batch(warehouse, name, batch_id, batch_df))

    checkpoint_path = f"{warehouse.location('etl.streams')}/{name}"
    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()
