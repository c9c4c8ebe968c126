"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tierhouse.sources.filesystem import NewFolder

_active_scope: ContextVar[list[NewFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tierhouse-")


def create_scratch_folder(spark: SparkSession, label: str) -> NewFolder:
    """A new folder under ``spark.checkpoint.dir``, which only a one-process session may omit."""
    folder = NewFolder(spark, _scratch_root(spark), label)
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use as a context manager or decorator for work that writes its results to a table, such as a
    micro-batch. DataFrames materialized inside the block must not be read after it exits.
    """
    folders: list[NewFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to Parquet once and return a DataFrame backed by the written files.

    Unlike an RDD checkpoint, this allows downstream column pruning and gives the optimizer
    accurate size statistics for choosing broadcast joins. For megabyte-sized rows,
    ``rows_per_file`` limits how many a reader holds in memory at once.
    """
    path = create_scratch_folder(df.sparkSession, "rows").path
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return metrics observed during the same write."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get
