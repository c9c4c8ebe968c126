"""Per-month compaction of the small files that frequent loads create in fact tables."""

from __future__ import annotations

import logging
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import storage_month
from tierhouse.functions.measures import row_count
from tierhouse.plans.facts import DAY_KEYS
from tierhouse.schemas import Table
from tierhouse.session import create_literal_df
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def get_monthly_file_stats(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Return the file count, size in bytes and partitions for each storage ``month``.

    ``mixed`` is true if any of those partitions spans multiple months. A file that spans multiple
    months is counted in each, with its bytes prorated by row count.
    """
    df = warehouse.existing(fact.name).read_with_origin(warehouse.spark)
    month = storage_month(DAY_KEYS[fact]).alias("month")
    counts_df = materialize(
        df.groupBy("part", "file", "file_bytes", month).agg(row_count())
    )
    files_df = counts_df.groupBy("file").agg(F.sum("row_count").alias("file_rows"))
    partitions_df = counts_df.groupBy("part").agg(
        F.expr("min(month) != max(month) AS mixed")
    )
    by_month = (
        counts_df.join(files_df, "file").join(partitions_df, "part").groupBy("month")
    )
    return by_month.agg(
        row_count("files"),
        F.expr("sum(ceil(file_bytes * (row_count / file_rows))) AS bytes"),
        F.collect_set("part").alias("parts"),
        F.max("mixed").alias("mixed"),
    )


def compact_fact(
    warehouse: Warehouse, fact: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each month that has too many files for its size or shares a partition.

    The new files atomically replace the old ones once row counts and checksums match. Superseded
    files from earlier runs are logged for deletion. Returns the pre-compaction result of
    :func:`get_monthly_file_stats`.
    """
    spark = warehouse.spark
    month = storage_month(DAY_KEYS[fact])
    stats_df = get_monthly_file_stats(warehouse, fact)
    targets_df = stats_df.withColumn(
        "allowed", F.ceil(F.col("bytes") / target_file_bytes)
    )
    months_to_compact = sorted(targets_df.filter("files > allowed OR mixed").collect())
    if not months_to_compact:
        return stats_df

    # Use one task per output file, and hash the key to spread rows evenly over a month's files.
    offsets = list(accumulate((row.allowed for row in months_to_compact), initial=0))
    plan = (
        {"_month": r.month, "_first": n, "_files": r.allowed}
        for r, n in zip(months_to_compact, offsets)
    )
    plan = F.broadcast(
        create_literal_df(spark, plan, "_month int, _first int, _files int")
    )
    partitions = {partition for row in months_to_compact for partition in row.parts}
    source_df = warehouse.read(fact.name, partitions)
    output_df = source_df.join(plan, month == F.col("_month"))
    output_df = output_df.repartitionById(
        offsets[-1], F.expr(f"_first + pmod(hash({fact.key}), _files)")
    )
    output_df = output_df.sortWithinPartitions("_month", DAY_KEYS[fact], fact.key)
    staged = warehouse.stage(
        fact.name, output_df.select(*source_df.columns, "_month"), F.col("_month")
    )
    staged = Snapshot(source_df.schema, staged.parts)

    if _compute_monthly_checksums(
        staged.read(spark), fact
    ) != _compute_monthly_checksums(source_df, fact):
        raise RuntimeError(f"Compacting would change the rows of {fact.name}")
    warehouse.publish(fact.name, staged, replacing=partitions)
    for folder in warehouse.discard_superseded(fact.name):
        logger.info("%s is no longer used", folder)
    return stats_df


def _compute_monthly_checksums(df: DataFrame, fact: Table) -> set[tuple]:
    """Return the row count and the sum of null-aware row hashes for each month."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    checksums_df = df.groupBy(storage_month(DAY_KEYS[fact])).agg(
        row_count(), F.sum(row_hash)
    )
    return set(map(tuple, checksums_df.collect()))
