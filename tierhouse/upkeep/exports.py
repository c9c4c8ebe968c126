"""Export gold data as plain Parquet folders for downstream consumers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.text import folded
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.plans import gold
from tierhouse.sources.filesystem import Folder, NewFolder, VersionLog
from tierhouse.sources.warehouse import Warehouse

_STAR, _TABLE = "star", "table"


class ExportStore:
    """A versioned export location that stores each export in a new folder.

    An export becomes current only when it is complete, so a failure leaves the previous version
    readable, and the current export never contains stale rows from an earlier one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._pointers = VersionLog(Folder(spark, location), "_published")

    def begin(self) -> NewFolder:
        """Return the output folder for a new export."""
        return NewFolder(self._spark, self._location, "export")

    def publish(self, folder: NewFolder) -> str:
        """Mark a completed export as current and return its path."""
        self._pointers.create(self._pointers.last() + 1, {"path": folder.path})
        return folder.path

    def current(self) -> str | None:
        """Return the path of the latest published export, or ``None`` if there is none."""
        pointer = self._pointers.read(self._pointers.last())
        return pointer and pointer["path"]


def run_gold_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query that references the published gold views by their unqualified names.

    The SQL is wrapped in a subquery, so DDL and DML statements fail with a syntax error.
    """
    ctes = (
        f"{view.name} AS (SELECT * FROM {warehouse.sql_name(view.qualified_name)})"
        for view in gold.VIEWS
    )
    return warehouse.spark.sql(
        f"WITH {', '.join(ctes)} ({query.strip().rstrip(';')}\n)"
    )


def export_query(warehouse: Warehouse, query: str, location: str) -> str:
    """Write the full result of :func:`run_gold_query` to Parquet and return the export path."""
    gold.publish_views(warehouse)
    store = ExportStore(warehouse.spark, location)
    folder = store.begin()
    run_gold_query(warehouse, query).write.parquet(folder.path)
    return store.publish(folder)


def export_market_stars(
    warehouse: Warehouse, markets: Sequence[str], location: str
) -> dict[str, str]:
    """Export a star schema per market: its sales, the referenced dimension rows, and all dates.

    Market matching ignores case and leading or trailing spaces. Returns the path for each market,
    which contains only that market's data and can be read with :func:`read_star_table`. The source
    fact table is scanned once for all markets.
    """
    spark = warehouse.spark
    store = ExportStore(warehouse.spark, location)
    folder = store.begin()
    partitions = {market: _get_market_folder_name(market) for market in markets}
    market_paths = {
        market: f"{folder.path}/{_STAR}={partition}"
        for market, partition in partitions.items()
    }

    def write_table(view: gold.View, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(_TABLE, F.lit(view.name))
        output_df.write.mode("append").partitionBy(_STAR, _TABLE).parquet(folder.path)
        empty_df = df.drop(_STAR).limit(0)
        table_paths = sorted(
            {f"{path}/{_TABLE}={view.name}" for path in market_paths.values()}
        )
        for table_path in set(table_paths).difference(
            folder.paths(f"*/{_TABLE}={view.name}")
        ):
            empty_df.write.parquet(table_path)
        return (
            spark.read.schema(output_df.schema)
            .option("basePath", folder.path)
            .parquet(*table_paths)
        )

    def export_dimension(
        view: gold.View, referencing_df: DataFrame, foreign_key: str
    ) -> DataFrame:
        dimension_df = view.of(warehouse)
        primary_key = dimension_df.columns[0]
        referenced_keys = referencing_df.select(
            _STAR, F.col(foreign_key).alias(primary_key)
        ).distinct()
        return write_table(
            view, lookup(referenced_keys, dimension_df, [primary_key], "inner")
        )

    if partitions:
        partition_expr = F.coalesce(
            *(
                F.when(folded("market") == folded(F.lit(market)), partition)
                for market, partition in partitions.items()
            )
        )
        sales = (
            gold.FACT_SALES.of(warehouse)
            .withColumn(_STAR, partition_expr)
            .dropna(subset=_STAR)
        )
        sales = write_table(gold.FACT_SALES, sales)
        export_dimension(gold.DIM_CUSTOMERS, sales, "customer_key")
        products = export_dimension(gold.DIM_PRODUCTS, sales, "product_key")
        export_dimension(gold.DIM_DEPARTMENTS, products, "department_id")
        all_partitions = F.explode(F.lit(sorted(set(partitions.values()))))
        write_table(
            gold.DIM_DATES,
            gold.DIM_DATES.of(warehouse).withColumn(_STAR, all_partitions),
        )
    store.publish(folder)
    return market_paths


def read_star_table(
    spark: SparkSession, market_path: str, view: gold.View
) -> DataFrame:
    """Read one table from a market's exported star schema."""
    return spark.read.parquet(f"{market_path}/{_TABLE}={view.name}")


def union_star_tables(
    spark: SparkSession, market_paths: Mapping[str, str], view: gold.View
) -> DataFrame:
    """Union one table across market exports, adding each row's market as the ``star`` column."""
    market_dfs = (
        (market, read_star_table(spark, path, view))
        for market, path in market_paths.items()
    )
    return union_by_name(
        df.withColumn(_STAR, F.lit(market)) for market, df in market_dfs
    )


def _get_market_folder_name(market: str) -> str:
    escaped_name = re.sub(
        "[^a-z ]", lambda match: f"_{ord(match[0]):x}_", market.strip(" ").lower()
    )
    return escaped_name.replace(" ", "-") or "_"
