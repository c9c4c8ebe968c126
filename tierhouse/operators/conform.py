"""Conform DataFrames to a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.parsing import parse_as
from tierhouse.schemas import LOAD_TIME, TIME, Field, Table


def typed_columns(table: Table, column_mapping: Mapping[str, str]) -> list[Column]:
    """Build expressions that parse raw string columns into the table's declared types.

    ``column_mapping`` maps the table's column names to the raw column names.
    """
    types = {field.name: field.type for field in table.fields}
    return [
        parse_as(raw_col, types[name]).alias(name)
        for name, raw_col in column_mapping.items()
    ]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for expensive derived columns.

    Pushdown inlines a column's expression into the filter once per reference, which parses the
    same text repeatedly. Spark does not push the filter past a generator such as ``explode``.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def drop_unreadable(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given parsed columns is null."""
    return filter_without_pushdown(
        df, F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    )


def load_time(loaded_at: datetime | None = None) -> Column:
    """Return ``loaded_at`` (default: now, UTC) as a literal audit timestamp, stable on retries."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    return F.lit(loaded_at.replace(tzinfo=None).isoformat()).cast(TIME)


def conform(
    df: DataFrame,
    table: Table,
    keep: Iterable[str] = (),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Select and cast columns to match the table schema, followed by the extra columns in ``keep``.

    Missing or null values take the column's default, or the audit timestamp for the load time.
    Other missing columns are null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_field(field: Field) -> Column | str:
        default = load_time(loaded_at) if field.name == LOAD_TIME else field.default
        if default is None and source_types.get(field.name) == field.type:
            return field.name
        value = F.col(field.name) if field.name in source_types else F.lit(None)
        return F.coalesce(
            value.cast(field.type), F.lit(default).cast(field.type)
        ).alias(field.name)

    return df.select(*map(conform_field, table.fields), *keep)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
