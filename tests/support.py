"""Helpers for writing test data directories and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierhouse.operators.skew import MIN_ROWS_SETTING
from tierhouse.schemas import FILE_LINES, SOURCE_SPECS
from tierhouse.sources.delivery import LINE_EXTRACTS
from tierhouse.sources.sandbox import EXTRACTS

SCHEMAS = {
    **{name: table.schema for name, table in EXTRACTS.items()},
    **dict.fromkeys(LINE_EXTRACTS.values(), FILE_LINES),
    "next_order_file_lines": FILE_LINES,
    "next_access_file_lines": FILE_LINES,
    "source_specs": SOURCE_SPECS.schema,
}

# Force large-scale query plans on small tables: disable broadcast joins and split every hot key.
LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_ROWS_SETTING: "1"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_rows(path: Path, extract: str, rows: Sequence[Mapping]) -> None:
    """Write rows as one Parquet file with an extract's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[extract])), path
    )


def write_data_dir(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per extract. Extracts missing from ``tables`` are written empty."""
    for extract in SCHEMAS:
        write_rows(data_dir / f"{extract}.parquet", extract, tables.get(extract, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL query in DuckDB against the Parquet extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        for extract_path in Path(data_dir).glob("*.parquet"):
            if extract_path.stem in sql:
                connection.sql(
                    f"CREATE VIEW {extract_path.stem} AS FROM '{extract_path}'"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last to tolerate floating-point error."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and comparing floats within a tolerance."""
    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_records_equal(
    actual: list[dict], expected: list[dict], ignore: Sequence[str] = ()
) -> None:
    """Assert that columns and rows match, excluding the ``ignore`` columns from ``actual``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if expected:
        columns = sorted(expected[0])
        assert sorted(set(actual[0]) - set(ignore)) == columns
        assert_rows_equal(
            [[row[column] for column in columns] for row in actual],
            [[row[column] for column in columns] for row in expected],
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(want) and got == want
