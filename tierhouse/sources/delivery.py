"""A delivery is the input batch for one load: order files, access logs and a field dictionary."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.schemas import (
    ACCESS_LOGS,
    FIELD_DICTIONARY,
    FILE_LINES,
    ORDER_LINES,
    SOURCE_SPECS,
    Table,
)
from tierhouse.session import create_literal_df
from tierhouse.sources.delimited import RecordLayout, read_lines
from tierhouse.sources.sandbox import get_extract_path


@dataclass(frozen=True)
class Source:
    """A source file type: its name in the quarantine table, record layout and target table."""

    name: str
    layout: RecordLayout
    table: Table


ORDERS = Source("orders", RecordLayout.separated(ORDER_LINES.fields), ORDER_LINES)
ACCESS = Source("access", RecordLayout.separated(ACCESS_LOGS.fields), ACCESS_LOGS)
DICTIONARY = Source(
    "dictionary",
    RecordLayout(FIELD_DICTIONARY.fields, (",",), open_ended=True),
    FIELD_DICTIONARY,
)
SOURCES = (ORDERS, ACCESS, DICTIONARY)

# Maps each source to the extract in the data directory that stores its files as numbered lines.
LINE_EXTRACTS = {
    ORDERS: "order_file_lines",
    ACCESS: "access_file_lines",
    DICTIONARY: "dictionary_file_lines",
}


@dataclass(frozen=True)
class Delivery:
    """An input batch: a reader for each source's numbered lines, plus the source registry specs.

    A source fails to load if it has more than ``max_rejected`` malformed lines; None means no limit.
    """

    lines: Callable[[Source], DataFrame]
    specs: DataFrame
    max_rejected: int | None = None

    def fingerprint(self) -> str:
        """Hash the order and access lines, with file names and line numbers, into a stable ID."""
        line_hash = F.xxhash64(*FILE_LINES.names).cast("decimal(20,0)")
        checksums = [
            self.lines(src).agg(F.sum(line_hash)).first()[0] for src in (ORDERS, ACCESS)
        ]
        return f"delivery-{hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]}"

    @classmethod
    def from_files(
        cls, spark: SparkSession, orders: str, access: str, dictionary: str
    ) -> Delivery:
        """Create a delivery from raw files. Each location is a file, directory or glob pattern."""
        paths = {ORDERS: orders, ACCESS: access, DICTIONARY: dictionary}
        specs = [_build_source_spec(source, path) for source, path in paths.items()]
        return cls(
            lambda source: read_lines(spark, paths[source]),
            create_literal_df(spark, specs, SOURCE_SPECS.schema.toDDL()),
        )

    @classmethod
    def from_extracts(
        cls, spark: SparkSession, data_dir: str, prefix: str = ""
    ) -> Delivery:
        """Create a delivery from the line extracts and ``source_specs`` in a data directory.

        ``prefix`` is prepended to the names of the order and access extracts.
        """

        def read_extract(extract: str, schema: StructType) -> DataFrame:
            return spark.read.schema(schema).parquet(
                get_extract_path(data_dir, extract)
            )

        def read_source_lines(source: Source) -> DataFrame:
            extract = LINE_EXTRACTS[source]
            return read_extract(
                extract if source is DICTIONARY else prefix + extract, FILE_LINES
            )

        return cls(read_source_lines, read_extract("source_specs", SOURCE_SPECS.schema))


def _build_source_spec(source: Source, path: str) -> dict[str, str]:
    """Build the registry entry for a source that is read from ``path``."""
    extension = posixpath.splitext(path)[1]
    folder, file_name = posixpath.split(path) if extension else (path, "*")
    layer, table = source.table.name.split(".")
    return {
        "source_name": source.name,
        "source_file_name": file_name,
        "source_folder": folder,
        "file_extension": extension,
        "destination_schema": layer,
        "destination_table": table,
        "field_terminator": source.layout.terminators[0],
        "row_terminator": r"\n",
        "file_encoding": "Windows-1252",
    }
