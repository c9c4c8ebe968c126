"""Read delimited Windows-1252 files as numbered lines and parse them into fields.

Spark's CSV reader is unsuitable for these files. It rejects the encoding, drops empty lines and
does not report a malformed record's line number or raw bytes, which are needed to fix the source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup
from tierhouse.schemas import Field
from tierhouse.sources.filesystem import GLOB_CHARACTER, Folder, literal_path
from tierhouse.sources.scratch import materialize

HEADER_LINE = 1
WRONG_FIELD_COUNT = "field_count"
TOO_LONG = "too_long"

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"

# Windows-1252 differs from ISO-8859-1 only in this range. Its five undefined bytes are unchanged.
_HIGH_BYTES = range(0x80, 0xA0)
_LATIN_1_CHARS = "".join(map(chr, _HIGH_BYTES))
_CP1252_CHARS = "".join(
    bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in _HIGH_BYTES
)


@dataclass(frozen=True)
class RecordLayout:
    """The fields and delimiters of a record. Quotes are treated as literal characters.

    ``terminators`` holds the delimiter after each field except the last, which ends with the line.
    With ``open_ended``, the last field may contain delimiters; otherwise they produce extra fields.
    """

    fields: Sequence[Field]
    terminators: Sequence[str]
    open_ended: bool = False

    def __post_init__(self) -> None:
        if not self.terminators or len(self.terminators) != len(self.fields) - 1:
            raise ValueError(
                "A layout needs two or more fields, and a terminator between each two"
            )

    @classmethod
    def separated(cls, fields: Sequence[Field], separator: str = ",") -> RecordLayout:
        """Create a layout that uses the same delimiter between all fields."""
        return cls(fields, (separator,) * (len(fields) - 1))


def read_lines(
    spark: SparkSession, location: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read a file, directory or glob pattern as (file_name, line_no, line_bytes) rows.

    ``files`` restricts the read to the given literal paths within ``location``. ``file_name`` is
    relative to ``location``, so files with the same name in different subdirectories stay distinct.

    Large files are read in multiple splits. Each split's starting line number is derived from the
    per-split line counts, which avoids shuffling the lines.
    """
    paths = sorted(set(map(literal_path, files))) or location
    raw_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    if files and len(raw_df.inputFiles()) != len(paths):
        raise FileNotFoundError(
            f"Some of {len(paths)} files in {location} cannot be read"
        )

    base_parts = re.sub(
        _SCHEME_AND_HOST, "", Folder(spark, location).path, count=1
    ).split("/")
    depth = len(
        list(takewhile(lambda name: not GLOB_CHARACTER.search(name), base_parts))
    )
    parts = f"split(regexp_replace(file_path, '{_SCHEME_AND_HOST}', ''), '/')"
    rel_path = f"array_join(slice({parts}, least({depth + 1}, size({parts})), size({parts})), '/')"

    lines_df = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "binary(value) AS line_bytes",
        )
    )
    splits_df = lines_df.groupBy("file_path", "split_start").agg(
        F.min("position").alias("first_position"), F.count(F.lit(1)).alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        "file_path",
        "split_start",
        F.expr(f"url_decode(replace({rel_path}, '+', '%2B')) AS file_name"),
        (running_total - F.col("lines") - F.col("first_position") + 1).alias("shift"),
    )
    joined_df = lookup(lines_df, materialize(offsets_df), ["file_path", "split_start"])
    return joined_df.selectExpr(
        "file_name", "position + shift AS line_no", "line_bytes"
    )


def decode_line(name: str) -> Column:
    """Decode a binary column as Windows-1252, stripping one trailing carriage return."""
    stripped = (
        f"if(endswith({name}, X'0D'), substr({name}, 1, length({name}) - 1), {name})"
    )
    text = F.expr(f"decode({stripped}, 'ISO-8859-1')")
    # translate() is slow and rarely needed. Every affected character starts with 0xC2 in UTF-8.
    has_c2_byte = F.contains(text.cast("binary"), F.lit(b"\xc2"))
    return F.when(
        has_c2_byte, F.translate(text, _LATIN_1_CHARS, _CP1252_CHARS)
    ).otherwise(text)


def split_fields(line: Column, layout: RecordLayout) -> Column:
    """Split a line into an array of fields. Malformed lines yield too few or too many elements."""
    patterns = [re.escape(terminator) for terminator in layout.terminators]
    if len(set(patterns)) == 1:
        return F.split(
            line, patterns[0], len(layout.fields) if layout.open_ended else -1
        )

    limits = [2] * (len(patterns) - 1) + [2 if layout.open_ended else -1]

    def split_next_field(acc: Column, index: Column) -> Column:
        parts = F.split(
            F.element_at(acc, -1), F.lit(patterns)[index], F.lit(limits)[index]
        )
        has_expected_size = F.size(acc) == index + 1
        return F.when(
            has_expected_size, F.concat(F.slice(acc, 1, index), parts)
        ).otherwise(acc)

    return F.aggregate(
        F.lit(list(range(len(patterns)))), F.array(line), split_next_field
    )


def parse_lines(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse non-header lines into the layout's columns and validate field counts and lengths.

    Valid lines have a null ``reason``. Field values are unchanged, except that empty strings become
    null. Only rejected lines retain ``line_text`` and ``line_bytes``. Supports streaming input.
    """
    max_lengths = ", ".join(str(field.max_length or "NULL") for field in layout.fields)
    reason_expr = f"""CASE WHEN size(fields) != {len(layout.fields)} THEN '{WRONG_FIELD_COUNT}'
        WHEN array_max(zip_with(fields, array({max_lengths}), (field, most) -> length(field) > most))
        THEN '{TOO_LONG}' END"""
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS `{field.name}`"
        for index, field in enumerate(layout.fields)
    )
    parsed_df = (
        lines_df.filter(F.col("line_no") != HEADER_LINE)
        .withColumn("line_text", decode_line("line_bytes"))
        .withColumn("fields", split_fields(F.col("line_text"), layout))
        .selectExpr(
            *field_exprs,
            "file_name",
            "line_no",
            f"{reason_expr} AS reason",
            "size(fields) AS field_count",
            "line_text",
            "line_bytes",
        )
    )
    return parsed_df.withColumns(
        {
            name: F.expr(f"if(reason IS NULL, NULL, {name})")
            for name in ("line_text", "line_bytes")
        }
    )
