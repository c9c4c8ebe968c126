"""Tests for reading delimited source files, using synthetic malformed lines."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, settings
from tierhouse.plans import bronze
from tierhouse.schemas import REJECTED_LINES, Field
from tierhouse.sources.delimited import (
    RecordLayout,
    decode_line,
    parse_lines,
    read_lines,
)
from tierhouse.sources.delivery import ACCESS, DICTIONARY
from tierhouse.sources.sandbox import ScratchWarehouse


def write_and_read_lines(spark, directory, *lines: bytes):
    directory.mkdir(exist_ok=True)
    (directory / "f.csv").write_bytes(b"\n".join([b"header", *lines, b""]))
    return read_lines(spark, str(directory))


def test_preserves_line_numbers_and_bytes_across_file_splits(spark, tmp_path):
    files = {
        "big file.csv": [b"\xe9" * (n % 50) + b"\r" * (n % 2) for n in range(2000)]
        + [b"z" * 9000],
        "small.csv": [b"one", b"", b"three\rstill three"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(lines))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_every_byte_decodes_as_windows_1252(spark, tmp_path):
    raw = bytes(byte for byte in range(256) if byte != 10)
    expected = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in raw)
    lines_df = write_and_read_lines(
        spark, tmp_path, raw + b"\r\r", b"\x80\x92\x81\xe9\r"
    ).filter("line_no > 1")
    assert_rows_equal(
        lines_df.select(decode_line("line_bytes")), [(expected + "\r",), ("€’\x81é",)]
    )


@pytest.mark.parametrize(
    ("open_ended", "surplus"), [(True, None), (False, "field_count")]
)
def test_supports_per_field_terminators(spark, tmp_path, open_ended, surplus):
    layout = RecordLayout(
        (Field("a", max_length=4), Field("b"), Field("c")), ("|", "::"), open_ended
    )
    lines_df = write_and_read_lines(
        spark, tmp_path, b"x::y|b|b::c", b"|::", b"a::b", b"a|b::c::d", b"12345|b::c"
    )
    parsed = parse_lines(lines_df, layout).orderBy("line_no").collect()
    assert [row.reason for row in parsed] == [
        None,
        None,
        "field_count",
        surplus,
        "too_long",
    ]
    assert [row[:3] for row in parsed[:2]] == [("x::y", "b|b", "c"), (None, None, None)]


def test_layout_requires_terminator_between_adjacent_fields():
    with pytest.raises(ValueError, match="terminator"):
        RecordLayout((Field("a"), Field("b"), Field("c")), (",",))


def test_reload_overwrites_only_quarantined_lines_from_same_source(spark, tmp_path):
    warehouse = ScratchWarehouse(spark)
    bronze.load_source(
        warehouse, ACCESS, write_and_read_lines(spark, tmp_path / "a", b"caf\xe9,cut\r")
    )
    bronze.load_source(
        warehouse,
        DICTIONARY,
        write_and_read_lines(spark, tmp_path / "b", b"old,x", b"bad"),
    )
    bronze.load_source(
        warehouse,
        DICTIONARY,
        write_and_read_lines(spark, tmp_path / "c", b'new ,"x, y"\r'),
    )
    assert_rows_equal(
        warehouse.read(DICTIONARY.table.name), [("new ", '"x, y"', "f.csv", 2)]
    )
    assert_rows_equal(
        warehouse.read(REJECTED_LINES.name),
        [("access", "f.csv", 2, "field_count", 2, "café,cut", b"caf\xe9,cut\r")],
    )


def test_exceeding_reject_limit_quarantines_lines_and_leaves_table_unchanged(
    spark, tmp_path
):
    warehouse = ScratchWarehouse(spark)
    bronze.load_source(
        warehouse,
        DICTIONARY,
        write_and_read_lines(spark, tmp_path / "a", b"old,x", b"bad"),
        1,
    )
    over_limit_df = write_and_read_lines(
        spark, tmp_path / "b", b"new,x", b"bad", b"worse"
    )
    with pytest.raises(ValueError, match="2 malformed lines"):
        bronze.load_source(warehouse, DICTIONARY, over_limit_df, max_rejected=1)
    assert_rows_equal(
        warehouse.read(DICTIONARY.table.name).select("field_name"), [("old",)]
    )
    assert warehouse.read(REJECTED_LINES.name).count() == 2
