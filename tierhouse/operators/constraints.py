"""Validate primary key, not-null and maximum length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import count_or_zero, row_count
from tierhouse.schemas import Table


@dataclass(frozen=True)
class ConstraintAudit:
    """A table's row count and constraint violation counts."""

    rows: int
    null_keys: int = 0
    repeated_keys: int = 0
    incomplete_rows: int = 0
    overlong_rows: int = 0

    @property
    def passed(self) -> bool:
        return self == ConstraintAudit(self.rows)


class ConstraintViolation(ValueError):
    """Raised when rows violate their table's constraints."""

    def __init__(self, table: Table, audit: ConstraintAudit):
        super().__init__(f"{table.name} was refused: {audit}")
        self.audit = audit


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    return df.groupBy(*key_cols).agg(row_count()).filter(f"row_count > 1 OR {has_null}")


def count_keys_by_block(
    df: DataFrame, key: str, group_cols: Sequence[str] = (), sums: Sequence[Column] = ()
) -> DataFrame:
    """Count ``rows`` and distinct ``keys`` for each block of 64 integer key values.

    Each block is one bitmap, so a uniqueness check on consecutive keys shuffles 1/64 of the rows.
    Null keys are grouped under a null ``block``.
    """
    key_count = F.expr(
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({key} & 63)))), 0) AS keys"
    )
    block = F.shiftright(key, 6).alias("block")
    return df.groupBy(*group_cols, block).agg(row_count("rows"), key_count, *sums)


def audit(df: DataFrame, table: Table, check_lengths: bool = True) -> ConstraintAudit:
    """Count violations of the table's constraints. Valid data is scanned only once."""
    null_checks = [f"{field.name} IS NULL" for field in table.fields if field.required]
    length_checks = [
        f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if check_lengths and field.max_length is not None
    ]
    rules = {"incomplete_rows": null_checks, "overlong_rows": length_checks}
    predicates = {name: " OR ".join(checks) for name, checks in rules.items() if checks}
    counts = [
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    ]
    if table.key is None:
        return ConstraintAudit(
            **df.agg(row_count("rows"), *counts).collect()[0].asDict()
        )

    totals = count_keys_by_block(df, table.key, sums=counts).agg(
        *(count_or_zero(F.sum(name)).alias(name) for name in ("rows", *predicates)),
        F.expr("coalesce(sum(rows) FILTER (WHERE block IS NULL), 0) AS null_keys"),
        F.expr("count_if(block IS NOT NULL AND rows > keys) AS repeated_keys"),
    )
    result = ConstraintAudit(**totals.collect()[0].asDict())
    if not result.repeated_keys:
        return result
    duplicate_keys = key_violations(df.dropna(subset=table.key), [table.key])
    return replace(result, repeated_keys=duplicate_keys.count())


def enforce_constraints(
    df: DataFrame, table: Table, check_lengths: bool = True
) -> ConstraintAudit:
    """Audit the rows and raise :class:`ConstraintViolation` if any constraint is violated."""
    result = audit(df, table, check_lengths)
    if not result.passed:
        raise ConstraintViolation(table, result)
    return result
