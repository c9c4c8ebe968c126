"""Row-level validation rules. The report counts violations and the listings return the rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.dates import is_calendar_key
from tierhouse.functions.text import is_one_of
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    EXPECTED_VALUES,
    FACT_ACCESS_LOG,
    Table,
)

TOLERANCE = Decimal("0.01")

# Sales fact amount column -> SQL expression for its expected value.
FORMULAS = {
    "sales_amount": "product_price * quantity",
    "item_total": "sales_amount - discount_amount",
}

# Columns that must not have leading or trailing spaces.
TRIMMED_COLUMNS = {
    DIM_CUSTOMER: ("first_name", "last_name"),
    DIM_PRODUCT: ("product_name",),
    DIM_DEPARTMENT: ("department_name",),
    FACT_ACCESS_LOG: ("url",),
}


def has_untrimmed_text(table: Table) -> Column:
    """Flag rows with leading or trailing spaces in any of the table's ``TRIMMED_COLUMNS``."""
    return F.expr(
        " OR ".join(f"{name} != trim({name})" for name in TRIMMED_COLUMNS[table])
    )


def is_undocumented(name: str) -> Column:
    """Flag values outside a categorical column's documented domain, ignoring case and padding."""
    return ~is_one_of(name, EXPECTED_VALUES[name])


def is_missing_card_id() -> Column:
    """Flag catalog products with a null card ID."""
    return F.expr("is_in_catalog AND product_card_id IS NULL")


def ships_before_order() -> Column:
    """Flag lines shipped before their order date, provided both dates are in the date dimension."""
    is_before_order = F.expr("shipping_date_key < order_date_key")
    return (
        is_before_order
        & is_calendar_key("order_date_key")
        & is_calendar_key("shipping_date_key")
    )


def formula_deviation(amount_column: str) -> Column:
    """Return the actual amount minus the expected amount, using exact decimal arithmetic."""
    return F.expr(f"{amount_column} - ({FORMULAS[amount_column]})")


def violates_formula(amount_column: str, tolerance: Decimal = TOLERANCE) -> Column:
    """Flag amounts that deviate from their formula by more than ``tolerance``. Null inputs pass."""
    return F.abs(formula_deviation(amount_column)) > F.lit(tolerance)
