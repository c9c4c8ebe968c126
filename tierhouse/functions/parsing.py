"""Strict parsers from feed text to typed values. Malformed input returns null and never raises.

Spark's casts accept more than the feeds allow (tabs around numbers, exponents, ``yes``), so
each parser first validates the text against the expected format. Every parser takes a column name
or SQL expression, as ``selectExpr`` does.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tierhouse.schemas import AMOUNT, FLAG, ID, INT, SMALL, TEXT, TIME

_INTEGER = r"^ *[+-]?[0-9]++ *\z"
_DECIMAL = r"^ *[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++) *\z"
_YEAR_FROM_1753 = "175[3-9]|17[6-9][0-9]|1[89][0-9]{2}|[2-9][0-9]{3}"
_TIME_OF_DAY = " [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
_TIMESTAMP = (
    rf"^ *([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_FROM_1753})({_TIME_OF_DAY})? *\z"
)

MIN_PARSEABLE_DATE = date(1753, 1, 1)
MAX_HOUR = 255


def _parse_integer(text: str, sql_type: str) -> Column:
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS {sql_type})
                 WHEN trim({text}) = '' THEN 0 END"""
    )


def as_int(text: str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Blank text returns 0."""
    return _parse_integer(text, "INT")


def as_id(text: str) -> Column:
    """Parse a 64-bit integer using the same rules as :func:`as_int`."""
    return _parse_integer(text, "BIGINT")


def as_hour(text: str) -> Column:
    """Parse an integer from 0 to 255. Hours above 23 are kept so quality checks can flag them."""
    hour = as_int(text)
    return F.when(hour.between(0, MAX_HOUR), hour).cast(SMALL)


def as_flag(text: str) -> Column:
    """Parse a boolean from case-insensitive ``true``/``false`` or an integer (nonzero is true)."""
    parsed_bool = F.expr(
        f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    return F.coalesce(as_int(text) != 0, parsed_bool)


def as_decimal(text: str, target: DecimalType = AMOUNT) -> Column:
    """Parse a decimal with an optional point or comma as the decimal separator.

    Values are rounded half away from zero to the target scale, which removes floating-point
    noise: ``137.9900055`` becomes ``137.99``.
    """
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_DECIMAL}'
                 THEN try_cast(replace({text}, ',', '.') AS {target.simpleString()}) END"""
    )


def as_time(text: str) -> Column:
    """Parse ``M/D/YYYY`` with an optional ``H:MM`` or ``H:MM:SS`` as ``TIMESTAMP_NTZ``.

    The text is reformatted and cast because format patterns use the session time zone,
    which would shift timestamps that fall in a daylight-saving gap.
    """
    return F.expr(f"""CASE WHEN {text} RLIKE r'{_TIMESTAMP}'
                 THEN try_cast(regexp_replace({text}, r'{_TIMESTAMP}', '$3-$1-$2$4') AS TIMESTAMP_NTZ)
            END""")


def as_date(text: str) -> Column:
    """Parse with :func:`as_time` and cast to a date."""
    return as_time(text).cast("date")


def as_text(text: str) -> Column:
    """Trim leading and trailing spaces, preserving tabs and non-breaking spaces."""
    return F.expr(f"trim({text})")


_PARSERS = {
    TEXT: as_text,
    ID: as_id,
    INT: as_int,
    SMALL: as_hour,
    FLAG: as_flag,
    TIME: as_time,
}


def parse_as(text: str, target: DataType) -> Column:
    """Apply the parser for the target data type."""
    if isinstance(target, DecimalType):
        return as_decimal(text, target)
    return _PARSERS[target](text)
