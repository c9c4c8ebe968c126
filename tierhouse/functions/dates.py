"""Date keys, the warehouse calendar and clock arithmetic.

Nothing here goes through the session's time zone or language.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2018, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1
CALENDAR_YEARS = range(CALENDAR_START.year, CALENDAR_END.year + 1)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, SATURDAY = 1, 7

_DAYS_PER_TASK = 200_000


def date_to_key(day: date) -> int:
    """Convert a Python date to its ``yyyyMMdd`` key."""
    return day.year * 10000 + day.month * 100 + day.day


def month_key(date_col: Column) -> Column:
    """Return the ``yyyyMM`` integer key of a date or timestamp."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column) -> Column:
    """Return the ``yyyyMMdd`` integer key of a date or timestamp."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def year_from_key(key: str) -> Column:
    """Extract the ``yyyy`` part of a date key column."""
    return F.expr(f"int({key} DIV 10000)")


def month_from_key(key: str) -> Column:
    """Extract the ``yyyyMM`` part of a date key column."""
    return F.expr(f"int({key} DIV 100)")


def storage_month(key: str) -> Column:
    """Return a fact row's partition month, or 0 if its date key is not a valid date."""
    return F.when(
        is_calendar_key(key, date.min, date.max), month_from_key(key)
    ).otherwise(0)


def date_from_key(key: str) -> Column:
    """Convert a date key column to a date. Invalid keys such as 20170231 return null."""
    parts = f"int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100"
    return F.expr(f"date(try_make_timestamp_ntz({parts}, 0, 0, 0))")


def is_calendar_key(
    key: str, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Check that a date key is valid and in range. The range check supports predicate pushdown."""
    in_range = F.col(key).between(date_to_key(start), date_to_key(end))
    return in_range & date_from_key(key).isNotNull()


def explode_date_range(
    start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Explode each row into one row per date from ``start`` to ``end``, inclusive."""
    offsets = f"sequence(0, {(end - start).days}, 1)"
    return F.expr(f"explode(transform({offsets}, n -> date_add(DATE'{start}', n)))")


def day_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns, using ISO weeks and weekdays numbered from Sunday = 1."""
    weekday = F.dayofweek(date_col)
    return {
        "date_key": date_key(date_col),
        "full_date": date_col,
        "year": F.year(date_col).cast("smallint"),
        "quarter": F.quarter(date_col).cast("smallint"),
        "month": F.month(date_col).cast("smallint"),
        "month_name": F.try_element_at(F.lit(list(MONTH_NAMES)), F.month(date_col)),
        "week_of_year": F.weekofyear(date_col).cast("smallint"),
        "day_of_month": F.dayofmonth(date_col).cast("smallint"),
        "day_of_week": weekday.cast("smallint"),
        "day_name": F.try_element_at(F.lit(list(DAY_NAMES)), weekday),
        "is_weekend": weekday.isin(SUNDAY, SATURDAY),
    }


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row of :func:`day_attributes` per date from ``start`` to ``end``, inclusive."""
    num_days = max((end - start).days + 1, 0)
    days = spark.range(0, num_days, numPartitions=1 + num_days // _DAYS_PER_TASK)
    days = days.selectExpr(f"date_add(DATE'{start}', int(id)) AS day")
    return days.withColumns(day_attributes(F.col("day"))).drop("day")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal for comparison with the difference of two timestamps."""
    return F.expr(f"INTERVAL '{minutes}' MINUTE")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds, including fractions, between two ``TIMESTAMP_NTZ`` columns.

    Avoids ``timestamp_diff``, which interprets both values in the session time zone.
    """
    return (end - start).cast("decimal(18,6)")


def time_bucket(name: str, bucket_minutes: int) -> Column:
    """Return the fixed-width time bucket index for a ``TIMESTAMP_NTZ`` column."""
    elapsed_seconds = f"bigint({name} - TIMESTAMP_NTZ'0001-01-01 00:00:00')"
    return F.expr(f"{elapsed_seconds} DIV {bucket_minutes * 60}")
