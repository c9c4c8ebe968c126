"""Example queries that show the output of each cleansing step.

Most return each distinct input value with its result and row count, which is useful for previewing
a rule's effect on a new feed before loading it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierhouse.functions import parsing
from tierhouse.functions.dates import date_key, day_attributes, date_from_key
from tierhouse.functions.measures import row_count
from tierhouse.functions.text import FULL_NAME, is_one_of
from tierhouse.functions.web import ip_octet
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.quality import rules
from tierhouse.quality.profiling import TYPED_ORDER_COLUMNS
from tierhouse.schemas import AMOUNT, EXPECTED_VALUES, FLAG, INT, TIME
from tierhouse.sources.sandbox import Sandbox

OPEN_STATUSES = (
    "PENDING",
    "PENDING_PAYMENT",
    "PROCESSING",
    "ON_HOLD",
    "PAYMENT_REVIEW",
)


def _parse_distinct_values(
    df: DataFrame, columns: Sequence[str], parser: Callable[[str], Column]
) -> DataFrame:
    grouped = df.unpivot([], list(columns), "column_name", "raw").groupBy(
        "column_name", "raw"
    )
    return grouped.agg(row_count()).withColumn("value", parser("raw"))


def _get_columns_of_type(kind: DataType) -> list[str]:
    return [
        name for name, data_type in TYPED_ORDER_COLUMNS.items() if data_type == kind
    ]


def _get_order_day_attributes(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    orders = Sandbox(spark, data_dir).order_feed
    daily_counts = orders.groupBy(parsing.as_date("order_date").alias("order_day")).agg(
        row_count()
    )
    attributes = day_attributes(F.col("order_day"))
    return daily_counts.withColumns({name: attributes[name] for name in names})


def trimmed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the order feed's categorical columns."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).order_feed, list(EXPECTED_VALUES), parsing.as_text
    )


def parsed_decimal_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw amounts that contain a comma, with their parsed values."""
    return parsed_amounts(spark, data_dir).filter(F.col("raw").contains(","))


def parsed_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed's quantities and day counts as integers."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).order_feed, _get_columns_of_type(INT), parsing.as_int
    )


def parsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access feed's event hours as integers from 0 to 255."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).access_feed, ["event_hour"], parsing.as_hour
    )


def parsed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed's late delivery flag as a boolean."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).order_feed, _get_columns_of_type(FLAG), parsing.as_flag
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed's amounts as decimals with a scale of 2."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).order_feed,
        _get_columns_of_type(AMOUNT),
        parsing.as_decimal,
    )


def parsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access feed's event times as timestamps without a time zone."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).access_feed, ["event_date"], parsing.as_time
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed's order and shipping timestamps as dates."""
    return _parse_distinct_values(
        Sandbox(spark, data_dir).order_feed, _get_columns_of_type(TIME), parsing.as_date
    )


def parsed_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the order feed's order and shipping timestamps to the sales fact's date keys."""
    return parsed_dates(spark, data_dir).withColumn("value", date_key(F.col("value")))


def order_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month and day of month for each order date in the feed."""
    return _get_order_day_attributes(
        spark, data_dir, "year", "quarter", "month", "day_of_month"
    )


def order_day_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week, day of week and weekend flag for each order date in the feed."""
    return _get_order_day_attributes(
        spark, data_dir, "week_of_year", "day_of_week", "is_weekend"
    )


def order_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English month and weekday names for each order date in the feed."""
    return _get_order_day_attributes(spark, data_dir, "month_name", "day_name")


def promised_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled shipping date for each stored sales line."""
    order_date = date_from_key("order_date_key")
    promised_date = F.date_add(order_date, F.col("days_for_shipping_scheduled"))
    dated_sales = filter_dated_sales(Sandbox(spark, data_dir).sales)
    return dated_sales.select(
        "sales_id", order_date.alias("order_date"), promised_date.alias("promised_date")
    )


def customer_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored customers by full name."""
    customers = Sandbox(spark, data_dir).customers
    return customers.groupBy(F.expr(FULL_NAME).alias("customer_name")).agg(row_count())


def ip_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct stored IP address into integer octets, numbered from the right."""
    ip_counts = Sandbox(spark, data_dir).views.groupBy("ip").agg(row_count())
    return ip_counts.withColumns(
        {f"piece_{n}": ip_octet("ip", n) for n in (1, 2, 3, 4)}
    )


def formula_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sales lines by absolute deviation from the amount and total formulas."""
    deviations = (
        F.abs(rules.formula_deviation(name)).alias(f"{name}_gap")
        for name in rules.FORMULAS
    )
    return Sandbox(spark, data_dir).sales.groupBy(*deviations).agg(row_count())


def open_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sales lines by order status and flag the open statuses."""
    status_counts = (
        Sandbox(spark, data_dir).sales.groupBy("order_status").agg(row_count())
    )
    return status_counts.withColumn("is_open", is_one_of("order_status", OPEN_STATUSES))
