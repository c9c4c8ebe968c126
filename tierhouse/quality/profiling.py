"""Profile raw feed columns and the values lost during type casting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierhouse.functions.parsing import parse_as
from tierhouse.functions.text import folded
from tierhouse.operators.conform import union_by_name
from tierhouse.schemas import AMOUNT, COORDINATE, FLAG, ID, INT, RATE, SMALL, TIME

# Feed columns cast by the silver load, mapped to their target types.
TYPED_ORDER_COLUMNS = {
    "order_id": ID,
    "order_item_id": ID,
    "customer_id": ID,
    "product_card_id": ID,
    "product_category_id": ID,
    "department_id": ID,
    "quantity": INT,
    "days_for_shipping_real": INT,
    "days_for_shipping_scheduled": INT,
    "late_delivery_risk": FLAG,
    "benefit_per_order": AMOUNT,
    "sales_per_customer": AMOUNT,
    "item_price": AMOUNT,
    "discount_amount": AMOUNT,
    "sales_amount": AMOUNT,
    "item_total": AMOUNT,
    "profit_per_order": AMOUNT,
    "discount_rate": RATE,
    "profit_ratio": RATE,
    "latitude": COORDINATE,
    "longitude": COORDINATE,
    "order_date": TIME,
    "shipping_date": TIME,
}
TYPED_ACCESS_COLUMNS = {"event_date": TIME, "event_hour": SMALL}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length per string column.

    Values are grouped and counted first, so each distinct value is evaluated only once.
    """
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
    return _aggregate_per_column(
        unpivoted.groupBy("position", "value").count(),
        df.columns,
        F.expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count"),
        F.expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
        F.expr("sum(if(trim(value) NOT IN ('', value), count, 0)) AS padded_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )


def add_documented_flag(profile: DataFrame, field_dictionary: DataFrame) -> DataFrame:
    """Add ``is_documented``: whether the dictionary lists the column, ignoring case and padding."""
    documented = field_dictionary.select(
        folded("field_name").alias("column_name")
    ).distinct()
    flagged = profile.join(
        documented.withColumn("is_documented", F.lit(True)), "column_name", "left"
    )
    return flagged.fillna({"is_documented": False})


def profile_cast_losses(
    df: DataFrame, target_types: Mapping[str, DataType]
) -> DataFrame:
    """Count values coerced to null or zero per column and report the most common unparseable value.

    Parseable values are pre-aggregated to counts in each task; only unparseable ones are shuffled.
    """
    cast_checks = (
        F.struct(
            F.col(name).alias("value"),
            parse_as(name, data_type).isNull().alias("unread"),
        )
        for name, data_type in target_types.items()
    )
    cast_results = (
        df.select(F.posexplode(F.array(*cast_checks)).alias("position", "cell"))
        .filter("cell.value IS NOT NULL")
        .selectExpr(
            "position",
            "if(cell.unread, cell.value, NULL) AS lost",
            "NOT cell.unread AND trim(cell.value) = '' AS zeroed",
        )
    )
    return _aggregate_per_column(
        cast_results.groupBy("position", "lost", "zeroed").count(),
        list(target_types),
        F.expr("coalesce(sum(count), 0) AS filled_count"),
        F.expr("sum(if(lost IS NOT NULL, count, 0)) AS lost_count"),
        F.expr("sum(if(zeroed, count, 0)) AS zeroed_count"),
        F.expr(
            "min_by(lost, if(lost IS NULL, NULL, struct(-count, lost))) AS top_lost_value"
        ),
    )


def _aggregate_per_column(
    value_counts: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``position``, with a row for every column even if the table is empty."""
    positions = value_counts.sparkSession.range(0, len(columns), numPartitions=1)
    combined = union_by_name(
        [value_counts, positions.selectExpr("int(id) AS position")]
    )
    column_name = F.lit(list(columns))[F.col("position")].alias("column_name")
    return (
        combined.groupBy("position")
        .agg(*agg_exprs)
        .select(column_name, "*")
        .drop("position")
    )
