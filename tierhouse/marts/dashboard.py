"""The dashboard's headline KPIs and its four interactive filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import CALENDAR_YEARS, is_calendar_key, year_from_key
from tierhouse.functions.measures import (
    distinct,
    sum_money_measures,
    row_count,
    sales_measures,
)
from tierhouse.operators.joins import lookup
from tierhouse.operators.rollups import cube_levels, subtotals

FILTER_ATTRIBUTES = ("market", "order_year", "customer_segment", "shipping_mode")


@dataclass(frozen=True)
class Filters:
    """A dashboard filter selection: the allowed values for each attribute, or None for all."""

    market: Sequence[str] | None = None
    order_year: Sequence[int] | None = None
    customer_segment: Sequence[str] | None = None
    shipping_mode: Sequence[str] | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Apply the filters whose attributes are columns of ``df``. Null never matches."""
        for name, values in asdict(self).items():
            if values is not None and name in df.columns:
                df = df.filter(F.col(name).isin(list(values)))
        return df

    def sales(self, sales: DataFrame, customers: DataFrame) -> DataFrame:
        """Return the matching sales rows. Each filter is pushed down to its source table's scan."""
        filtered_sales = self.keep(sales.withColumn("order_year", order_year())).drop(
            "order_year"
        )
        if self.order_year:
            start_key = min(self.order_year) * 10000
            end_key = max(self.order_year) * 10000 + 1231
            filtered_sales = filtered_sales.filter(
                F.col("order_date_key").between(start_key, end_key)
            )
        if self.customer_segment is None:
            return filtered_sales
        customer_ids = self.keep(customers).select("customer_id")
        return lookup(filtered_sales, customer_ids, ["customer_id"], "left_semi")


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales rows whose order date is in the calendar."""
    return sales.filter(is_calendar_key("order_date_key"))


def order_year() -> Column:
    """Return the order year, or null if the order date is not in the calendar."""
    return F.when(is_calendar_key("order_date_key"), year_from_key("order_date_key"))


def with_filter_attributes(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the order year, customer segment and customer country to sales rows."""
    customer_attributes = customers.select(
        "customer_id", "customer_segment", "customer_country"
    )
    return lookup(sales, customer_attributes, ["customer_id"]).withColumn(
        "order_year", order_year()
    )


def sales_subtotals(
    sales: DataFrame, attributes: Sequence[str], levels: list[int]
) -> DataFrame:
    """Compute exact line, revenue, profit, order and customer totals per cube or rollup level."""
    sum_columns = {
        "sales_lines": F.lit(1),
        "revenue": "sales_amount",
        "profit": "profit_per_order",
    }
    distinct_columns = {"orders": "order_id", "customers": "customer_id"}
    return subtotals(sales, attributes, levels, sum_columns, distinct_columns)


def headline_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with revenue, profit and counts of orders, customers and catalog products."""
    catalog_count = products.filter("is_in_catalog").agg(row_count()).scalar()
    totals = sales.agg(
        *sum_money_measures("revenue", "profit"), *distinct("orders", "customers")
    )
    return totals.withColumn("catalog_products", catalog_count)


def filter_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute tile metrics for every filter combination, each filter set to one value or unset."""
    enriched_sales = with_filter_attributes(sales, customers)
    return sales_subtotals(
        enriched_sales, FILTER_ATTRIBUTES, cube_levels(FILTER_ATTRIBUTES)
    )


def revenue_by_year(
    sales: DataFrame, group_columns: Sequence[str] = ("market",)
) -> DataFrame:
    """Pivot revenue into one column per calendar year, one for undated lines and a total."""
    yearly_revenue = sales.groupBy(*group_columns, order_year().alias("year")).agg(
        *sum_money_measures("revenue")
    )
    conditions = {year: f"year = {year}" for year in CALENDAR_YEARS}
    conditions |= {"undated": "year IS NULL", "total": "true"}
    return yearly_revenue.groupBy(*group_columns).agg(
        *(
            F.expr(
                f"CAST(sum(revenue) FILTER (WHERE {condition}) AS DECIMAL(28,2)) AS revenue_{name}"
            )
            for name, condition in conditions.items()
        )
    )


def monthly_slice(
    sales: DataFrame, customers: DataFrame, filters: Filters
) -> DataFrame:
    """Compute tile metrics by month of year for one filter selection."""
    month = F.expr("int(order_date_key DIV 100 % 100) AS order_month")
    return (
        filters.sales(filter_dated_sales(sales), customers)
        .groupBy(month)
        .agg(*sales_measures())
    )
