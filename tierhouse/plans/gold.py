"""Gold layer: views that expose silver tables under report-ready names without copying data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tierhouse import schemas
from tierhouse.functions.text import FULL_NAME
from tierhouse.operators.joins import lookup, role_playing_join
from tierhouse.plans.runs import StepCounts
from tierhouse.schemas import LOAD_TIME, Table
from tierhouse.session import run_concurrently
from tierhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class View:
    """A projection of a silver table. ``added`` maps a column to an expression inserted after it."""

    name: str
    table: Table
    renamed: Mapping[str, str] = field(default_factory=dict)
    added: Mapping[str, str] = field(default_factory=dict)
    hidden: tuple[str, ...] = (LOAD_TIME,)

    @property
    def qualified_name(self) -> str:
        return f"gold.{self.name}"

    @property
    def select_list(self) -> list[str]:
        select_exprs = []
        for column in self.table.columns:
            if column not in self.hidden:
                select_exprs.append(
                    f"`{column}` AS `{self.renamed.get(column, column)}`"
                )
            if column in self.added:
                select_exprs.append(self.added[column])
        return select_exprs

    def of(self, warehouse: Warehouse) -> DataFrame:
        """Return the view as a DataFrame, whether or not it has been published to the catalog."""
        return warehouse.read(self.table.name).selectExpr(*self.select_list)


DIM_CUSTOMERS = View(
    "dim_customers",
    schemas.DIM_CUSTOMER,
    renamed={
        "customer_id": "customer_key",
        "customer_city": "city",
        "customer_state": "state",
        "customer_country": "country",
        "customer_zipcode": "zipcode",
    },
    added={"last_name": f"{FULL_NAME} AS customer_name"},
)
DIM_PRODUCTS = View(
    "dim_products",
    schemas.DIM_PRODUCT,
    renamed={"product_card_id": "product_id", "product_desc": "product_description"},
)
DIM_DEPARTMENTS = View(
    "dim_departments",
    schemas.DIM_DEPARTMENT,
    renamed={"department_id": "department_key"},
)
DIM_DATES = View("dim_dates", schemas.DIM_DATE, renamed={"full_date": "date"})
FACT_SALES = View(
    "fact_sales",
    schemas.FACT_SALES,
    renamed={
        "order_id": "order_number",
        "order_item_id": "line_item_number",
        "customer_id": "customer_key",
    },
    hidden=("sales_id", LOAD_TIME),
)
FACT_ACCESS_LOGS = View(
    "fact_access_logs", schemas.FACT_ACCESS_LOG, renamed={"event_hour": "hour"}
)

VIEWS = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_DEPARTMENTS,
    DIM_DATES,
    FACT_SALES,
    FACT_ACCESS_LOGS,
)


def publish_views(warehouse: Warehouse) -> StepCounts:
    """Put the warehouse's tables and the six views in Spark's catalog. They follow later loads."""

    def create_view(view: View) -> None:
        warehouse.spark.sql(
            f"""CREATE OR REPLACE VIEW {warehouse.sql_name(view.qualified_name)} AS
                SELECT {", ".join(view.select_list)} FROM {warehouse.sql_name(view.table.name)}"""
        )

    warehouse.create_layers()
    table_names = {*warehouse.table_names(), *(view.table.name for view in VIEWS)}
    run_concurrently(warehouse.spark, warehouse.expose, table_names)
    run_concurrently(warehouse.spark, create_view, VIEWS)
    return StepCounts(len(VIEWS))


def published_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the gold views keyed by name, read through the catalog as a SQL user would."""
    sql_names = [warehouse.sql_name(view.qualified_name) for view in VIEWS]
    view_dfs = run_concurrently(warehouse.spark, warehouse.spark.table, sql_names)
    return {view.name: df for view, df in zip(VIEWS, view_dfs)}


def sales_star(warehouse: Warehouse) -> DataFrame:
    """Join every sales line to its customer, product, department, order date and shipping date.

    Lines with an unmatched key are kept, with nulls in that dimension's columns.
    """
    sales_df = warehouse.sales
    customers_df = DIM_CUSTOMERS.of(warehouse).selectExpr(
        "customer_key AS customer_id", "customer_name", "customer_segment"
    )
    products_df = warehouse.products.select(
        "product_key", "product_name", "category_name", "is_in_catalog", "department_id"
    )
    departments_df = warehouse.departments.select("department_id", "department_name")

    joined_df = lookup(sales_df, customers_df, ["customer_id"])
    joined_df = lookup(joined_df, products_df, ["product_key"], keys_from=sales_df)
    joined_df = lookup(joined_df, departments_df, ["department_id"])
    date_roles = {
        "order_date_key": {
            "full_date": "order_date",
            "week_of_year": "order_week",
            "is_weekend": "ordered_on_weekend",
        },
        "shipping_date_key": {
            "full_date": "shipping_date",
            "day_name": "shipping_day_name",
        },
    }
    return role_playing_join(
        joined_df, warehouse.calendar, "date_key", date_roles
    ).selectExpr(
        "sales_id",
        "order_id AS order_number",
        "customer_name",
        "customer_segment",
        "product_name",
        "category_name",
        "is_in_catalog",
        "department_name",
        "order_date",
        "int(order_week) AS order_week",
        "ordered_on_weekend",
        "shipping_date",
        "shipping_day_name",
        "market",
        "shipping_mode",
        "quantity",
        "sales_amount",
        "profit_per_order",
    )
