"""Build the data extract embedded in the self-contained dashboard.

Its size depends on dimension cardinality (markets, months, categories, etc.), not on the number of
fact rows. Each row belongs to a ``module``, lists the ``roles`` that can view it, and holds the
metrics for one ``label`` of a ``breakdown``. ``grouping_id`` is a bitmask indicating which of the
four filters are unset.

* Home has a row for every filter selection, since distinct order and customer counts are
  non-additive.
* The sales modules have a row per combination of all four filters. Their metrics are additive, so
  the dashboard can sum rows to serve any selection, including multiple values per filter.
* Digital and product rows include page events, to which only the year filter applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import is_calendar_key, month_from_key, year_from_key
from tierhouse.functions.measures import distinct, sum_money_measures, row_count
from tierhouse.functions.text import folded
from tierhouse.functions.web import is_cart_event
from tierhouse.marts.dashboard import (
    FILTER_ATTRIBUTES,
    filter_cube,
    with_filter_attributes,
)
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.sources.filesystem import NewFolder
from tierhouse.sources.warehouse import Warehouse

DASHBOARD_EXTRACT = "gold.dashboard_extract"

MODULE_ROLES = {
    "home": "ceo,cfo,marketing,sales,operations",
    "executive": "ceo,cfo",
    "financial": "ceo,cfo",
    "sales": "ceo,sales",
    "customer": "marketing,sales",
    "digital": "marketing",
    "operations": "operations",
    "product": "marketing,sales,operations",
    "geographic": "ceo,sales,operations",
}

MEASURES = (
    "sales_lines",
    "units",
    "late_lines",
    "revenue",
    "discounts",
    "profit",
    "orders",
    "customers",
    "events",
    "cart_events",
    "visitors",
    "products",
)

_NO_FILTER_OPEN = 0b0000
_ONLY_YEAR_SET = 0b1011
_ALL_FILTERS_OPEN = 0b1111


def _explode_breakdowns(*breakdowns: tuple[str, str, Column]) -> Column:
    """Return a generator expression that emits one row per (module, breakdown, label)."""
    structs = (
        F.struct(
            F.lit(module).alias("module"),
            F.lit(breakdown).alias("breakdown"),
            label.cast("string").alias("label"),
        )
        for module, breakdown, label in breakdowns
    )
    return F.inline(F.array(*structs))


def _sales_rows(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    sales = warehouse.sales
    enriched_sales = with_filter_attributes(sales, warehouse.customers)
    enriched_sales = lookup(enriched_sales, products, ["product_key"], keys_from=sales)
    departments = warehouse.departments.select("department_id", "department_name")
    enriched_sales = lookup(enriched_sales, departments, ["department_id"])

    # Pre-aggregate at the finest grain so that only aggregated rows are exploded per module.
    labels = {
        ("executive", "year"): F.col("order_year"),
        ("financial", "month"): F.when(
            F.isnotnull("order_year"), month_from_key("order_date_key")
        ),
        ("sales", "department"): F.trim("department_name"),
        ("customer", "country"): F.col("customer_country"),
        ("operations", "delivery_status"): F.col("delivery_status"),
        ("geographic", "region"): F.col("order_region"),
        ("product", "category_sales"): F.col("category"),
    }
    grain = [
        *FILTER_ATTRIBUTES,
        *(label.alias(name) for (_, name), label in labels.items()),
    ]
    aggregated = enriched_sales.groupBy(grain).agg(
        row_count("sales_lines"),
        F.sum("quantity").alias("units"),
        F.count_if("late_delivery_risk").alias("late_lines"),
        *sum_money_measures("revenue", "discounts", "profit"),
    )
    sums = (
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in aggregated.schema[len(grain) :]
    )
    uses_all_filters = F.col("module") != "product"
    non_year_filters = [name for name in FILTER_ATTRIBUTES if name != "order_year"]
    return (
        aggregated.select(
            "*",
            _explode_breakdowns(
                *((module, name, F.col(name)) for module, name in labels)
            ),
        )
        .withColumn(
            "grouping_id",
            F.when(uses_all_filters, _NO_FILTER_OPEN).otherwise(_ONLY_YEAR_SET),
        )
        .withColumns(
            {name: F.when(uses_all_filters, F.col(name)) for name in non_year_filters}
        )
        .groupBy("module", "breakdown", "label", "grouping_id", *FILTER_ATTRIBUTES)
        .agg(*sums)
    )


def _traffic_rows(views: DataFrame, products: DataFrame) -> DataFrame:
    is_in_calendar = is_calendar_key("date_key")
    breakdowns = _explode_breakdowns(
        ("digital", "month", F.when(is_in_calendar, month_from_key("date_key"))),
        (
            "digital",
            "hour",
            F.expr("if(event_hour BETWEEN 0 AND 23, event_hour, NULL)"),
        ),
        ("product", "category_traffic", F.col("category")),
    )
    year = F.when(is_in_calendar, year_from_key("date_key")).alias("order_year")
    return (
        lookup(views, products, ["product_key"])
        .select("ip", year, is_cart_event().alias("is_cart"), breakdowns)
        .groupBy("module", "breakdown", "label", "order_year")
        .agg(
            row_count("events"),
            F.count_if("is_cart").alias("cart_events"),
            *distinct("visitors"),
        )
        .withColumn("grouping_id", F.lit(_ONLY_YEAR_SET))
    )


def _catalog_rows(products: DataFrame) -> DataFrame:
    status = F.expr("if(is_in_catalog, 'catalog', 'log-only')")
    return (
        products.select(_explode_breakdowns(("product", "catalog_status", status)))
        .groupBy("module", "breakdown", "label")
        .agg(row_count("products"))
        .withColumn("grouping_id", F.lit(_ALL_FILTERS_OPEN))
    )


def dashboard_data(warehouse: Warehouse) -> DataFrame:
    """Build the extract rows for all nine dashboard modules."""
    products = warehouse.products
    category = folded("category_name").alias("category")
    product_attributes = products.select("product_key", "department_id", category)
    home = filter_cube(warehouse.sales, warehouse.customers).withColumns(
        {"module": F.lit("home"), "breakdown": F.lit("total")}
    )
    module_rows = union_by_name(
        [
            home,
            _sales_rows(warehouse, product_attributes),
            _traffic_rows(warehouse.views, product_attributes),
            _catalog_rows(products),
        ]
    )
    roles = F.map_from_arrays(
        F.lit(list(MODULE_ROLES)), F.lit(list(MODULE_ROLES.values()))
    )
    return module_rows.withColumn("roles", roles[F.col("module")]).select(
        "module",
        "roles",
        "breakdown",
        "label",
        "grouping_id",
        *FILTER_ATTRIBUTES,
        *MEASURES,
    )


def export_dashboard(warehouse: Warehouse) -> str:
    """Overwrite the extract table, export it as JSON Lines for embedding and return the directory."""
    extract = warehouse.replace(DASHBOARD_EXTRACT, dashboard_data(warehouse))
    output_dir = NewFolder(
        warehouse.spark, warehouse.location(DASHBOARD_EXTRACT), "json"
    )
    extract.write.json(output_dir.path)
    return output_dir.path
