"""List the rows and values that fail data quality checks, for debugging and remediation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_key, is_calendar_key
from tierhouse.functions.measures import row_count
from tierhouse.functions.parsing import as_date, as_id
from tierhouse.functions.text import folded, is_one_of
from tierhouse.functions.web import is_invalid_ip, is_well_formed_ip
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.constraints import key_violations
from tierhouse.operators.joins import lookup, role_playing_join
from tierhouse.quality import rules
from tierhouse.schemas import EXPECTED_VALUES
from tierhouse.session import create_literal_df
from tierhouse.sources.scratch import materialize


def find_business_key_violations(
    orders: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Find null or duplicate business keys in the order feed, sales fact and product catalog."""
    key_dfs = {
        "feed_line": orders.select(as_id("order_id"), as_id("order_item_id")),
        "stored_line": sales.select("order_id", "order_item_id"),
        "catalog_card": products.filter("is_in_catalog").select("product_card_id"),
    }

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        key_columns = ["key_1", "key_2"][: len(df.columns)]
        return key_violations(df.toDF(*key_columns), key_columns).withColumn(
            "key_name", F.lit(name)
        )

    violations = union_by_name(
        find_violations(name, df) for name, df in key_dfs.items()
    )
    return violations.select("key_name", "key_1", "key_2", "row_count")


def find_untrimmed_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row for each input row and column with a leading or trailing space."""
    return (
        df.unpivot(key, list(columns), "column_name", "value")
        .selectExpr(
            "column_name",
            f"{key} AS row_key",
            "startswith(value, ' ') AS has_leading",
            "endswith(value, ' ') AS has_trailing",
        )
        .filter("has_leading OR has_trailing")
    )


def profile_value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count categorical values, ignoring case and padding, and flag whether each is expected."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .agg(row_count())
        .groupBy("column_name", folded("value").alias("folded"))
        .agg(
            F.min("value").alias("found_value"),
            F.count("value").alias("spellings"),
            F.sum("row_count").alias("row_count"),
        )
    )
    domain_checks = (
        F.when(F.col("column_name") == name, is_one_of("folded", EXPECTED_VALUES[name]))
        for name in columns
    )
    return value_counts.withColumn("is_expected", F.coalesce(*domain_checks)).drop(
        "folded"
    )


def find_catalog_problems(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row for each problem with a product's card ID, catalog flag or name."""
    keyed_products = products.withColumn("name_key", folded("product_name"))
    duplicate_names = (
        keyed_products.groupBy("name_key")
        .agg(row_count("namesakes"))
        .filter("namesakes > 1")
    )
    sold_keys = sales.select("product_key").distinct().withColumn("sold", F.lit(True))
    checks = {
        "no_card_id": rules.is_missing_card_id(),
        "log_only_but_sold": F.expr("NOT is_in_catalog AND sold"),
        "catalog_never_sold": F.expr("is_in_catalog AND sold IS NULL"),
        "shared_name": F.expr("namesakes IS NOT NULL"),
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        lookup(keyed_products, duplicate_names, ["name_key"])
        .join(sold_keys, "product_key", "left")
        .select("product_key", F.explode(problems).alias("problem"), "product_name")
        .filter("problem IS NOT NULL")
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: column ``key`` in ``child`` references the same-named column in ``parent``."""

    child: DataFrame
    parent: DataFrame
    key: str


def count_orphans(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count child rows with null, orphaned and matched keys for each named foreign key.

    Child and parent keys are unioned and aggregated per key, which avoids joining fact rows.
    """
    key_dfs = []
    for name, fk in foreign_keys.items():
        key_exprs = (f"'{name}' AS link", f"{fk.key} AS key")
        key_dfs.append(fk.child.selectExpr(*key_exprs, "true AS child"))
        key_dfs.append(fk.parent.selectExpr(*key_exprs, "false AS child"))
    fk_names = create_literal_df(
        key_dfs[0].sparkSession, ({"link": n} for n in foreign_keys), "link string"
    )
    key_counts = union_by_name([*key_dfs, fk_names]).groupBy("link", "key")
    key_counts = key_counts.agg(
        F.expr("count_if(child) AS rows"), F.expr("count_if(NOT child) > 0 AS known")
    )
    return key_counts.groupBy("link").agg(
        F.expr("sum(rows) AS total_rows"),
        F.expr("sum(if(key IS NULL, rows, 0)) AS null_rows"),
        F.expr("sum(if(key IS NOT NULL AND NOT known, rows, 0)) AS orphan_rows"),
        F.expr("count_if(key IS NOT NULL AND NOT known) AS orphan_keys"),
        F.expr("sum(if(key IS NOT NULL AND known, rows, 0)) AS matched_rows"),
    )


def find_shipments_before_order(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find order lines shipped before their order date, looking up both dates in the calendar."""
    roles = {
        "order_date_key": {"full_date": "order_date"},
        "shipping_date_key": {"full_date": "shipping_date"},
    }
    early_shipments = sales.filter("shipping_date_key < order_date_key")
    return role_playing_join(
        early_shipments, calendar, "date_key", roles, "inner"
    ).selectExpr(
        "sales_id",
        "order_id",
        "order_date",
        "shipping_date",
        "datediff(order_date, shipping_date) AS days_early",
    )


def find_formula_violations(sales: DataFrame) -> DataFrame:
    """Return one row per order line and amount that deviates from its formula by over a cent."""

    def build_violation(amount_column: str, formula: str) -> Column:
        details = F.struct(
            F.lit(amount_column).alias("rule_name"),
            F.col(amount_column).alias("actual"),
            F.expr(formula).cast("decimal(32,2)").alias("expected"),
            rules.formula_deviation(amount_column).cast("decimal(32,2)").alias("gap"),
        )
        return F.when(rules.violates_formula(amount_column), details)

    violations = F.array(
        *(build_violation(name, formula) for name, formula in rules.FORMULAS.items())
    )
    return sales.select("sales_id", F.inline(violations)).filter(
        "rule_name IS NOT NULL"
    )


def find_malformed_ips(page_views: DataFrame) -> DataFrame:
    """Find distinct IPs that fail strict validation, flagging those that fail the lenient check."""
    malformed = page_views.filter(~is_well_formed_ip()).groupBy("ip").agg(row_count())
    return malformed.withColumn("is_invalid", is_invalid_ip())


def compute_calendar_coverage(date_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the date range, gaps and out-of-calendar row counts for each date key column."""
    keys = union_by_name(
        df.toDF("key").withColumn("date_role", F.lit(role))
        for role, df in date_keys.items()
    )
    resolved_dates = keys.select(
        "date_role",
        F.expr("key IS NULL AS missing"),
        F.when(is_calendar_key("key"), date_from_key("key")).alias("day"),
    )
    role_rows = ({"date_role": role} for role in date_keys)
    all_roles = create_literal_df(keys.sparkSession, role_rows, "date_role string")
    grouped_by_day = union_by_name([resolved_dates, all_roles]).groupBy(
        "date_role", "missing", "day"
    )
    previous_date = F.lag("day").over(Window.partitionBy("date_role").orderBy("day"))
    return (
        grouped_by_day.agg(F.count("missing").alias("rows"))
        .withColumn("gap", F.datediff("day", previous_date) - 1)
        .groupBy("date_role")
        .agg(
            F.expr("sum(if(missing, rows, 0)) AS null_rows"),
            F.expr("sum(if(NOT missing AND day IS NULL, rows, 0)) AS outside_rows"),
            F.expr("sum(if(day IS NOT NULL, rows, 0)) AS covered_rows"),
            F.expr("min(day) AS min_date"),
            F.expr("max(day) AS max_date"),
            F.expr("int(count(day)) AS days_with_rows"),
            F.expr("coalesce(max(gap), 0) AS longest_gap"),
        )
    )


def find_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting values for an order-level attribute.

    The first aggregation reduces each consistent order to one row, so only the few orders left
    with multiple rows are compared column by column.
    """
    header_columns = {
        "customer_id": as_id("customer_id"),
        "order_date": as_date("order_date"),
        "order_status": folded("order_status"),
        "shipping_mode": folded("shipping_mode"),
        "market": folded("market"),
    }
    headers = materialize(
        orders.withColumns({"order_id": as_id("order_id"), **header_columns})
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", *header_columns)
        .agg(row_count("lines"))
    )
    multi_header_orders = (
        headers.groupBy("order_id")
        .agg(F.sum("lines").alias("line_count"), row_count("headers"))
        .filter("headers > 1")
    )
    string_columns = [F.col(name).cast("string").alias(name) for name in header_columns]
    return (
        lookup(headers, multi_header_orders, ["order_id"], "inner")
        .unpivot(["order_id", "line_count"], string_columns, "column_name", "value")
        .groupBy("order_id", "column_name", "line_count")
        .agg(F.count_distinct("value").alias("variants"))
        .filter("variants > 1")
        .select("order_id", "column_name", "variants", "line_count")
    )
