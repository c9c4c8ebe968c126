"""Erase customers' personal data while preserving all order lines and amounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.measures import count_or_zero
from tierhouse.functions.parsing import as_id
from tierhouse.operators.conform import union_by_name
from tierhouse.operators.joins import lookup
from tierhouse.schemas import FACT_SALES, ORDER_LINES
from tierhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tierhouse.sources.warehouse import TableChange, Snapshot, Warehouse

logger = logging.getLogger(__name__)

RECEIPTS = "etl.erasure_receipts"

# Customer ID columns in the raw order table, followed by the full set of PII columns.
FEED_CUSTOMER_ID_COLUMNS = ("customer_id", "order_customer_id")
PERSONAL_COLUMNS = (
    *FEED_CUSTOMER_ID_COLUMNS,
    "customer_fname",
    "customer_lname",
    "customer_email",
    "customer_password",
    "customer_street",
    "customer_city",
    "customer_zipcode",
)


def find_deleted_customers(warehouse: Warehouse) -> DataFrame:
    """Return each ``customer_id`` that has sales but is missing from the customer dimension."""
    sales_ids = warehouse.sales.selectExpr("customer_id", "false AS known").dropna()
    dim_ids = warehouse.customers.selectExpr("customer_id", "true AS known")
    all_ids = (
        union_by_name([sales_ids, dim_ids])
        .groupBy("customer_id")
        .agg(F.max("known").alias("known"))
    )
    return all_ids.filter("NOT known").select("customer_id")


@scratch_scope()
def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Null out the PII of ``customers`` in raw orders, unlink their sales, and return receipts.

    Only partitions that reference these customers are rewritten. Both tables and the receipts are
    published atomically after verifying that no references remain, so an interrupted run changes
    nothing and is safe to retry. Superseded files from earlier runs are logged for deletion.
    """
    spark = warehouse.spark
    customers = materialize(customers.select("customer_id").dropna().distinct())
    pii_count_expr = " + ".join(
        f"bigint({column} IS NOT NULL)" for column in PERSONAL_COLUMNS
    )
    erasure_specs = {
        ORDER_LINES.name: (
            _tag_feed_customers,
            PERSONAL_COLUMNS,
            f"{pii_count_expr} AS values_erased",
        ),
        FACT_SALES.name: (
            _tag_sales_customers,
            ["customer_id"],
            "struct(sales_amount) AS sale",
        ),
    }

    changes: dict[str, TableChange] = {}
    audit_dfs = [customers]
    for table_name, (tag_customers, pii_columns, measure_expr) in erasure_specs.items():
        snapshot = warehouse.existing(table_name)
        matched_df = tag_customers(snapshot.read_with_origin(spark), customers)
        matched_df = matched_df.selectExpr(
            "explode(named) AS customer_id", "part", measure_expr
        )
        matched_df, metrics = materialize_with_metrics(
            matched_df, F.collect_set("part").alias("parts")
        )

        df = tag_customers(
            snapshot.read_with_origin(spark, metrics["parts"]), customers
        )
        redacted_columns = {
            column: F.when(F.size("named") == 0, F.col(column))
            for column in pii_columns
        }
        df = df.withColumns(redacted_columns).select(*snapshot.schema.names, "part")
        staged = Snapshot(
            snapshot.schema, warehouse.stage(table_name, df, F.col("part")).parts
        )
        changes[table_name] = staged, metrics["parts"]
        validation_df = tag_customers(staged.read(spark), customers)
        audit_dfs += [
            matched_df,
            validation_df.selectExpr(
                "explode(named) AS customer_id", "true AS is_left"
            ),
        ]

    receipts = union_by_name(audit_dfs).groupBy("customer_id")
    receipts = receipts.agg(
        F.count("values_erased").alias("feed_rows"),
        count_or_zero(F.sum("values_erased")).alias("values_erased"),
        F.count("sale").alias("sales_rows"),
        F.sum("sale.sales_amount").alias("revenue_kept"),
        F.count("is_left").alias("rows_left"),
    )
    receipts = warehouse.stage_addition(RECEIPTS, receipts)
    if not receipts.read(spark).filter("rows_left > 0").isEmpty():
        raise RuntimeError("Some written rows still name an erased customer")
    warehouse.publish_together(changes | {RECEIPTS: (receipts, ())})
    for table_name in erasure_specs:
        for folder in warehouse.discard_superseded(table_name):
            logger.warning(
                "%s may still hold erased values and should be deleted", folder
            )
    return receipts.read(spark)


def _tag_feed_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``named``, an array of the IDs in ``customers`` that each order row references."""
    tagged_df = orders.withColumns(
        {f"_{column}": as_id(column) for column in FEED_CUSTOMER_ID_COLUMNS}
    )
    join_keys_df = tagged_df
    for column in FEED_CUSTOMER_ID_COLUMNS:
        ids_to_erase = customers.selectExpr(
            f"customer_id AS _{column}", f"customer_id AS erased_{column}"
        )
        tagged_df = lookup(
            tagged_df, ids_to_erase, [f"_{column}"], keys_from=join_keys_df
        )
    matched_ids = F.array(*(f"erased_{column}" for column in FEED_CUSTOMER_ID_COLUMNS))
    return tagged_df.withColumn("named", F.array_distinct(F.array_compact(matched_ids)))


def _tag_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    tagged_df = lookup(
        sales, customers.withColumn("erased", F.col("customer_id")), ["customer_id"]
    )
    return tagged_df.withColumn("named", F.array_compact(F.array("erased")))
