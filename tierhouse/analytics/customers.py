"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_key, month_from_key
from tierhouse.functions.measures import (
    distinct,
    sum_money_measures,
    row_count,
    total_or_zero,
)
from tierhouse.functions.parsing import as_id
from tierhouse.functions.text import folded
from tierhouse.marts.dashboard import filter_dated_sales
from tierhouse.operators.graph import connected_components
from tierhouse.operators.joins import lookup
from tierhouse.operators.survivorship import top_per_key
from tierhouse.operators.windows import order_statistics, percentile_rank
from tierhouse.schemas import TOTAL
from tierhouse.sources.scratch import materialize, materialize_with_metrics

# A match key shared by more accounts than this is treated as a placeholder value and ignored.
MAX_ACCOUNTS_PER_MATCH_KEY = 5


def build_purchase_profiles(sales: DataFrame) -> DataFrame:
    """Return recency, order count and revenue for each customer with a purchase.

    Recency is the number of days from the customer's last order to the latest order of any customer.
    """
    totals = (
        filter_dated_sales(sales)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("order_date_key").alias("last_key"),
            *distinct("orders"),
            total_or_zero(F.sum("sales_amount")).alias("revenue"),
        )
        .withColumn("last_day", F.unix_date(date_from_key("last_key")))
    )
    totals, metrics = materialize_with_metrics(
        totals, F.max("last_day").alias("latest")
    )
    recency = (F.lit(metrics["latest"]) - F.col("last_day")).alias("recency_days")
    return totals.select("customer_id", recency, "orders", "revenue")


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value. Ties score the same.

    A score is 1 plus the number of exact quintile boundaries that the value exceeds, with recency
    negated. Comparing against these twelve boundaries avoids ranking all customers.
    """
    profiles = build_purchase_profiles(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue"),
    }
    metric_cols = [metric.cast(TOTAL).alias(name) for name, metric in metrics.items()]
    quintiles = {
        f"p{percent}": percentile_rank(percent) for percent in (20, 40, 60, 80)
    }
    statistics = order_statistics(
        profiles.unpivot([], metric_cols, "score", "merit"),
        ["score"],
        "merit",
        **quintiles,
    )
    bounds = {name: values for name, *values in statistics.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > bound).cast("int") for bound in bounds.get(name, ())),
            F.lit(1),
        )

    return profiles.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    monthly_activity = (
        filter_dated_sales(sales)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", month_from_key("order_date_key").alias("month"))
        .agg(*sum_money_measures("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = F.expr(
        "int((month DIV 100 - cohort_month DIV 100) * 12) + month % 100 - cohort_month % 100"
    )
    cohort_stats = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(row_count("active_customers"), F.sum("revenue").cast(TOTAL).alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_stats.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def resolve_identities(
    orders: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_MATCH_KEY
) -> DataFrame:
    """Group accounts that are transitively linked by email, or by full name and zipcode."""
    email = folded("customer_email")
    name_zip = [
        folded(name)
        for name in ("customer_fname", "customer_lname", "customer_zipcode")
    ]
    has_name_zip = (name_zip[0] != "") & (name_zip[1] != "") & (name_zip[2] != "")
    match_keys = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when(has_name_zip, F.array(*name_zip)),
    )
    account_keys = materialize(
        orders.select(
            as_id("customer_id").alias("customer_id"),
            F.explode(match_keys).alias("clue"),
        )
        .filter("customer_id IS NOT NULL")
        .distinct()
    )

    # Cap each match key at max_accounts + 1 rows, which is enough to detect a placeholder value.
    candidates = top_per_key(
        account_keys.dropna(subset="clue"), ["clue"], ["customer_id"], max_accounts + 1
    )
    match_key_window = Window.partitionBy("clue")
    edges = candidates.select(
        F.col("customer_id").alias("a"),
        F.min("customer_id").over(match_key_window).alias("b"),
        F.max("place").over(match_key_window).alias("holders"),
    ).filter(F.col("holders") <= max_accounts)

    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    account_groups = (
        account_keys.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return lookup(
        account_groups, group_sizes, ["group_id"], keys_from=components
    ).selectExpr("customer_id", "group_id", "coalesce(group_size, 1) AS group_size")
