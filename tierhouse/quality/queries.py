"""Data quality checks, profiling and reconciliation queries, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.conform import union_by_name
from tierhouse.plans import bronze, dimensions, facts
from tierhouse.quality import drift, listings, profiling, reconciliation, rules
from tierhouse.quality.listings import ForeignKey
from tierhouse.sources.delivery import DICTIONARY, Delivery
from tierhouse.sources.sandbox import EXTRACTS, Sandbox


def check_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate business keys in the order feed, sales fact and product catalog."""
    sandbox = Sandbox(spark, data_dir)
    return listings.find_business_key_violations(
        sandbox.order_feed, sandbox.sales, sandbox.products
    )


def check_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names and URLs with leading or trailing spaces."""
    sandbox = Sandbox(spark, data_dir)
    return union_by_name(
        listings.find_untrimmed_values(
            sandbox.read(table.name), table.key, rules.TRIMMED_COLUMNS[table]
        ).select(F.lit(extract).alias("table_name"), "*")
        for extract, table in EXTRACTS.items()
        if table in rules.TRIMMED_COLUMNS
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of the six categorical columns and flag the documented values."""
    sandbox = Sandbox(spark, data_dir)
    customer_domains = listings.profile_value_domains(
        sandbox.customers, ["customer_country", "customer_segment"]
    )
    sales_columns = ["delivery_status", "order_status", "market", "shipping_mode"]
    return customer_domains.unionByName(
        listings.profile_value_domains(sandbox.sales, sales_columns)
    )


def check_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with an inconsistent catalog flag, a missing card ID or a duplicate name."""
    sandbox = Sandbox(spark, data_dir)
    return listings.find_catalog_problems(sandbox.products, sandbox.sales)


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or orphaned foreign key for each relationship in the star schema."""
    sandbox = Sandbox(spark, data_dir)
    sales, products = sandbox.sales, sandbox.products
    return listings.count_orphans(
        {
            "sales_customer": ForeignKey(sales, sandbox.customers, "customer_id"),
            "sales_product": ForeignKey(sales, products, "product_key"),
            "view_product": ForeignKey(sandbox.views, products, "product_key"),
            "product_department": ForeignKey(
                products, sandbox.departments, "department_id"
            ),
        }
    )


def check_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose shipping date precedes their order date."""
    sandbox = Sandbox(spark, data_dir)
    return listings.find_shipments_before_order(sandbox.sales, sandbox.calendar)


def check_amount_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose amount or total deviates from its formula by more than a cent."""
    return listings.find_formula_violations(Sandbox(spark, data_dir).sales)


def check_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed IP addresses and flag those that also fail the report's lenient rule."""
    return listings.find_malformed_ips(Sandbox(spark, data_dir).views)


def check_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date dimension's coverage of order, shipping and view dates."""
    sandbox = Sandbox(spark, data_dir)
    return listings.compute_calendar_coverage(
        {
            "order": sandbox.sales.select("order_date_key"),
            "shipping": sandbox.sales.select("shipping_date_key"),
            "view": sandbox.views.select("date_key"),
        }
    )


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed orders whose lines conflict on customer, date, status, shipping mode or market."""
    return listings.find_inconsistent_orders(Sandbox(spark, data_dir).order_feed)


def _union_feeds(orders: DataFrame, access: DataFrame) -> DataFrame:
    feeds = {"order_feed": orders, "access_feed": access}
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in feeds.items()
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns (nulls, blanks, padding, length, cardinality) and flag documented ones."""
    sandbox = Sandbox(spark, data_dir)
    lines = Delivery.from_extracts(spark, data_dir).lines(DICTIONARY)
    dictionary = bronze.accepted_rows(DICTIONARY, lines)
    return _union_feeds(
        profiling.add_documented_flag(
            profiling.profile_columns(sandbox.order_feed), dictionary
        ),
        profiling.profile_columns(sandbox.access_feed).withColumn(
            "is_documented", F.lit(False)
        ),
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values cast to null or zero, with each column's most frequent unparseable value."""
    sandbox = Sandbox(spark, data_dir)
    return _union_feeds(
        profiling.profile_cast_losses(
            sandbox.order_feed, profiling.TYPED_ORDER_COLUMNS
        ),
        profiling.profile_cast_losses(
            sandbox.access_feed, profiling.TYPED_ACCESS_COLUMNS
        ),
    )


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the feeds and the fact tables built from them."""
    sandbox = Sandbox(spark, data_dir)
    orders = sandbox.order_feed
    access = sandbox.access_feed
    products = dimensions.dim_product(orders, access)
    sales = facts.linked_order_lines(orders, products)
    views = facts.linked_page_events(access, products)
    return reconciliation.reconcile(orders, access, products, sales, views)


def product_name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out caused by duplicate names in the product dimension."""
    sandbox = Sandbox(spark, data_dir)
    orders = sandbox.order_feed
    access = sandbox.access_feed
    return reconciliation.compute_name_fanout(
        orders, access, dimensions.product_members(orders, access)
    )


def log_only_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic for products that appear in the access log but not in the order feed."""
    sandbox = Sandbox(spark, data_dir)
    return reconciliation.summarize_unsold_traffic(
        sandbox.order_feed, sandbox.access_feed
    )


def match_misspelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched product name in the access log to the closest sold product."""
    sandbox = Sandbox(spark, data_dir)
    return reconciliation.suggest_names(sandbox.order_feed, sandbox.access_feed)


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical and numeric distribution drift between the order feed and stored sales."""
    sandbox = Sandbox(spark, data_dir)
    return drift.write_drift_report(sandbox, sandbox.order_feed)
