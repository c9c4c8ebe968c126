"""Incremental loads that apply a new delivery to silver tables while preserving existing keys.

Every job is idempotent: rerunning it with the same feed changes no stored value. A failed job
leaves its table unchanged. The ``delivery`` id is recorded in the table's metadata and on
quarantined rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.functions.dates import storage_month
from tierhouse.functions.measures import row_count
from tierhouse.functions.parsing import as_id
from tierhouse.functions.text import folded
from tierhouse.operators.conform import conform, drop_unreadable, union_by_name
from tierhouse.operators.joins import lookup, prefilter
from tierhouse.operators.keys import get_max_key, surrogate_keys
from tierhouse.operators.survivorship import last_per_key
from tierhouse.operators.windows import RunningSum, ordered_scan
from tierhouse.plans import dimensions, facts
from tierhouse.plans.bronze import without_personal_data
from tierhouse.plans.facts import ORDER_LINE_KEY, VISIT_KEY
from tierhouse.plans.publishing import (
    COUNTS,
    DELIVERY,
    PublishResult,
    quarantine_rows,
    publish_table,
)
from tierhouse.plans.runs import StepCounts
from tierhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_PRODUCT,
    FACT_ACCESS_LOG,
    FACT_SALES,
    LOAD_TIME,
    STORAGE_MONTH,
    Table,
)
from tierhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tierhouse.sources.warehouse import Warehouse

# Prefix of the sales fact's per-month metadata keys. The value changes on each upsert to that month.
REVISION = "revision."

# Deduplication order for products and order lines: the version that sorts last is kept.
_PRODUCT_PRECEDENCE = (
    "product_price",
    "product_card_id",
    "product_name",
    "category_name",
)
_LINE_PRECEDENCE = (
    "shipped_at",
    "order_status",
    "sales_amount",
    "profit_per_order",
    "quantity",
    "order_date_key",
    "customer_id",
    "product_key",
    "market",
)


def merge_departments(
    warehouse: Warehouse, orders: DataFrame, delivery: str | None = None
) -> PublishResult:
    """Upsert departments like :func:`merge_customers`, quarantining any with conflicting names in the feed."""
    return _merge(
        warehouse, DIM_DEPARTMENT, dimensions.department_candidates(orders), delivery
    )


def merge_customers(
    warehouse: Warehouse, orders: DataFrame, delivery: str | None = None
) -> PublishResult:
    """Insert new customers and overwrite changed ones (SCD type 1). No rows are deleted.

    The returned rows have an ``action`` column: inserted, updated or unchanged.
    """
    return _merge(
        warehouse, DIM_CUSTOMER, dimensions.customer_candidates(orders), delivery
    )


@scratch_scope()
def _merge(
    warehouse: Warehouse, table: Table, members: DataFrame, delivery: str | None
) -> PublishResult:
    members = materialize(conform(members, table, keep=["reason"]))
    rejected_count = quarantine_rows(
        warehouse, table, members.filter("reason IS NOT NULL"), delivery
    )

    attributes = F.struct(*table.attributes)
    existing_df = warehouse.read(table.name).select(
        table.key, LOAD_TIME, attributes.alias("stored")
    )
    incoming_df = members.filter("reason IS NULL").select(
        table.key, attributes.alias("incoming")
    )
    merged_df = existing_df.join(incoming_df, table.key, "full").selectExpr(
        table.key,
        LOAD_TIME,
        "coalesce(incoming, stored) AS current",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN incoming IS NULL OR incoming <=> stored THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )
    result_df = merged_df.select("*", "current.*")
    return publish_table(
        warehouse, table, result_df, notes={DELIVERY: delivery}, rejected=rejected_count
    )


@scratch_scope()
def merge_products(
    warehouse: Warehouse,
    orders: DataFrame,
    access: DataFrame,
    delivery: str | None = None,
) -> PublishResult:
    """Insert products with new names, and promote log-only products to the catalog once sold.

    The returned rows have an ``action`` column: inserted, promoted or unchanged.
    """
    name_key = folded("product_name")
    members = dimensions.product_members(orders, access).filter(
        "product_name IS NOT NULL"
    )
    incoming_df = materialize(
        last_per_key(
            members.withColumn("name_key", name_key), ["name_key"], _PRODUCT_PRECEDENCE
        )
    )
    existing_df = warehouse.products.withColumn("name_key", name_key)

    attributes = F.struct(*DIM_PRODUCT.attributes)
    sold_df = incoming_df.filter("is_in_catalog").select(
        "name_key", attributes.alias("sold")
    )
    is_promoted = ~F.col("is_in_catalog") & F.col("sold").isNotNull()
    updated_df = lookup(existing_df, sold_df, ["name_key"]).select(
        "product_key",
        LOAD_TIME,
        F.when(is_promoted, F.col("sold")).otherwise(attributes).alias("current"),
        F.when(is_promoted, "promoted").otherwise("unchanged").alias("action"),
    )

    new_df = incoming_df.join(
        existing_df.select("name_key").distinct(), "name_key", "left_anti"
    )
    next_key = get_max_key(existing_df, "product_key") + 1
    inserted_df = surrogate_keys(
        materialize(new_df), "product_key", next_key, hash_of=["name_key"]
    )
    merged_df = union_by_name(
        [updated_df.select("*", "current.*"), _union_with_actions(inserted=inserted_df)]
    )
    return publish_table(warehouse, DIM_PRODUCT, merged_df, notes={DELIVERY: delivery})


@dataclass(frozen=True)
class SalesChanges:
    """The change set for upserting an order feed into the sales fact.

    Attributes:
        winners: the latest version of each incoming line. A line that replaces existing rows
            inherits their smallest ``sales_id`` and that row's load time.
        rejected: the raw lines with an incomplete key.
        replaced: the keys, order date key and load time of the existing rows being replaced.
        months: the months in which rows are added or removed.
        parts: the fact's partitions for those months, plus any that may span multiple months.
        last_id: the fact's maximum ``sales_id``; new surrogate keys start after it.
    """

    winners: DataFrame
    rejected: DataFrame
    replaced: DataFrame
    months: frozenset[str]
    parts: frozenset[str]
    last_id: int

    def kept(self, warehouse: Warehouse) -> DataFrame:
        """Return the rows in the affected partitions that are not being replaced."""
        existing_df = warehouse.read(FACT_SALES.name, self.parts)
        return lookup(
            existing_df, self.replaced.select("sales_id"), ["sales_id"], "left_anti"
        )


def plan_sales_upsert(
    warehouse: Warehouse, orders: DataFrame, columns: Sequence[str] | None = None
) -> SalesChanges:
    """Compute an upsert's change set without applying it. Each line joins to at most one product.

    Pass the ``columns`` needed in ``SalesChanges.winners`` to avoid parsing the others.
    """
    key_cols = [as_id(name).alias(name) for name in ORDER_LINE_KEY]
    keys_df = drop_unreadable(orders.select(key_cols), *ORDER_LINE_KEY).distinct()
    keys_df, key_metrics = materialize_with_metrics(keys_df, row_count())
    existing_df = warehouse.sales.select(
        "sales_id", *ORDER_LINE_KEY, "order_date_key", LOAD_TIME
    )
    candidates_df, max_id = _scan_match_candidates(
        existing_df, "sales_id", keys_df, key_metrics["row_count"], facts.order_block()
    )
    months_agg = F.collect_set(storage_month("order_date_key").cast("string")).alias(
        "months"
    )
    replaced_df, replaced_metrics = materialize_with_metrics(
        lookup(candidates_df, keys_df, ORDER_LINE_KEY, "left_semi"), months_agg
    )
    inherited_df = replaced_df.groupBy(ORDER_LINE_KEY).agg(
        F.min("sales_id").alias("sales_id"),
        F.min_by(LOAD_TIME, "sales_id").alias(LOAD_TIME),
    )

    has_valid_key = as_id("order_id").isNotNull() & as_id("order_item_id").isNotNull()
    lines_df = facts.linked_order_lines(
        orders.filter(has_valid_key), warehouse.products, "smallest"
    )
    required_cols = dict.fromkeys(
        [*ORDER_LINE_KEY, *_LINE_PRECEDENCE, *(columns or FACT_SALES.attributes)]
    )
    latest_df = last_per_key(lines_df.select(*required_cols), ORDER_LINE_KEY)
    upserts_df, upsert_metrics = materialize_with_metrics(
        latest_df.join(inherited_df, ORDER_LINE_KEY, "left"), months_agg
    )

    affected_months = frozenset(
        [*upsert_metrics["months"], *replaced_metrics["months"]]
    )
    non_monthly_partitions = [
        name for name in warehouse.part_names(FACT_SALES.name) if not name.isdigit()
    ]
    return SalesChanges(
        winners=upserts_df,
        rejected=without_personal_data(orders.filter(~has_valid_key)),
        replaced=replaced_df,
        months=affected_months,
        parts=affected_months.union(non_monthly_partitions),
        last_id=max_id,
    )


def upsert_sales(
    warehouse: Warehouse, changes: SalesChanges, delivery: str | None = None
) -> PublishResult:
    """Rewrite the affected monthly partitions, or the whole fact if not yet partitioned by month.

    The returned rows cover the whole fact, with an ``action`` column: inserted, replaced or kept.
    """
    month_col = storage_month("order_date_key")
    inserted_df = surrogate_keys(
        changes.winners.filter("sales_id IS NULL")
        .drop("sales_id")
        .withColumn(STORAGE_MONTH, month_col),
        "sales_id",
        start=changes.last_id + 1,
        hash_of=ORDER_LINE_KEY,
        cluster_by=STORAGE_MONTH,
    )
    rewritten_df = _union_with_actions(
        kept=changes.kept(warehouse),
        replaced=changes.winners.filter("sales_id IS NOT NULL"),
        inserted=inserted_df,
    ).withColumn(STORAGE_MONTH, month_col)
    unaffected_partitions = set(warehouse.part_names(FACT_SALES.name)) - changes.parts
    unaffected_df = warehouse.read(FACT_SALES.name, unaffected_partitions)

    null_key_df = changes.rejected.withColumn("reason", F.lit("null_key"))
    rejected_count = quarantine_rows(warehouse, FACT_SALES, null_key_df, delivery)
    revision = uuid.uuid4().hex
    notes = {DELIVERY: delivery} | {
        f"{REVISION}{month}": revision for month in changes.months
    }
    result = publish_table(
        warehouse, FACT_SALES, rewritten_df, changes.parts, notes, rejected_count
    )
    return PublishResult(
        result.counts,
        union_by_name([result.rows, _union_with_actions(kept=unaffected_df)]),
    )


@scratch_scope()
def append_views(
    warehouse: Warehouse, access: DataFrame, delivery: str | None = None
) -> StepCounts:
    """Append page events that are not yet in the fact, without rewriting existing rows.

    Events have no id, and the same (time, ip, url) can legitimately occur more than once, so an
    event delivered f times and stored s times is appended max(f - s, 0) times.
    """
    incoming_df = facts.linked_page_events(access, warehouse.products, "smallest")
    incoming_df, metrics = materialize_with_metrics(incoming_df, row_count())
    existing_df = warehouse.views.select("log_id", *VISIT_KEY, "url")
    candidates_df, max_id = _scan_match_candidates(
        existing_df, "log_id", incoming_df, metrics["row_count"], _event_day()
    )
    new_events_df = _find_new_events(incoming_df, candidates_df).select(
        *incoming_df.columns, "copies", storage_month("date_key").alias(STORAGE_MONTH)
    )
    keyed_df = surrogate_keys(
        new_events_df,
        "log_id",
        max_id + 1,
        copies="copies",
        hash_of=VISIT_KEY,
        cluster_by=STORAGE_MONTH,
    )
    observation = Observation()
    output_df = conform(keyed_df, FACT_ACCESS_LOG).observe(observation, row_count())
    staged = warehouse.stage_addition(FACT_ACCESS_LOG.name, output_df)
    counts = StepCounts(observation.get["row_count"])
    notes = {DELIVERY: delivery, COUNTS: asdict(counts)}
    warehouse.publish(FACT_ACCESS_LOG.name, staged, (), notes)
    return counts


def _scan_match_candidates(
    existing_df: DataFrame,
    key: str,
    incoming_df: DataFrame,
    incoming_count: int,
    coarse_key: Column,
) -> tuple[DataFrame, int]:
    """Return existing rows that may match the delivery, and the overall maximum ``key``, in one scan.

    A fact grows with every delivery, so later steps read only these candidate rows.
    ``coarse_key`` is passed to :func:`prefilter` and must not be null for any incoming row.
    """
    if not incoming_count:
        # Spark prunes a scan that is joined to an empty relation, so the keys cannot be observed.
        return existing_df.limit(0), get_max_key(existing_df, key)
    observation = Observation()
    observed_df = existing_df.observe(observation, F.max(key).alias("largest"))
    candidates_df = prefilter(observed_df, incoming_df, coarse_key)
    if candidates_df is observed_df:
        # No filter was applied, and materializing the whole fact would cost more than it saves.
        return existing_df, get_max_key(existing_df, key)
    return materialize(candidates_df), observation.get["largest"] or 0


def _event_day() -> Column:
    return F.expr("coalesce(date(event_timestamp), DATE'0001-01-01')")


def _find_new_events(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new events with the number of ``copies`` to append. Only overlapping days are compared."""
    day_col = _event_day().alias("day")
    event_key = F.expr(
        "struct(event_timestamp, trim(ip) AS ip, trim(url) AS url)"
    ).alias("event")
    existing_counts_df = materialize(
        existing_df.groupBy(day_col, event_key).agg(row_count("held"))
    )
    existing_days_df = materialize(
        existing_counts_df.selectExpr("day", "true AS shared").distinct()
    )
    flagged_df = lookup(incoming_df.select("*", day_col), existing_days_df, ["day"])

    # Order each event's incoming copies deterministically and treat the first `held` as already loaded.
    overlap_df = materialize(
        flagged_df.filter("shared")
        .groupBy(event_key, *incoming_df.columns)
        .agg(row_count("copies"))
        .join(existing_counts_df, "event", "left")
    )
    sort_cols = ["product_key", "event_hour"]
    new_copies_df = (
        ordered_scan(overlap_df, ["event"], sort_cols, upto=RunningSum("copies"))
        .withColumn("copies", F.expr("least(copies, upto - coalesce(held, 0))"))
        .filter("copies > 0")
    )
    return union_by_name(
        [
            new_copies_df,
            flagged_df.filter("shared IS NULL").withColumn("copies", F.lit(1)),
        ]
    )


def _union_with_actions(**dfs_by_action: DataFrame) -> DataFrame:
    return union_by_name(
        df.withColumn("action", F.lit(action)) for action, df in dfs_by_action.items()
    )
