"""Test that streaming output is independent of batch boundaries, arrival order and failures."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import make_edge_case_tables
from tests.support import (
    SCHEMAS,
    assert_records_equal,
    assert_rows_equal,
    collect_records,
    run_sql,
    write_rows,
)
from tierhouse.plans.incremental import append_views
from tierhouse.plans.sql import INGEST_ORDER_FILES, QUARANTINE_FILE_LINES
from tierhouse.schemas import FACT_ACCESS_LOG, REJECTED_LINES
from tierhouse.sources.delivery import ACCESS, ORDERS
from tierhouse.sources.sandbox import Sandbox, ScratchWarehouse
from tierhouse.streaming import orders, sql, views
from tierhouse.streaming.sinks import MERGE_FACTOR, read_file_stream


class FailAfterSecondBatch(ScratchWarehouse):
    """Warehouse that fails once after publishing the second micro-batch, before Spark commits it."""

    armed = True

    def publish(self, name, staged, replacing=None, notes=None):
        super().publish(name, staged, replacing, notes)
        if self.armed and 1 in (notes or {}).values():
            self.armed = False
            raise OSError("connection reset")


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Stream an extract's edge-case rows out of order in three batches, with a failure and restart."""

    def run(extract, start_stream):
        rows = make_edge_case_tables()[extract]
        random.Random(2).shuffle(rows)
        warehouse = FailAfterSecondBatch(spark)
        stream_df = read_file_stream(
            spark, str(tmp_path), SCHEMAS[extract], files_per_batch=1
        )
        write_rows(tmp_path / "0.parquet", extract, rows[0::3])
        write_rows(tmp_path / "1.parquet", extract, rows[1::3])
        with pytest.raises(StreamingQueryException, match="connection reset"):
            start_stream(warehouse, stream_df).awaitTermination()
        write_rows(tmp_path / "2.parquet", extract, rows[2::3])
        start_stream(warehouse, stream_df).awaitTermination()
        return warehouse

    return run


@pytest.fixture
def run_in_turn(spark, tmp_path):
    """Stream the given batches sequentially."""

    def run(warehouse, extract, start_stream, *batches):
        for rows in batches:
            write_rows(
                tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet", extract, rows
            )
            start_stream(
                warehouse, read_file_stream(spark, str(tmp_path), SCHEMAS[extract])
            ).awaitTermination()
        return warehouse

    return run


def test_each_line_is_written_exactly_once_to_bronze_or_quarantine(
    run_roughly, odd_dir
):
    warehouse = run_roughly(
        "order_file_lines", lambda w, df: orders.ingest_lines(w, ORDERS, df)
    )
    assert_records_equal(
        collect_records(warehouse.order_feed), run_sql(odd_dir, INGEST_ORDER_FILES)
    )
    rejected = run_sql(
        odd_dir, f"FROM ({QUARANTINE_FILE_LINES}) WHERE source = 'orders'"
    )
    assert_records_equal(
        collect_records(warehouse.read(REJECTED_LINES.name)),
        rejected,
        ignore=["line_bytes"],
    )


def test_files_are_ingested_exactly_once_as_they_arrive(spark, tmp_path):
    warehouse = ScratchWarehouse(spark)
    files = {
        "day 1.csv": b"caf\xe9,,,,,,,\ncut",
        "empty.csv": None,
        "2.csv": b"b,,,,,,,",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(b"header\n" + body if body else b"")
        orders.ingest_files(warehouse, ACCESS, str(tmp_path)).awaitTermination()
    ingested_df = warehouse.read(ACCESS.table.name).select(
        "product", "file_name", "line_no"
    )
    assert_rows_equal(ingested_df, [("café", "day 1.csv", 2), ("b", "2.csv", 2)])
    assert_rows_equal(
        warehouse.read(REJECTED_LINES.name).select("line_no", "line_text"), [(3, "cut")]
    )


def test_file_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    names = [
        "log[1].csv",
        "log1.csv",
        "{a,b}.csv",
        "a.csv",
        "*.csv",
        "100%+.csv",
        "x/o",
        "y/o",
    ]
    for index, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"header\n{index},,,,,,,")
    warehouse = ScratchWarehouse(spark)
    orders.ingest_files(warehouse, ACCESS, str(tmp_path)).awaitTermination()
    ingested_df = warehouse.read(ACCESS.table.name).select(
        "product", "file_name", "line_no"
    )
    assert_rows_equal(
        ingested_df, [(str(index), name, 2) for index, name in enumerate(names)]
    )


def numbered_row(n: int) -> dict:
    """Build a row usable in any extract, with a fixed date and unique keys derived from ``n``."""
    key, date_str = str(n), "3/1/2018"
    return {
        **dict.fromkeys(
            ["order_id", "order_item_id", "customer_id", "product", "ip"], key
        ),
        **{
            "order_date": date_str,
            "event_date": date_str,
            "event_timestamp": datetime(2018, 3, 1),
        },
        **{"log_id": n, "product_key": n},
    }


@pytest.mark.parametrize(
    ("extract", "track"),
    [
        ("order_feed", orders.track_daily_revenue),
        ("order_feed", orders.track_customers),
        ("access_feed", views.track_trends),
        ("access_feed", views.track_sessions),
        ("stored_views", views.track_looks),
    ],
)
def test_small_batch_does_not_rewrite_a_large_table(spark, run_in_turn, extract, track):
    def count_rows_written() -> int:
        files = Path(warehouse.folder.path.removeprefix("file:")).glob(
            "*/*/data-*/*.parquet"
        )
        return sum(pq.read_metadata(file).num_rows for file in files)

    warehouse = ScratchWarehouse(spark)
    run_in_turn(warehouse, extract, track, map(numbered_row, range(100_000)))
    initial_count = count_rows_written()
    run_in_turn(warehouse, extract, track, map(numbered_row, range(99_950, 100_050)))
    assert (
        initial_count >= 100_000 and 50 <= count_rows_written() - initial_count <= 400
    )


def test_backlog_is_processed_in_batches_and_output_is_compacted(spark, tmp_path):
    for n in range(MERGE_FACTOR + 1):
        write_rows(tmp_path / f"{n}.parquet", "order_feed", [numbered_row(n % 3)])
    warehouse = ScratchWarehouse(spark)
    table = orders.CURRENT_CUSTOMERS
    stream_df = read_file_stream(
        spark, str(tmp_path), SCHEMAS["order_feed"], files_per_batch=1
    )
    orders.track_customers(warehouse, stream_df).awaitTermination()
    assert len(warehouse.part_names(table.name)) == 2
    table.settle(warehouse)
    assert_rows_equal(
        warehouse.read(table.name).select("customer_id"), [(0,), (1,), (2,)]
    )


def test_daily_revenue_deduplicates_order_lines_across_batches(run_roughly, odd_dir):
    result_df = orders.DAILY_REVENUE.read(
        run_roughly("order_feed", orders.track_daily_revenue)
    )
    assert_records_equal(
        collect_records(result_df), run_sql(odd_dir, sql.STREAM_DAILY_REVENUE)
    )


def test_late_row_does_not_overwrite_a_newer_customer_record(run_roughly, odd_dir):
    result_df = orders.CURRENT_CUSTOMERS.read(
        run_roughly("order_feed", orders.track_customers)
    )
    assert_records_equal(
        collect_records(result_df), run_sql(odd_dir, sql.STREAM_CUSTOMER_DIMENSION)
    )


def test_events_are_appended_exactly_once_with_consecutive_ids(
    spark, run_roughly, odd_dir
):
    products_df = Sandbox(spark, odd_dir).products
    fact_df = run_roughly(
        "access_feed", lambda w, df: views.append_to_fact(w, df, products_df)
    ).views
    expected = run_sql(odd_dir, sql.STREAM_VIEWS_TO_SILVER)
    assert_records_equal(
        collect_records(fact_df.select(FACT_ACCESS_LOG.attributes)), expected
    )
    assert sorted(row.log_id for row in fact_df.collect()) == list(
        range(1, len(expected) + 1)
    )


def test_window_counts_accumulate_across_batches(run_roughly, odd_dir):
    result_df = views.get_trending_products(
        run_roughly("access_feed", views.track_trends)
    )
    assert_records_equal(
        collect_records(result_df), run_sql(odd_dir, sql.STREAM_TRENDING_PRODUCTS)
    )


def test_sessions_do_not_depend_on_arrival_order(run_roughly, odd_dir):
    result_df = views.SESSIONS.read(run_roughly("access_feed", views.track_sessions))
    assert_records_equal(
        collect_records(result_df), run_sql(odd_dir, sql.STREAM_VISITOR_SESSIONS)
    )


def test_product_views_match_cart_events_across_batches(run_roughly, odd_dir):
    result_df = views.get_view_outcomes(run_roughly("stored_views", views.track_looks))
    assert_records_equal(
        collect_records(result_df), run_sql(odd_dir, sql.STREAM_ABANDONED_VIEWS)
    )


@pytest.mark.parametrize("bridge", ["3/1/2018 23:59", "3/2/2018 0:01"])
def test_late_event_merges_sessions_across_date_partitions(spark, run_in_turn, bridge):
    def make_events(*timestamps):
        return [{"ip": "1.1.1.1", "event_date": timestamp} for timestamp in timestamps]

    batches = make_events("3/1/2018 23:31", "3/2/2018 0:29"), make_events(bridge)
    warehouse = run_in_turn(
        ScratchWarehouse(spark), "access_feed", views.track_sessions, *batches
    )
    session_bounds = datetime(2018, 3, 1, 23, 31), datetime(2018, 3, 2, 0, 29)
    assert_rows_equal(
        views.SESSIONS.read(warehouse), [("1.1.1.1", *session_bounds, 3, 0)]
    )


@pytest.mark.parametrize("order", [1, -1], ids=["look first", "cart first"])
def test_product_view_matches_a_cart_event_across_midnight(spark, run_in_turn, order):
    view_time = datetime(2018, 3, 1, 23, 45)
    cart_time = datetime(2018, 3, 2, 0, 15)
    view_event = {
        "log_id": 1,
        "ip": "1.1.1.1",
        "product_key": 5,
        "event_timestamp": view_time,
    }
    cart_event = view_event | {
        "log_id": 2,
        "event_timestamp": cart_time,
        "url": "/p/cart",
    }
    batches = ([view_event], [cart_event])[::order]
    warehouse = run_in_turn(
        ScratchWarehouse(spark), "stored_views", views.track_looks, *batches
    )
    assert_rows_equal(
        views.get_view_outcomes(warehouse),
        [(1, "1.1.1.1", 5, view_time, cart_time, False)],
    )


def test_streamed_ids_continue_after_rows_appended_by_another_job(
    spark, odd_dir, run_in_turn
):
    warehouse = Sandbox(spark, odd_dir)

    def start_stream(warehouse, stream_df):
        return views.append_to_fact(warehouse, stream_df, warehouse.products)

    run_in_turn(warehouse, "access_feed", start_stream, [{"ip": "first"}])
    append_views(warehouse, warehouse.access_feed)
    run_in_turn(warehouse, "access_feed", start_stream, [{"ip": "last"}])
    rows = warehouse.views.orderBy("log_id").collect()
    assert rows[-1].ip == "last" and len({row.log_id for row in rows}) == len(rows)
