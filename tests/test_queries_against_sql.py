"""Compare each query that has a SQL equivalent with that reference SQL, run on DuckDB."""

from __future__ import annotations

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_records_equal,
    collect_records,
    run_sql,
    settings,
)
from tierhouse.catalog import all_queries
from tierhouse.plans import sql as load_sql
from tierhouse.recipes import sql as recipes_sql
from tierhouse.sources.scratch import scratch_scope

QUERIES = all_queries()

# Query name -> (reference SQL, generated columns to ignore because SQL cannot reproduce them).
PARTIAL_STATEMENTS = {
    "register_sources": (
        load_sql.SOURCE_SETTINGS,
        ["source_id", "created_date", "created_by"],
    ),
    "load_bronze": (load_sql.BRONZE_LOAD_COUNTS, ["seconds"]),
    "load_silver": (load_sql.SILVER_LOAD_COUNTS, ["seconds"]),
    "silver_dim_product": (load_sql.PRODUCT_MEMBERS, ["product_key"]),
    "silver_fact_sales": (load_sql.LINKED_SALES, ["sales_id", "product_key"]),
    "silver_fact_access_log": (load_sql.LINKED_PAGE_EVENTS, ["log_id", "product_key"]),
    "merge_product_dimension": (load_sql.MERGED_PRODUCTS, ["product_key"]),
    "stamped_products": (recipes_sql.SOLD_PRODUCTS, ["dwh_create_date"]),
}

# Data directory fixture -> Spark config overrides used when querying it.
SCENARIOS = {
    "sample_dir": {},
    "odd_dir": LARGE_SCALE_CONF,
    "empty_dir": {"spark.sql.ansi.enabled": "false"},
}


def collect_sql_statements() -> dict[str, tuple[str, list[str]]]:
    """Collect reference SQL from the constant named after each query in its package's ``sql`` module."""
    statements = dict(PARTIAL_STATEMENTS)
    for name, query in QUERIES.items():
        package = query.__module__.rpartition(".")[0]
        if importlib.util.find_spec(f"{package}.sql"):
            statement = getattr(
                importlib.import_module(f"{package}.sql"), name.upper(), None
            )
            if statement:
                statements[name] = (statement, [])
    return statements


STATEMENTS = collect_sql_statements()


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield a data directory and futures for the selected queries, run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = [
        case["name"] for case in cases if case.get("scenario") == request.param
    ]

    def run_query(name: str) -> list[dict]:
        with scratch_scope():
            return collect_records(QUERIES[name](spark, data_dir))

    with settings(spark, SCENARIOS[request.param]), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    statement, generated_columns = STATEMENTS[name]
    assert_records_equal(
        futures[name].result(), run_sql(data_dir, statement), ignore=generated_columns
    )
