"""Load, check and query a retail warehouse on Spark."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog import all_queries
from tierhouse.marts.build import mart_steps
from tierhouse.models import demand, fraud, late_delivery, recommendations, segments
from tierhouse.plans import bronze, gold, refresh, silver
from tierhouse.plans.gate import load_bronze_strictly
from tierhouse.plans.runs import Run, StepFailed, run_log
from tierhouse.quality.report import write_report
from tierhouse.schemas import EXPECTED_VALUES, FACT_ACCESS_LOG, FACT_SALES
from tierhouse.session import get_session, create_literal_df
from tierhouse.sources.delivery import Delivery
from tierhouse.sources.sandbox import Sandbox
from tierhouse.sources.scratch import scratch_scope
from tierhouse.sources.warehouse import MissingTable, Warehouse
from tierhouse.upkeep import compaction, erasure, exports, repair

OK, ERROR, CHECKS_FAILED = 0, 1, 3

_MAX_DISPLAY_ROWS = 50


def _spark() -> SparkSession:
    spark = get_session()
    # At its default level Spark prints a stack trace for every file pattern that it expands.
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", None) or "ERROR")
    return spark


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(), args.warehouse, args.catalog_prefix)


def _build_delivery(args: Namespace) -> Delivery:
    delivery = Delivery.from_files(_spark(), args.orders, args.access, args.dictionary)
    return replace(delivery, max_rejected=args.max_rejected)


def _show(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)
    return OK


def _show_log(log: DataFrame) -> int:
    return _show(
        log.drop("status", "error", "table_version", "ended_at").orderBy("step_no")
    )


def _refresh(args: Namespace) -> int:
    """Rebuild everything from delivered files, run the checks and publish the gold views."""
    return _show_log(
        refresh.full_refresh(_open_warehouse(args), _build_delivery(args), args.run_id)
    )


def _apply_delivery(args: Namespace) -> int:
    """Merge delivered files into a loaded warehouse, keeping its keys."""
    return _show_log(
        refresh.apply_delivery(
            _open_warehouse(args), _build_delivery(args), args.run_id
        )
    )


def _load_bronze(args: Namespace) -> int:
    """Replace the raw tables, the quarantine and the source registry."""
    warehouse = _open_warehouse(args)
    delivery = _build_delivery(args)
    if not args.strict:
        steps = bronze.bronze_steps(warehouse, delivery)
        return _show_log(Run(warehouse, args.run_id).execute(steps))
    verdicts = load_bronze_strictly(warehouse, delivery, args.max_rejected or 0)
    _show(
        verdicts.select("target", "bad_rows", "accepted", "published_rows").distinct()
    )
    return OK if verdicts.filter("NOT accepted").isEmpty() else CHECKS_FAILED


def _load_silver(args: Namespace) -> int:
    """Rebuild the star schema from the raw tables."""
    warehouse = _open_warehouse(args)
    if not args.strict:
        return _show_log(
            Run(warehouse, args.run_id).execute(silver.build_silver_stages(warehouse))
        )
    verdicts = silver.load_silver_strict(warehouse)
    _show(verdicts)
    return OK if verdicts.filter("NOT published").isEmpty() else CHECKS_FAILED


def _import_extracts(args: Namespace) -> int:
    """Fill a warehouse from a folder of Parquet extracts."""
    source = Sandbox(_spark(), args.data_dir)
    return _show_log(refresh.copy_tables(source, _open_warehouse(args), args.run_id))


def _check(args: Namespace) -> int:
    """Run the quality checks and store their report."""
    report = write_report(_open_warehouse(args))
    _show(report.orderBy("check_no"))
    return OK if report.filter("NOT passed").isEmpty() else CHECKS_FAILED


def _build_marts(args: Namespace) -> int:
    """Rebuild the marts and the dashboard's extract."""
    warehouse = _open_warehouse(args)
    return _show_log(Run(warehouse, args.run_id).execute(mart_steps(warehouse)))


def _train_models(args: Namespace) -> int:
    """Train the predictive models, store their results and log their held-out accuracy."""
    warehouse = _open_warehouse(args)
    for model in (late_delivery, fraud, demand, recommendations):
        model.backtest(warehouse)
    segments.cluster_customers(warehouse)
    return OK


def _sql(args: Namespace) -> int:
    """Run an SQL query over the warehouse's tables and gold views."""
    warehouse = _open_warehouse(args)
    if args.output is not None:
        print(exports.export_query(warehouse, args.statement, args.output))
        return OK
    gold.publish_views(warehouse)
    return _show(exports.run_gold_query(warehouse, args.statement))


def _export_stars(args: Namespace) -> int:
    """Give each market its own copy of the sales star."""
    markets = args.market or EXPECTED_VALUES["market"]
    for market, folder in exports.export_market_stars(
        _open_warehouse(args), markets, args.to
    ).items():
        print(f"{market}: {folder}")
    return OK


def _repair(args: Namespace) -> int:
    """Resolve padded text, doubled products and lines, impossible lines and orphan keys."""
    return _show(
        repair.repair(_open_warehouse(args)).groupBy("table_name", "action").count()
    )


def _erase(args: Namespace) -> int:
    """Erase the personal data of the given customers, or else of all deleted ones."""
    warehouse = _open_warehouse(args)
    customers = erasure.find_deleted_customers(warehouse)
    if args.customer:
        rows = ({"customer_id": customer} for customer in args.customer)
        customers = create_literal_df(warehouse.spark, rows, "customer_id long")
    return _show(erasure.erase_customers(warehouse, customers))


def _compact(args: Namespace) -> int:
    """Merge the small files of both facts into few per month."""
    for fact in (FACT_SALES, FACT_ACCESS_LOG):
        compaction.compact_fact(_open_warehouse(args), fact, args.file_bytes)
    return OK


def _history(args: Namespace) -> int:
    """Show the latest steps of all loads."""
    return _show(run_log(_open_warehouse(args)).orderBy("ended_at", ascending=False))


def _query(args: Namespace) -> int:
    """Run a named query on a warehouse or a folder of extracts, without changing either."""
    result = all_queries()[args.name](_spark(), args.data_dir)
    if args.output is None:
        return _show(result)
    result.write.parquet(args.output)
    return OK


def _list(args: Namespace) -> int:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")
    return OK


def _build_parser() -> ArgumentParser:
    on_warehouse = ArgumentParser(add_help=False)
    on_warehouse.add_argument("warehouse", help="the warehouse's root folder")
    on_warehouse.add_argument(
        "--catalog-prefix", default="", help="prefix of its database names"
    )

    a_load = ArgumentParser(add_help=False, parents=[on_warehouse])
    a_load.add_argument("--run-id", help="resume the run with this id")

    from_files = ArgumentParser(add_help=False, parents=[a_load])
    for source in ("orders", "access", "dictionary"):
        from_files.add_argument(
            f"--{source}", required=True, help="a file, folder or pattern"
        )
    from_files.add_argument(
        "--max-rejected", type=int, help="fail above this many bad lines"
    )

    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[..., int], *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=parents, help=run.__doc__)
        added.set_defaults(run=run)
        return added

    command(_refresh, from_files)
    command(_apply_delivery, from_files)
    command(_load_bronze, from_files).add_argument(
        "--strict", action="store_true", help="refuse each table with too many bad rows"
    )
    command(_load_silver, a_load).add_argument(
        "--strict",
        action="store_true",
        help="refuse a table instead of quarantining its rows",
    )
    command(_import_extracts, a_load).add_argument("data_dir")
    command(_check, on_warehouse)
    command(_build_marts, a_load)
    command(_train_models, on_warehouse)
    sql = command(_sql, on_warehouse)
    sql.add_argument("statement")
    sql.add_argument(
        "--output", help="export the whole result here, instead of showing its start"
    )
    stars = command(_export_stars, on_warehouse)
    stars.add_argument("to", help="the location of the exports")
    stars.add_argument(
        "--market", action="append", help="a market; by default all five"
    )
    command(_repair, on_warehouse)
    command(_erase, on_warehouse).add_argument("--customer", type=int, action="append")
    command(_compact, on_warehouse).add_argument(
        "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    command(_history, on_warehouse)
    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 after an error, and 3 if data failed a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return args.run(args)
    except StepFailed as failure:
        print(f"{failure}\nResume with --run-id {failure.run_id}", file=sys.stderr)
    except (MissingTable, AnalysisException) as problem:
        print(problem, file=sys.stderr)
    return ERROR
