"""Scheduler-agnostic command-line interface: ``python -m stockgap <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc_nulls_last

from stockgap.folders import Location
from stockgap.functions.days import as_date, as_datetime, window_days
from stockgap.jobs import daily, mart_refresh
from stockgap.jobs.digest import publish_digest
from stockgap.jobs.price_archive import restore_history
from stockgap.registry import QUERIES
from stockgap.reports.pricing import summarize_price_files
from stockgap.rules import LEGACY_RULES, DEFAULT_RULES
from stockgap.session import build_session
from stockgap.sinks.warehouse import Warehouse, resolve_sources
from stockgap.sources.landing import (
    FolderLanding,
    LandingZone,
    TableLanding,
    read_workbook_folder,
)
from stockgap.sources.tables import Sources
from stockgap.streaming.alerts import ShortageAlerts
from stockgap.streaming.mart import StreamingMart
from stockgap.streaming.prices import StreamingPrices
from stockgap.streaming.purchases import PurchaseFlags
from stockgap.streaming.stock import ClosingStock, CurrentStock

RULES = {"standard": DEFAULT_RULES, "legacy": LEGACY_RULES}
STREAMS = {
    "prices": lambda folder, sources, buckets: StreamingPrices(folder, sources),
    "mart": StreamingMart,
    "alerts": ShortageAlerts,
    "closing-stock": lambda folder, sources, buckets: ClosingStock(
        folder, buckets=buckets
    ),
    "current-stock": lambda folder, sources, buckets: CurrentStock(folder, buckets),
    "purchase-flags": lambda folder, sources, buckets: PurchaseFlags(
        folder, buckets=buckets
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code (1 if a price load failed)."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "query":
        dir_params = {"warehouse_dir": args.warehouse, "landing_dir": args.landing}
        args.set = [*args.set, *(entry for entry in dir_params.items() if entry[1])]
        allowed = list(inspect.signature(QUERIES[args.name]).parameters)[2:]
        if unknown := dict(args.set).keys() - allowed:
            parser.error(
                f"{args.name} has no parameter {unknown.pop()}; it takes {allowed}"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockgap").setLevel(logging.INFO)
    return args.run(build_session(dict(args.conf)), args)


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    rules = RULES[args.rules]
    if args.filed:
        warehouse.file_sources(args.sources, args.run_time)
        days = window_days([args.run_time], rules.lookback_days)
        sources = warehouse.with_filed_days(sources, days)
    report = daily.run_day(
        sources, _landing(spark, sources, args), warehouse, args.run_time, rules
    )
    if args.digest:
        publish_digest(sources, warehouse, report, rules)
    return int(report.failed)


def _cmd_file_sources(spark: SparkSession, args: argparse.Namespace) -> int:
    Warehouse.at(Location(spark, args.warehouse)).file_sources(
        args.sources, args.through
    )
    return 0


def _cmd_restore_prices(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    archive = (
        read_workbook_folder(spark, args.archive)
        if args.archive
        else sources.price_workbooks
    )
    restore_history(archive, sources, warehouse, Location(spark, args.warehouse))
    return 0


def _cmd_backlog(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    summary_df = summarize_price_files(_landing(spark, sources, args), warehouse)
    summary_df.orderBy(asc_nulls_last("queue_place"), "file_name").show(
        args.rows, truncate=False
    )
    return 0


def _cmd_reload_prices(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    landing = _landing(spark, sources, args)
    report = daily.reload_past_prices(
        sources, landing, warehouse, args.run_time, args.file
    )
    return int(report.failed)


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    mart_sources = warehouse.with_stored_prices(sources)
    rules = RULES[args.rules]
    if args.filed:
        days = window_days(args.run_dates, args.lookback or rules.lookback_days)
        mart_sources = warehouse.with_filed_days(mart_sources, days)
    mart_refresh.backfill(
        mart_sources, warehouse.mart, args.run_dates, args.lookback, rules
    )
    return 0


def _cmd_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    sources, warehouse = _open(spark, args)
    rebuild = (
        mart_refresh.rebuild_as_published if args.as_published else mart_refresh.rebuild
    )
    rebuild(warehouse.with_stored_prices(sources), warehouse.mart, RULES[args.rules])
    return 0


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    sources = resolve_sources(spark, args.sources, args.warehouse)
    job = STREAMS[args.name](
        Location(spark, args.output), sources, buckets=args.buckets
    )
    job.start(args.sources, args.every, dict(args.option)).awaitTermination()
    return 0


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = QUERIES[args.name](spark, args.sources, **dict(args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
    return 0


def _open(spark: SparkSession, args: argparse.Namespace) -> tuple[Sources, Warehouse]:
    return Sources.from_folder(spark, args.sources), Warehouse.at(
        Location(spark, args.warehouse)
    )


def _landing(
    spark: SparkSession, sources: Sources, args: argparse.Namespace
) -> LandingZone:
    if args.landing is None:
        return TableLanding(sources)
    return FolderLanding(
        spark, args.landing, args.archive or f"{args.warehouse}/archive"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--sources", required=True, help="folder of the source tables"
    )
    source_parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the prices, mart and log"
    )
    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument("--rules", choices=RULES, default="standard")
    load_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    load_parser.add_argument(
        "--run-time", required=True, type=as_datetime, help="ISO date and time"
    )
    load_parser.add_argument(
        "--landing", help="folder of .xlsx files (default: the feed tables)"
    )
    load_parser.add_argument(
        "--archive", help="folder for loaded files (default: in the warehouse)"
    )

    parser = argparse.ArgumentParser(
        prog="stockgap", description="The out-of-stock mart."
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser

    command = add_command(
        "daily",
        parents=[load_parser, rules_parser],
        help="load prices and refresh the mart",
    )
    command.add_argument(
        "--filed", action="store_true", help="file new rows by day and read those"
    )
    command.add_argument(
        "--digest", action="store_true", help="publish the run's shortage digest"
    )
    command.set_defaults(run=_cmd_daily)

    command = add_command(
        "file-sources",
        parents=[warehouse_parser],
        help="file new source rows under their days",
    )
    command.add_argument(
        "--through", type=as_datetime, help="latest load time (default: all)"
    )
    command.set_defaults(run=_cmd_file_sources)

    command = add_command(
        "restore-prices",
        parents=[warehouse_parser],
        help="restore archived lists, and reprice",
    )
    command.add_argument(
        "--archive", help="folder of archived files (default: the workbook table)"
    )
    command.set_defaults(run=_cmd_restore_prices)

    command = add_command(
        "backlog",
        parents=[warehouse_parser],
        help="show the waiting and archived price lists",
    )
    command.add_argument("--landing", required=True, help="folder of .xlsx files")
    command.add_argument(
        "--archive", help="folder of loaded files (default: in the warehouse)"
    )
    command.add_argument("--rows", type=int, default=50, help="how many files to show")
    command.set_defaults(run=_cmd_backlog)

    command = add_command(
        "reload-prices",
        parents=[load_parser],
        help="load a past day's prices into the mart",
    )
    command.add_argument(
        "--file", help="name of a corrected list to load, however late it came"
    )
    command.set_defaults(run=_cmd_reload_prices)

    command = add_command(
        "refresh",
        parents=[warehouse_parser, rules_parser],
        help="redo the refresh of run dates",
    )
    command.add_argument("run_dates", nargs="+", type=as_date, metavar="RUN_DATE")
    command.add_argument(
        "--lookback", type=int, help="days that each run date replaces"
    )
    command.add_argument(
        "--filed", action="store_true", help="read the sources as filed by day"
    )
    command.set_defaults(run=_cmd_refresh)

    command = add_command(
        "rebuild",
        parents=[warehouse_parser, rules_parser],
        help="build the mart for all days",
    )
    command.add_argument(
        "--as-published", action="store_true", help="leave out late rows"
    )
    command.set_defaults(run=_cmd_rebuild)

    command = add_command(
        "stream",
        parents=[source_parser],
        help="keep a table current as source files arrive",
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--output", required=True, help="folder of this stream alone")
    command.add_argument(
        "--every", help="such as '5 minutes' (default: stop once caught up)"
    )
    command.add_argument(
        "--option", help="an option of Spark's file source", **setting_kwargs
    )
    command.add_argument(
        "--warehouse", help="use the prices loaded into this warehouse"
    )
    command.add_argument(
        "--buckets", type=int, help="buckets of codes, settled at the first run"
    )
    command.set_defaults(run=_cmd_stream)

    command = add_command(
        "query",
        parents=[source_parser],
        help="run a report, audit or model, or try out a job",
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--set", help="a parameter of the query", **setting_kwargs)
    command.add_argument(
        "--save", help="new folder for the result (default: show a few rows)"
    )
    command.add_argument(
        "--warehouse", help="use this warehouse's prices and log of loaded files"
    )
    command.add_argument(
        "--landing", help="preview this folder instead of the feed tables"
    )
    command.set_defaults(run=_cmd_query)

    add_command("list", help="list the queries")
    return parser
