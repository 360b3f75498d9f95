"""Command-line interface. See ``python -m tillhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.audits.intake import delivery_report
from tillhouse.jobs import JOBS
from tillhouse.plans.bronze import load_sources
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.compaction import (
    compact_appended_partitions,
    get_partition_file_stats,
)
from tillhouse.plans.corrections import replay_rejects, roll_back_load
from tillhouse.plans.csv_intake import CsvIngestor
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.full_run import (
    RunResult,
    publish_gold,
    run_all_layers,
    run_daily,
    open_silver_tables,
)
from tillhouse.plans.refresh import refresh_dimensions
from tillhouse.plans.silver import SilverTables
from tillhouse.session import build_session
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changes import start_change_log
from tillhouse.streaming.header_match import start_header_match
from tillhouse.streaming.layers import start_daily_merge, start_folder_ingest
from tillhouse.streaming.live_revenue import start_daily_revenue, start_product_board
from tillhouse.streaming.reject_monitor import start_reject_monitor
from tillhouse.streaming.runner import read_feed_stream

_ENRICHED_STREAMS = {
    "daily_merge": start_daily_merge,
    "daily_revenue": start_daily_revenue,
    "product_board": start_product_board,
}
_STREAMS = (
    "bronze_ingest",
    "change_log",
    "header_match",
    "reject_monitor",
    *_ENRICHED_STREAMS,
)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.schema, args.location)
    warehouse.attach_stored_tables()
    return warehouse


def _cmd_list(_args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _show_reports(result: RunResult, num_rows: int) -> None:
    for name, count in result.row_counts.items():
        print(f"{name}: {count} rows")
    for name, report in result.reports.items():
        print(name)
        report.show(num_rows)


def _cmd_run(args: argparse.Namespace) -> None:
    spark = build_session()
    schema = _warehouse(spark, args).schema
    options = {"by_month": args.by_month, "multi_line": not args.single_line}
    _show_reports(
        run_all_layers(spark, args.raw, args.daily, schema, **options), args.rows
    )


def _cmd_daily(args: argparse.Namespace) -> None:
    _show_reports(
        run_daily(
            _warehouse(build_session(), args),
            args.daily,
            args.max_invalid,
            args.by_arrival,
        ),
        args.rows,
    )


def _cmd_deliveries(args: argparse.Namespace) -> None:
    report = delivery_report(_warehouse(build_session(), args))
    report.orderBy(report.ingestion_timestamp.desc()).show(args.rows, truncate=False)


def _cmd_refresh(args: argparse.Namespace) -> None:
    warehouse = _warehouse(build_session(), args)
    load_sources(
        warehouse, args.raw, sources=[dimension.feed for dimension in DIMENSIONS]
    )
    refresh_dimensions(open_silver_tables(warehouse)).show(args.rows)


def _cmd_withdraw(args: argparse.Namespace) -> None:
    silver = open_silver_tables(_warehouse(build_session(), args))
    outcome = roll_back_load(
        silver, CsvIngestor(silver.warehouse).bronze.read(), args.load
    )
    outcome.groupBy("action").count().show()
    _show_reports(publish_gold(silver), args.rows)


def _cmd_replay(args: argparse.Namespace) -> None:
    silver = open_silver_tables(_warehouse(build_session(), args))
    print(f"recovered: {replay_rejects(silver).count()} lines")
    _show_reports(publish_gold(silver), args.rows)


def _cmd_compact(args: argparse.Namespace) -> None:
    warehouse = _warehouse(build_session(), args)
    for table in warehouse.keyed_tables():
        table.compact()
    orders = SilverTables(warehouse).orders
    compact_appended_partitions(orders)
    get_partition_file_stats(orders).orderBy(orders.partition_by).show(args.rows)


def _cmd_job(args: argparse.Namespace) -> None:
    spark, job = build_session(), JOBS[args.name]
    stores_tables = args.schema and "warehouse" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, _warehouse(spark, args))
        if stores_tables
        else job(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _cmd_sql(args: argparse.Namespace) -> None:
    spark = build_session()
    _warehouse(spark, args).use()
    spark.sql(args.query).show(args.rows)


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    sink_args = (_warehouse(spark, args), args.every)
    if args.name == "bronze_ingest":
        return start_folder_ingest(args.landing, *sink_args)
    if args.name == "change_log":
        return start_change_log(
            read_feed_stream(spark, args.landing, HISTORY_FEED), *sink_args
        )
    if args.name == "reject_monitor":
        return start_reject_monitor(args.landing, *sink_args)
    daily = read_feed_stream(spark, args.landing, DAILY_FEED)
    if args.name == "header_match":
        return start_header_match(
            daily, read_feed_stream(spark, args.headers, "order_headers"), *sink_args
        )
    return _ENRICHED_STREAMS[args.name](daily, FeedFolder(spark, args.data), *sink_args)


def _cmd_stream(args: argparse.Namespace) -> None:
    if args.name in _ENRICHED_STREAMS and not args.data:
        raise SystemExit(f"{args.name} needs --data")
    if args.name == "header_match" and not args.headers:
        raise SystemExit("header_match needs --headers")
    _start_stream(build_session(), args).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Bronze, silver and gold tables for order feeds."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the batch jobs").set_defaults(
        action=_cmd_list
    )

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--schema",
            required=name != "job",
            help="catalog schema that holds the tables",
        )
        subparser.add_argument(
            "--location",
            help="absolute path or URI at which a missing schema is created",
        )
        if name != "stream":
            subparser.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
        return subparser

    run = add_command("run", _cmd_run, "rebuild all layers from raw CSV files")
    run.add_argument(
        "--raw",
        required=True,
        help="folder with the eight <source>.csv files or folders",
    )
    run.add_argument(
        "--daily", required=True, help="folder with the daily order-line files"
    )
    run.add_argument(
        "--by-month",
        action="store_true",
        help="store silver in one partition per order month",
    )
    run.add_argument(
        "--single-line",
        action="store_true",
        help="take every line of a raw file for one record",
    )

    daily = add_command(
        "daily",
        _cmd_daily,
        "merge the daily files that are new or changed since the last run",
    )
    daily.add_argument(
        "--daily", required=True, help="folder with the daily order-line files"
    )
    daily.add_argument(
        "--max-invalid",
        type=int,
        default=100,
        metavar="PERCENT",
        help="hold back files with more",
    )
    daily.add_argument(
        "--by-arrival",
        action="store_true",
        help="order files by modification time, not by path",
    )

    add_command(
        "deliveries",
        _cmd_deliveries,
        "show what became of the lines of each delivered file",
    )

    refresh = add_command(
        "refresh",
        _cmd_refresh,
        "carry changed customers, products and locations into silver and gold",
    )
    refresh.add_argument(
        "--raw",
        required=True,
        help="folder with the current files of those three sources",
    )

    withdraw = add_command(
        "withdraw", _cmd_withdraw, "take one daily load out of silver"
    )
    withdraw.add_argument(
        "--load",
        required=True,
        type=datetime.fromisoformat,
        help="its ingestion_timestamp",
    )

    add_command(
        "replay",
        _cmd_replay,
        "recover the lines that were rejected only for their date format",
    )
    add_command(
        "compact",
        _cmd_compact,
        "merge the small files in silver and drop outdated versions of gold rows",
    )

    job = add_command("job", _cmd_job, "run one batch job on the landed feeds")
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--data",
        required=True,
        help="location of an earlier run, or a folder of <feed>.parquet",
    )
    job.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    stream = add_command(
        "stream", _cmd_stream, "keep tables current from a landing folder"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the order-line files land"
    )
    stream.add_argument("--headers", help="folder in which the order headers land")
    stream.add_argument("--data", help="folder with the history and the dimensions")
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; by default drain and stop',
    )

    add_command("sql", _cmd_sql, "query the stored tables").add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.action(args)
