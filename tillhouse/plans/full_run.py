"""End-to-end pipelines from CSV files to gold and the standard reports: a full rebuild and a daily incremental run."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.bronze import get_bronze_table, copy_to_bronze, load_sources
from tillhouse.plans.cleaning import DAILY_FEED
from tillhouse.plans.csv_intake import CsvIngestor
from tillhouse.plans.daily import merge_with_quality_gate
from tillhouse.plans.dimensions import DIMENSIONS, Snapshots
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.history import read_bronze_history
from tillhouse.plans.loads import LOAD_TIMESTAMP, filter_loaded_since, get_nth_load_time
from tillhouse.plans.silver import SilverTables, WriteCounts
from tillhouse.schemas import (
    ARRIVAL_ORDER,
    FEED_SCHEMAS,
    FILE_POSITION,
    LANDING_SCHEMA,
    SOURCE_SCHEMAS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_header
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The number of rows a run wrote to each table, and the gold tables and reports it published."""

    row_counts: dict[str, int]
    gold: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def _build_run_result(row_counts: dict[str, int], gold: GoldLayer) -> RunResult:
    log.info("Row counts: %s", row_counts)
    return RunResult(row_counts, gold.tables(), gold.reports())


def _ingest_daily_to_bronze(
    warehouse: Warehouse, daily_dir: str, loaded_at: datetime | None
) -> DataFrame:
    """Bring ``bronze_daily_items`` up to date and return its order lines.

    Exports of earlier loads keep their original load timestamps. All other files are reread and, if their content
    is new, ingested in path order.
    """
    spark = warehouse.spark
    ingestor = CsvIngestor(warehouse)
    if set(LANDING_SCHEMA.names) <= set(read_header(spark, daily_dir)):
        copy_to_bronze(warehouse, DAILY_FEED, daily_dir)
    else:
        ingestor.ingest_folder(daily_dir, loaded_at, reread=True)
    return ingestor.bronze.read().select(*FEED_SCHEMAS[DAILY_FEED].names)


def _load_snapshots(warehouse: Warehouse) -> Snapshots:
    feeds = (dimension.feed for dimension in DIMENSIONS)
    return Snapshots.take(
        {feed: get_bronze_table(warehouse, feed).read() for feed in feeds}
    )


def open_silver_tables(warehouse: Warehouse, by_month: bool = False) -> SilverTables:
    """Return the warehouse's silver tables, configured to enrich lines from its bronze dimensions.

    Ingestion only loads a file's lines if its content is new, so each of its invalid rows is a distinct reject.
    """
    reject_key = (
        ARRIVAL_ORDER if CsvIngestor(warehouse).files.exists() else FILE_POSITION
    )
    return SilverTables(warehouse, _load_snapshots(warehouse), reject_key, by_month)


def publish_gold(silver: SilverTables) -> RunResult:
    """Validate that silver's keys are unique, then rebuild the gold tables and standard reports from it."""
    gold = GoldLayer(silver)
    upstream_tables = [
        *(f"bronze_{name}" for name in (*SOURCE_SCHEMAS, DAILY_FEED)),
        "silver_orders",
        "silver_rejected_orders",
    ]
    upstream_counts, gold_counts = run_concurrently(
        silver.spark,
        [partial(silver.warehouse.row_counts, upstream_tables), gold.rebuild],
    )
    return _build_run_result(upstream_counts | gold_counts, gold)


def run_all_layers(
    spark: SparkSession,
    raw_dir: str,
    daily_dir: str,
    schema: str,
    location: str | None = None,
    loaded_at: datetime | None = None,
    by_month: bool = False,
    multi_line: bool = True,
) -> RunResult:
    """Load bronze, build silver, merge the daily files, validate key uniqueness, and rebuild gold and the reports.

    ``raw_dir`` holds the eight sources as ``<source>.csv`` and ``daily_dir`` holds any number of order-line files.
    Tables are written to ``schema``, which is created at ``location`` if it does not exist. Reruns on the same
    files are idempotent, except for load timestamps unless ``loaded_at`` pins them. ``by_month`` partitions
    silver by order month. If ``multi_line`` is false, each source line is parsed as one record.
    """
    warehouse = Warehouse(spark, schema, location)
    _, daily_rows = run_concurrently(
        spark,
        [
            partial(load_sources, warehouse, raw_dir, loaded_at, multi_line),
            partial(_ingest_daily_to_bronze, warehouse, daily_dir, loaded_at),
        ],
    )
    silver = open_silver_tables(warehouse, by_month)
    silver.rebuild(read_bronze_history(warehouse))
    silver.catch_up(daily_rows)
    return publish_gold(silver)


def merge_deliveries(
    silver: SilverTables, invalid_percent_limit: int = 100
) -> WriteCounts:
    """Merge pending bronze deliveries into silver, pruning load-day partitions older than the earliest one."""
    ingestor = CsvIngestor(silver.warehouse)
    pending = silver.pending(ingestor.deliveries().filter("status != 'repeat'"))
    if not (first_pending_ts := get_nth_load_time(pending, 1)):
        return WriteCounts(0, 0)
    malformed = filter_loaded_since(
        ingestor.quarantine.read(), first_pending_ts
    ).select(LOAD_TIMESTAMP, "source_file_name", F.lit(1))
    malformed_counts = pending.select(
        LOAD_TIMESTAMP, "source_file_name", F.lit(0).alias("malformed_rows")
    ).union(malformed)
    daily_rows = filter_loaded_since(ingestor.bronze.read(), first_pending_ts).select(
        *FEED_SCHEMAS[DAILY_FEED].names
    )
    return merge_with_quality_gate(
        silver, daily_rows, invalid_percent_limit, malformed_counts
    )[1]


def run_daily(
    warehouse: Warehouse,
    daily_dir: str,
    invalid_percent_limit: int = 100,
    by_arrival: bool = False,
) -> RunResult:
    """Ingest new and changed files from ``daily_dir``, merge them into silver and update gold incrementally.

    Requires a previous full run. Only the keys of existing silver rows are read, and nothing is re-aggregated.
    A file with more than ``invalid_percent_limit`` percent invalid or malformed rows is held back in full; by default
    none are. Loads are ordered by path, or by modification time if ``by_arrival`` is set. If a run fails at any
    point, the next run completes it.
    """
    tasks = [
        partial(CsvIngestor(warehouse).ingest_folder, daily_dir, by_arrival=by_arrival),
        partial(_load_snapshots, warehouse),
    ]
    ingestion_counts, snapshots = run_concurrently(warehouse.spark, tasks)
    silver = SilverTables(warehouse, snapshots, reject_key=ARRIVAL_ORDER)
    merge_counts = merge_deliveries(silver, invalid_percent_limit)
    gold = GoldLayer(silver)
    table_names = (
        "bronze_files",
        "bronze_daily_items",
        "bronze_quarantine",
        "silver_orders",
        "silver_rejected_orders",
    )
    return _build_run_result(
        dict(zip(table_names, (*ingestion_counts, *merge_counts))) | gold.catch_up(),
        gold,
    )
