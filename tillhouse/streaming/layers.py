"""Streaming ingestion into bronze and silver. Each micro-batch uses the same code as a batch run."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.cleaning import HISTORY_FEED
from tillhouse.plans.csv_intake import CsvIngestor
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, create_tick_stream


def start_bronze_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each incoming CSV file to bronze exactly once and quarantine its malformed lines.

    ``lines`` must stream complete files as numbered lines.
    """
    ingestor = CsvIngestor(warehouse)
    return start(
        lines,
        lambda batch_df, _batch_id: ingestor.ingest(batch_df),
        warehouse,
        "bronze_ingest",
        every,
    )


def start_folder_ingest(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest new or replaced CSV files from ``folder``, as in :func:`start_bronze_ingest`.

    Spark's file source never reads a path twice and would miss a corrected file. Instead, each micro-batch compares
    the folder with the file delivery log, which serves as this job's checkpoint.
    """
    ingestor = CsvIngestor(warehouse)
    return start(
        create_tick_stream(warehouse.spark),
        lambda *_: ingestor.ingest_folder(folder),
        warehouse,
        "folder_ingest",
        every,
    )


def start_daily_merge(
    daily: DataFrame, feeds: Feeds, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge incoming daily loads into silver, first backfilling it from the history feed if it has not been built.

    Lines are enriched from dimension snapshots taken when the query starts.
    """
    silver = SilverTables(warehouse, Snapshots.take(feeds))
    if not silver.is_built():
        silver.rebuild(feeds[HISTORY_FEED])
    return start(
        daily,
        lambda batch_df, _batch_id: silver.merge(batch_df),
        warehouse,
        "daily_merge",
        every,
    )
