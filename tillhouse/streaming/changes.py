"""Build a change data capture (CDC) log from the raw order-line feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import (
    join_lookup,
    measure_keys,
    prefilter_by_keys,
    filter_by_exact_keys,
)
from tillhouse.operators.ranking import get_latest_records
from tillhouse.operators.versions import detect_new_versions
from tillhouse.plans.silver_view import LINE_KEY
from tillhouse.schemas import ARRIVAL_ORDER, LINE_VALUE_COLUMNS
from tillhouse.scratch import measure
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.runner import start

_TRACKED_COLUMNS = ("fingerprint", "sales")


def log_changes(table: Table, batch_df: DataFrame) -> None:
    """Append rows that have a new key or differ from their key's previous row, numbered by ``version``.

    The table also holds the job's state: each key's latest version stores a ``fingerprint`` hash of its values, so
    ``sales`` is the only value column read back. Rows that arrived no later than that version have already been
    processed, so replaying a batch appends nothing.
    """
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*LINE_VALUE_COLUMNS)), 256))
    incoming_df = batch_df.filter("row_id IS NOT NULL").withColumn(
        "fingerprint", fingerprint
    )
    current_df = None
    if table.exists():
        keys = measure_keys(incoming_df, LINE_KEY)
        history_df = prefilter_by_keys(
            table.read().select("row_id", "version", *ARRIVAL_ORDER, *_TRACKED_COLUMNS),
            keys,
        )
        latest = measure(
            filter_by_exact_keys(
                get_latest_records(history_df, LINE_KEY, ["version"]), keys
            )
        )
        high_water_marks = latest.select("row_id", *ARRIVAL_ORDER).rename(
            ingestion_timestamp="seen_load", line_no="seen_line"
        )
        is_newer = "seen_load IS NULL OR (ingestion_timestamp, line_no) > (seen_load, seen_line)"
        incoming_df = join_lookup(
            incoming_df, high_water_marks, LINE_KEY, ARRIVAL_ORDER
        ).filter(is_newer)
        current_df = latest.rows
    passthrough_columns = [
        name for name in LINE_VALUE_COLUMNS if name not in _TRACKED_COLUMNS
    ]
    versions = detect_new_versions(
        incoming_df,
        current_df,
        "row_id",
        ARRIVAL_ORDER,
        _TRACKED_COLUMNS,
        carried=passthrough_columns,
    )
    columns = {
        "version": F.col("version").cast("int"),
        "previous_sales": F.col("before.sales"),
    }
    table.append(versions.withColumns(columns).drop("before"))


def start_change_log(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream incoming order lines to ``order_line_changes``, skipping redelivered lines that have not changed."""
    table = warehouse.table("order_line_changes")
    return start(
        lines,
        lambda batch_df, _batch_id: log_changes(table, batch_df),
        warehouse,
        "change_log",
        every,
    )
