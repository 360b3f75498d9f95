"""Monitor the daily feed's rejection rate over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.cleaning import DAILY_FEED, INVALID_PERCENT_LIMIT, clean_lines
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.session import clone_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, read_feed_stream

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

# Rows are partially aggregated per window before the shuffle, so this is enough for a feed of any size.
_STATE_PARTITIONS = 2


def count_invalid_rows_by_window(daily_df: DataFrame) -> DataFrame:
    """Count total and invalid rows per load-time window, setting ``alert`` if the invalid rate exceeds the limit."""
    counts = (
        clean_lines(daily_df, DAILY_FEED)
        .groupBy(F.window(LOAD_TIMESTAMP, WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            F.count("*").alias("total_rows"),
            F.count("rejection_reason").alias("invalid_rows"),
        )
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "total_rows",
        "invalid_rows",
        f"invalid_rows * 100 > total_rows * {INVALID_PERCENT_LIMIT} AS alert",
    )


def start_reject_monitor(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``reject_windows`` from the daily loads in ``folder``, including open windows.

    State grows by only four small rows a day, so no watermark is set and late rows are never dropped. The query
    uses a dedicated session because the number of state partitions comes from the session configuration.
    """
    table = warehouse.table("reject_windows")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    session = clone_session(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    )
    window_counts = count_invalid_rows_by_window(
        read_feed_stream(session, folder, DAILY_FEED)
    )
    return start(
        window_counts,
        write_batch,
        warehouse,
        "reject_monitor",
        every,
        output_mode="complete",
    )
