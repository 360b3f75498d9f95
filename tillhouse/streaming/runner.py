"""Read streams from landing folders and write them to warehouse tables.

Micro-batches can be replayed after a failure. Every job in this package writes idempotently, which gives
exactly-once semantics. Keys never expire, so the jobs keep their state in warehouse tables, where it is
compressed and queryable, rather than in the executors' state stores.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import FEED_SCHEMAS
from tillhouse.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse


def read_feed_stream(
    spark: SparkSession, folder: str, feed_name: str, **options: object
) -> DataFrame:
    """Stream a feed's Parquet files from ``folder``. Loads must land atomically and in chronological order."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed_name])
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per micro-batch to trigger jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``write_batch``, resuming from the checkpoint in the warehouse folder.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as "1 minute".
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_progress/{checkpoint_name}"
    ).start()
