"""Daily jobs: incremental merges into silver, the data quality gate, and idempotency and recovery checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.validation import count_keys
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    HISTORY_FEED,
    INVALID_PERCENT_LIMIT,
    clean_lines,
)
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.history import counts_by_file
from tillhouse.plans.loads import (
    LOAD_TIMESTAMP,
    load_time_literal,
    get_nth_load_time,
    filter_by_load,
)
from tillhouse.plans.silver import SILVER_COLUMNS, SilverTables, WriteCounts
from tillhouse.scratch import measure
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse


def compute_load_quality(
    daily_rows: DataFrame, malformed_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per load with its first file name and its total and invalid row counts.

    ``malformed_counts`` supplies ``malformed_rows`` for each load, which are counted as invalid rows.
    """
    count_exprs = ["1 AS total", "int(rejection_reason IS NOT NULL) AS invalid"]
    counts = clean_lines(daily_rows, DAILY_FEED).selectExpr(
        LOAD_TIMESTAMP, "source_file_name", *count_exprs
    )
    if malformed_counts is not None:
        counts = counts.union(
            malformed_counts.select(
                LOAD_TIMESTAMP, "source_file_name", "malformed_rows", "malformed_rows"
            )
        )
    return counts.groupBy(LOAD_TIMESTAMP).agg(
        F.min("source_file_name").alias("source_file_name"),
        F.sum("total").alias("total_rows"),
        F.sum("invalid").alias("invalid_rows"),
    )


def merge_with_quality_gate(
    silver: SilverTables,
    daily_rows: DataFrame,
    invalid_percent_limit: int = INVALID_PERCENT_LIMIT,
    malformed_counts: DataFrame | None = None,
) -> tuple[DataFrame, WriteCounts]:
    """Check every load's quality, then merge passing loads and write failing loads in full to ``held_loads``.

    Returns the :func:`compute_load_quality` metrics with each load's ``status`` ('merged' or 'held'), and the
    merge's write counts.
    """
    exceeds_limit = (
        F.col("invalid_rows") * 100 > F.col("total_rows") * invalid_percent_limit
    )
    quality = compute_load_quality(daily_rows, malformed_counts).withColumn(
        "status", F.when(exceeds_limit, "held").otherwise("merged")
    )
    gate_results = measure(quality, held=F.count_if(exceeds_limit))
    pending_statuses = gate_results.bounding(silver.pending(gate_results.rows)).select(
        LOAD_TIMESTAMP, "status"
    )
    rows_with_status = join_lookup(
        daily_rows,
        pending_statuses,
        [LOAD_TIMESTAMP],
        spread_by=["line_no"],
        how="inner",
    )
    held, accepted = (
        rows_with_status.filter(F.col("status") == status).drop("status")
        for status in ("held", "merged")
    )
    if gate_results.observed["held"]:
        silver.warehouse.table("held_loads").insert_new(
            held, [LOAD_TIMESTAMP], key_source=gate_results.rows
        )
    write_counts = silver.merge(accepted)
    silver.record(pending_statuses.rows)
    return gate_results.rows, write_counts


def daily_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver, apply the daily loads with an insert-only merge on ``row_id``, and return the result."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(
        warehouse or Warehouse.temporary(spark), Snapshots.take(feeds)
    )
    silver.rebuild(feeds[HISTORY_FEED])
    silver.catch_up(feeds[DAILY_FEED])
    return silver.orders.read().select(*SILVER_COLUMNS)


def daily_rejects_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append invalid daily rows to the rejects table without duplicating rows from redelivered files."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(
        warehouse or Warehouse.temporary(spark), Snapshots.take(feeds)
    )
    silver.append_rejects(feeds[DAILY_FEED])
    return (
        silver.rejects.read()
        .filter(F.col("feed") == DAILY_FEED)
        .select(*SILVER_COLUMNS, "line_no", "rejection_reason")
    )


def load_quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Hold back daily loads with more than 10% invalid rows, merge the rest and return metrics for every load."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(warehouse or Warehouse.temporary(spark))
    silver.rebuild(feeds[HISTORY_FEED])
    gate_results, _ = merge_with_quality_gate(silver, feeds[DAILY_FEED])
    insert_counts = (
        silver.orders.read()
        .filter(F.col("feed") == DAILY_FEED)
        .groupBy(LOAD_TIMESTAMP)
        .agg(F.count("*").alias("inserted"))
    )
    return gate_results.join(insert_counts, LOAD_TIMESTAMP, "left").fillna(
        0, ["inserted"]
    )


def silver_key_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all daily loads, replay one, and check that silver's row count is unchanged and its keys are unique."""
    feeds = FeedFolder(spark, data_dir)
    daily_rows = feeds[DAILY_FEED]
    silver = SilverTables(warehouse or Warehouse.temporary(spark))
    silver.rebuild(feeds[HISTORY_FEED])
    silver.catch_up(daily_rows)
    count_before_rerun = F.lit(silver.orders.read().count()).cast("long")
    silver.merge(filter_by_load(daily_rows, get_nth_load_time(daily_rows, 2)))
    passed = (F.col("total_rows") == count_before_rerun) & (
        F.col("distinct_keys") == count_before_rerun
    )
    counts = count_keys(silver.orders.read(), "row_id")
    return counts.select(
        count_before_rerun.alias("rows_before_rerun"), "*", passed.alias("passed")
    )


def daily_merge_restart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate a failure between a merge's two writes, restart the merge and replay a completed load.

    Returns row counts, key counts and sales per table and file, which match those of an uninterrupted run.
    """
    feeds = FeedFolder(spark, data_dir)
    daily_rows = feeds[DAILY_FEED]
    warehouse = warehouse or Warehouse.temporary(spark)
    second_load_ts = get_nth_load_time(daily_rows, 2)

    interrupted = SilverTables(warehouse)
    interrupted.rebuild(feeds[HISTORY_FEED])
    interrupted.catch_up(
        daily_rows.filter(F.col(LOAD_TIMESTAMP) < load_time_literal(second_load_ts))
    )
    interrupted.insert_valid(filter_by_load(daily_rows, second_load_ts))

    restarted = SilverTables(warehouse)
    restarted.catch_up(daily_rows)
    restarted.merge(filter_by_load(daily_rows, second_load_ts))
    return counts_by_file(restarted.orders, restarted.rejects)
