"""Small-file compaction for silver partitions fragmented by daily appends."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.silver import ORDER_MONTH, SilverTables
from tillhouse.plans.silver_view import LINE_KEY
from tillhouse.scratch import measure
from tillhouse.session import clone_session
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.folders import list_files
from tillhouse.sources.warehouse import APPENDED_FILE, Table, Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Without this, Spark sorts each task's rows by partition before writing, even if they all belong to one partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def get_partition_file_stats(orders: Table) -> DataFrame:
    """Return each partition's file count, total size and appended file count, using only the file listing."""
    partition_column = F.regexp_extract("path", "=([^/]*)/", 1).alias(
        orders.partition_by
    )
    return (
        list_files(orders.spark, orders.location)
        .groupBy(partition_column)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("file_size"),
            F.count_if(F.col("path").contains(f"/{APPENDED_FILE}")).alias(
                "appended_files"
            ),
        )
    )


def compact_appended_partitions(
    orders: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition appended to since its last full write into files of the target size.

    A partition's file count never increases. Each output file has its own shuffle partition, so a large table partition
    is written by many tasks, each streaming its rows into one file. Files in other partitions are never
    opened. Returns the file statistics from before compaction.
    """
    partition_column = orders.partition_by
    target_file_count = F.least(F.ceil(F.col("file_size") / target_file_bytes), "files")
    file_stats = measure(
        get_partition_file_stats(orders).withColumn("wanted_files", target_file_count),
        appended=F.expr(
            f"collect_set(if(appended_files > 0, {partition_column}, NULL))"
        ),
        new_files=F.expr("sum(if(appended_files > 0, wanted_files, 0))"),
    )
    if appended_partitions := list(file_stats.observed["appended"]):
        unsorted_table = replace(
            orders, spark=clone_session(orders.spark, _UNSORTED_WRITE_SETTINGS)
        )
        is_appended = F.col(partition_column).isin(appended_partitions)
        cumulative_file_count = F.sum(F.when(is_appended, F.col("wanted_files"))).over(
            Window.orderBy(partition_column)
        )
        file_counts = file_stats.select(partition_column, "wanted_files").with_column(
            "files_so_far", cumulative_file_count
        )
        rewrite_df = join_lookup(
            unsorted_table.read().filter(is_appended),
            file_counts,
            [partition_column],
            LINE_KEY,
        )
        file_index = (
            F.col("files_so_far") - 1 - F.pmod(F.xxhash64("row_id"), "wanted_files")
        ).cast("int")
        unsorted_table.overwrite_partitions(
            rewrite_df.repartitionById(file_stats.observed["new_files"], file_index),
            appended_partitions,
        )
        orders.spark.catalog.refreshTable(orders.name)
    return file_stats.rows


def silver_month_rewrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver partitioned by order month, append the daily loads, and compact only the affected months."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(warehouse or Warehouse.temporary(spark), by_month=True)
    silver.rebuild(feeds[HISTORY_FEED])
    silver.catch_up(feeds[DAILY_FEED])
    stats_before_df = compact_appended_partitions(silver.orders).alias("before")
    monthly_totals_df = (
        silver.orders.read()
        .groupBy(ORDER_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("feed") == DAILY_FEED).alias("added_rows"),
            revenue(F.sum("sales")),
        )
    )
    return (
        monthly_totals_df.join(stats_before_df, ORDER_MONTH)
        .join(get_partition_file_stats(silver.orders).alias("after"), ORDER_MONTH)
        .selectExpr(
            f"{ORDER_MONTH} AS the_month",
            "row_count",
            "added_rows",
            "before.appended_files > 0 AS rewritten",
            "revenue",
            "before.files AS files_before",
            "after.files AS files_after",
        )
    )
