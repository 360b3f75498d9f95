"""Source delivery audits: bronze previews, duplicate loads and gaps in order activity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.plans.silver import PREVIEW_ROWS
from tillhouse.plans.silver_view import open_silver
from tillhouse.schemas import ARRIVAL_ORDER, FEED_SCHEMAS, SOURCE_SCHEMAS
from tillhouse.scratch import measure
from tillhouse.session import clone_session_with_smaller_tasks
from tillhouse.sources.feeds import FeedFolder

# A gap with at least this many expected order lines for the region is unlikely to occur by chance.
SILENCE_MIN_LINES = 20


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each of the eight sources, one row per cell, as a post-load sanity check.

    Records are sorted by arrival order. Manually maintained lookup tables have no ingestion metadata, so they
    are sorted by their column values.
    """
    feeds = FeedFolder(spark, data_dir)

    def preview_source(source: str) -> DataFrame:
        columns = FEED_SCHEMAS[source].names
        preview_df = get_top_n_per_group(
            feeds[source],
            [],
            ARRIVAL_ORDER if LOAD_TIMESTAMP in columns else columns,
            PREVIEW_ROWS,
        )
        stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
        return preview_df.selectExpr(
            f"'bronze_{source}' AS table_name",
            "position",
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        )

    return reduce(DataFrame.union, map(preview_source, SOURCE_SCHEMAS))


def redelivered_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each load per feed with its count of rows duplicated by retries and the earlier load it repeats, if any.

    Loads are compared by record count and an order-independent 64-bit checksum, so duplicates are detected
    regardless of file name and only a hash of each record is shuffled. Records are aggregated per file first,
    because computing a load's minimum file name directly from the records would sort them all.
    """
    feeds = FeedFolder(clone_session_with_smaller_tasks(spark), data_dir)

    def hash_records(feed: str) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = (
            f"{name}, {name} IS NULL"
            for name in FEED_SCHEMAS[feed].names
            if name not in (LOAD_TIMESTAMP, "source_file_name")
        )
        hash_expr = f"xxhash64({', '.join(hash_inputs)}) AS record"
        return feeds[feed].selectExpr(
            f"'{feed}' AS feed", *ARRIVAL_ORDER, "source_file_name", hash_expr
        )

    hashed_df = reduce(
        DataFrame.union,
        (
            hash_records(feed)
            for feed, schema in FEED_SCHEMAS.items()
            if LOAD_TIMESTAMP in schema.names
        ),
    )
    loads_df = (
        hashed_df.groupBy(*hashed_df.columns)
        .count()
        .groupBy("feed", LOAD_TIMESTAMP, "source_file_name")
        .agg(
            F.count("*").alias("records"),
            F.sum("count").alias("rows"),
            F.bit_xor("record").alias("checksum"),
        )
        .groupBy("feed", LOAD_TIMESTAMP)
        .agg(
            F.min("source_file_name").alias("source_file_name"),
            F.sum("records").alias("records"),
            F.sum(F.col("rows") - F.col("records")).alias("doubled_rows"),
            F.bit_xor("checksum").alias("checksum"),
        )
    )
    first_load_timestamp = F.min(LOAD_TIMESTAMP).over(
        Window.partitionBy("feed", "records", "checksum")
    )
    return loads_df.withColumn(
        "repeats_load", F.nullif(first_load_timestamp, F.col(LOAD_TIMESTAMP))
    ).drop("checksum")


def silent_region_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps in each region's orders, which suggest missing files.

    ``expected_lines`` is the gap length in days times the region's average lines per day since its first order.
    If a region's orders never resume, the gap extends to the latest order date in silver.
    """
    daily_totals = measure(
        open_silver(spark, data_dir).totals("region", "order_date"),
        last=F.expr("string(max(order_date))"),
    )
    end_date_exclusive = F.date_add(
        F.lit(daily_totals.observed["last"]).cast("date"), 1
    )
    region_window = Window.partitionBy("region")
    next_order_date = F.coalesce(
        F.lead("order_date").over(region_window.orderBy("order_date")),
        end_date_exclusive,
    )
    lines_per_day = F.sum("line_count").over(region_window) / F.datediff(
        end_date_exclusive, F.min("order_date").over(region_window)
    )
    gap_days = F.datediff(next_order_date, "order_date") - 1
    gaps_df = daily_totals.rows.select(
        "region",
        F.date_add("order_date", 1).alias("first_day"),
        F.date_sub(next_order_date, 1).alias("last_day"),
        gap_days.alias("silent_days"),
        (gap_days * lines_per_day).alias("expected_lines"),
    )
    return gaps_df.filter(F.col("expected_lines") >= SILENCE_MIN_LINES)
