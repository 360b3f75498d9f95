"""Updates to existing silver data: applying corrections, rolling back a load and replaying rejected rows."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.comparison import null_safe_equal
from tillhouse.functions.dates import FEED_DATE_PATTERN
from tillhouse.operators.joins import join_lookup, measure_keys, prefilter_by_keys
from tillhouse.operators.ranking import get_earliest_records, get_latest_records
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    HISTORY_FEED,
    RAW_COLUMNS,
    VALID_CONDITION,
    clean_lines,
)
from tillhouse.plans.loads import LOAD_TIMESTAMP, get_nth_load_time, filter_by_load
from tillhouse.plans.silver import REJECT_KEY, SilverTables
from tillhouse.plans.silver_view import LINE_KEY, get_first_valid_lines
from tillhouse.schemas import ARRIVAL_ORDER, FEED_SCHEMAS, LINE_VALUE_COLUMNS
from tillhouse.scratch import materialize, measure
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Table, Warehouse

# Date formats accepted on replay: the standard feed format and two that senders use by mistake.
REPLAY_DATE_PATTERNS = (FEED_DATE_PATTERN, "yyyy-MM-dd", "dd/MM/yyyy")


class Corrections(NamedTuple):
    """The stored lines that a batch replaces (``outgoing``) and its updates and inserts (``incoming``)."""

    outgoing: DataFrame
    incoming: DataFrame


def find_corrections(stored_df: DataFrame, daily_df: DataFrame) -> Corrections:
    """Return the changes from upserting the latest valid daily record per key, ignoring any no newer than the stored one."""
    batch = measure(
        get_latest_records(
            clean_lines(daily_df, DAILY_FEED).filter(VALID_CONDITION),
            LINE_KEY,
            ARRIVAL_ORDER,
        )
    )
    if not batch.small:
        stored_df = prefilter_by_keys(stored_df, measure_keys(batch.rows, LINE_KEY))
    arrival_order_df = (
        batch.select("row_id", *ARRIVAL_ORDER)
        .broadcast_if_small()
        .select("row_id", F.struct(*ARRIVAL_ORDER).alias("offer"))
    )
    is_outdated = (F.col("feed") == HISTORY_FEED) | (
        F.struct(*ARRIVAL_ORDER) < F.col("offer")
    )
    matched_df = materialize(
        stored_df.join(arrival_order_df, "row_id")
        .withColumn("outdated", is_outdated)
        .drop("offer")
    )
    return Corrections(
        outgoing=matched_df.filter("outdated").drop("outdated"),
        incoming=batch.rows.join(
            matched_df.filter("NOT outdated"), "row_id", "left_anti"
        ),
    )


def get_superseded_lines_table(silver: SilverTables) -> Table:
    """Return the table that archives every line replaced by a correction."""
    return silver.warehouse.table("silver_superseded_orders")


def apply_corrections(silver: SilverTables, daily_df: DataFrame) -> Corrections:
    """Upsert daily rows into silver, rewriting only the partitions where lines are removed or added."""
    corrections = find_corrections(silver.orders.read(), daily_df)
    outgoing, incoming, *_ = run_concurrently(
        silver.spark,
        [
            lambda: silver.orders.stage(
                corrections.outgoing.select("row_id", silver.orders.partition_by)
            ),
            lambda: silver.orders.stage(silver.as_orders(corrections.incoming)),
            lambda: get_superseded_lines_table(silver).insert_new(
                corrections.outgoing, ["feed", *ARRIVAL_ORDER]
            ),
            lambda: silver.append_rejects(daily_df),
        ],
    )
    silver.orders.exchange(outgoing, incoming, LINE_KEY)
    return corrections


def roll_back_load(
    silver: SilverTables, daily_df: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Roll back one merged load of ``daily_df`` from silver and return the action taken for each of its lines.

    The load is logged as withdrawn first, so that no later run merges it again. Its rejected rows are retained.
    """
    silver.record(
        filter_by_load(daily_df, load_time).withColumn("status", F.lit("withdrawn"))
    )
    load_lines_df = filter_by_load(
        silver.orders.read().filter(F.col("feed") == DAILY_FEED), load_time
    )
    outgoing = silver.orders.stage(
        load_lines_df.selectExpr(
            "row_id", silver.orders.partition_by, "sales AS old_sales"
        )
    )
    candidates_df = join_lookup(
        silver.admitted(daily_df),
        outgoing.select("row_id"),
        LINE_KEY,
        ARRIVAL_ORDER,
        "left_semi",
    )
    incoming = silver.orders.stage(
        silver.as_orders(get_first_valid_lines(candidates_df))
    )
    silver.orders.exchange(outgoing, incoming, LINE_KEY)
    return outgoing.rows.join(incoming.rows, "row_id", "left").select(
        "row_id",
        F.when(F.isnull(LOAD_TIMESTAMP), "removed")
        .otherwise("replaced")
        .alias("action"),
        "old_sales",
        *(
            F.col(name).alias(f"new_{name}")
            for name in ("sales", LOAD_TIMESTAMP, "source_file_name")
        ),
    )


def replay_rejects(silver: SilverTables) -> DataFrame:
    """Revalidate rejected rows with additional date formats, then merge and return those that pass.

    For each key, history records take precedence over daily ones. The rejects table is unchanged. Resolutions are written
    to a separate table before lines are appended to silver, so a replay that fails between the two writes can be retried.
    """
    invalid_dates_df = silver.rejects.read().filter("rejection_reason = 'unknown'")
    raw_values = [
        F.col(RAW_COLUMNS.get(name, name)).alias(name)
        for name in FEED_SCHEMAS[DAILY_FEED].names
    ]

    def revalidate(feed: str) -> DataFrame:
        raw_df = invalid_dates_df.filter(F.col("feed") == feed).select(*raw_values)
        return clean_lines(raw_df, feed, date_patterns=REPLAY_DATE_PATTERNS).filter(
            VALID_CONDITION
        )

    candidates_df = get_earliest_records(
        revalidate(HISTORY_FEED).unionByName(revalidate(DAILY_FEED)),
        LINE_KEY,
        [F.col("feed") == DAILY_FEED, *ARRIVAL_ORDER],
    )
    recovered_df = materialize(
        silver.orders.missing(candidates_df, LINE_KEY, key_source=invalid_dates_df)
    )

    silver.resolutions.insert_new(
        recovered_df.select(*REJECT_KEY, F.lit(True).alias("resolved")), REJECT_KEY
    )
    silver.orders.append(silver.as_orders(recovered_df))
    return recovered_df


def daily_upsert_latest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the daily loads so that corrections replace stored lines, and return the action taken for each key.

    ``action`` is 'kept', 'inserted', 'updated', or 'resent' if the line was replaced by identical values.
    """
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(warehouse or Warehouse.temporary(spark), by_month=True)
    silver.rebuild(feeds[HISTORY_FEED])
    replaced_df = apply_corrections(silver, feeds[DAILY_FEED]).outgoing

    # A strictly parsed date has only one string representation, so only ship_mode needs comparing by raw value.
    compared_columns = [
        RAW_COLUMNS[name] if name == "ship_mode" else name
        for name in LINE_VALUE_COLUMNS
    ]
    before_df = replaced_df.select(
        "row_id", F.struct(*compared_columns).alias("before")
    )
    action = (
        F.when(F.col("feed") == HISTORY_FEED, "kept")
        .when(F.isnull("before"), "inserted")
        .when(null_safe_equal("before", "after", compared_columns), "resent")
        .otherwise("updated")
    )
    stored_df = silver.orders.read()
    is_history = F.col("feed") == HISTORY_FEED
    upserted_df = stored_df.filter(~is_history).join(before_df, "row_id", "left")
    lines_df = (
        stored_df.filter(is_history)
        .unionByName(upserted_df, allowMissingColumns=True)
        .alias("after")
    )
    return lines_df.select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "product_id",
        "location_id",
        "sales",
        "quantity",
        "ingestion_timestamp",
        "source_file_name",
        action.alias("action"),
    )


def daily_load_rollback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all daily loads, roll back the first, and report its lines as 'removed' or 'replaced' by a later record."""
    feeds = FeedFolder(spark, data_dir)
    daily_df = feeds[DAILY_FEED]
    silver = SilverTables(warehouse or Warehouse.temporary(spark))
    silver.rebuild(feeds[HISTORY_FEED])
    silver.catch_up(daily_df)
    return roll_back_load(silver, daily_df, get_nth_load_time(daily_df, 1))


def rejected_rows_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover the lines that were rejected only for their date format, and merge them into silver.

    Rejects are stored per delivery here, since a resent file may have been partially corrected.
    """
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(
        warehouse or Warehouse.temporary(spark), reject_key=ARRIVAL_ORDER
    )
    silver.rebuild(feeds[HISTORY_FEED])
    silver.catch_up(feeds[DAILY_FEED])
    recovered_df = replay_rejects(silver)
    return recovered_df.select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "source_file_name",
    )
