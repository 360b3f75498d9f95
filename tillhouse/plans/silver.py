"""The stored silver layer: the initial build from the history, and the insert-only merge of daily loads."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, parse_date_strict
from tillhouse.operators.joins import join_lookups, filter_new_records
from tillhouse.operators.ranking import get_earliest_records
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    DATE_COLUMNS,
    HISTORY_FEED,
    INVALID_CONDITION,
    RAW_COLUMNS,
    clean_lines,
)
from tillhouse.plans.dimensions import (
    DIMENSIONS,
    LATE_ARRIVING_DIMENSIONS,
    EMPTY_SNAPSHOTS,
    Snapshots,
)
from tillhouse.plans.loads import LOAD_TIMESTAMP, LOAD_DAY, load_day
from tillhouse.plans.silver_view import (
    LINE_KEY,
    get_first_valid_lines,
    get_valid_history_lines,
    get_history_rejects,
    build_lines_for_write,
)
from tillhouse.schemas import ARRIVAL_ORDER, FILE_POSITION, ORDER_LINE
from tillhouse.scratch import materialize, measure, measure_in_place
from tillhouse.session import run_concurrently, with_unsorted_writes
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_DIMENSION_IDS = ("location_id", "product_id", "customer_id")

# Published silver columns. The stored tables have additional lineage and partition columns.
SILVER_COLUMNS = (
    *_DIMENSION_IDS,
    *(name for name in ORDER_LINE.names if name not in _DIMENSION_IDS),
    "ingestion_timestamp",
    "source_file_name",
    *(name for dimension in DIMENSIONS for name in dimension.attributes),
)

ORDER_MONTH = "order_month"
INCOMPLETE = "incomplete"

REJECT_KEY = (*ARRIVAL_ORDER, "feed", "source_file_name")

PREVIEW_ROWS = 5

_PREVIEW_PROBE_ROWS = 1000
_NOT_MERGED = "status != 'merged'"


class WriteCounts(NamedTuple):
    """Number of rows written to the orders and rejects tables."""

    orders: int
    rejects: int


def _load_partition() -> Column:
    return F.when(F.col("feed") == HISTORY_FEED, "history").otherwise(
        load_day(F.col(LOAD_TIMESTAMP))
    )


def _with_load_partition(lines: DataFrame) -> DataFrame:
    return lines.withColumn(LOAD_DAY, _load_partition())


def _without_write_shuffle(table: Table) -> Table:
    """Return the table with its pre-write shuffle disabled, for rows that are already partitioned correctly."""
    return replace(table, gather=False)


class SilverTables:
    """``silver_orders``, ``silver_rejected_orders`` and the log of the daily loads applied to them.

    Writes are idempotent: each skips existing rows, so a partially failed step is safe to retry.
    A batch of daily rows may contain one load or a backlog of many. Applying them together, in arrival
    order, gives the same result as applying them one at a time and scans the silver keys only once.

    Without ``snapshots`` the tables contain dimension ids but no attributes. ``reject_key`` is the
    deduplication key for invalid daily rows.

    The history is one partition, which needs no shuffle beyond deduplication. Daily loads are partitioned by day, so
    rolling back a load does not affect other days. Lines with a missing customer or product go to separate
    ``-incomplete`` partitions, the only ones that a backfill modifies. If lines receive corrections, set ``by_month``
    to partition by order month: the build then shuffles every line, but an update rewrites only the affected months.
    A table that is already partitioned by month keeps that partitioning.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        snapshots: Snapshots = EMPTY_SNAPSHOTS,
        reject_key: Sequence[str] = FILE_POSITION,
        by_month: bool = False,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.orders = warehouse.table("silver_orders", partition_by=LOAD_DAY)
        if by_month or (
            self.orders.exists() and ORDER_MONTH in self.orders.read().columns
        ):
            self.orders = warehouse.table("silver_orders", partition_by=ORDER_MONTH)
        self.rejects = warehouse.table("silver_rejected_orders", partition_by=LOAD_DAY)
        self.resolutions = warehouse.table("silver_resolved_rejects")
        self.load_log = warehouse.table("silver_load_log")
        self.snapshots = snapshots
        self._reject_key = reject_key

    def rebuild(self, order_items: DataFrame) -> WriteCounts:
        """Overwrite the orders and rejects tables from the history, writing each key to exactly one of them.

        Previously merged daily loads become pending again. Blocked and rolled-back loads remain excluded.
        """

        def rebuild_orders() -> int:
            # Unless partitioned by month, the history spans too few partitions to justify a rebalance.
            month = (
                month_key("order_date")
                if self.orders.partition_by == ORDER_MONTH
                else None
            )
            parsed_df = order_items.withColumn(
                "order_date", parse_date_strict("order_date")
            )
            lines = self._ready_to_write(
                build_lines_for_write(order_items),
                self.laid_out,
                month,
                superset=parsed_df,
            )
            return _without_write_shuffle(self.orders).replace(lines)

        row_counts = WriteCounts(
            *run_concurrently(
                self.spark, [rebuild_orders, lambda: self.rebuild_rejects(order_items)]
            )
        )
        log.info("Built silver with %d lines and %d rejects", *row_counts)
        return row_counts

    def rebuild_rejects(self, order_items: DataFrame) -> int:
        """Overwrite the rejects and return their count. As part of :meth:`rebuild`, reset merged loads and resolutions."""
        if self.load_log.exists():
            self.load_log.replace(self.load_log.read().filter(_NOT_MERGED))
        if self.resolutions.exists():
            self.resolutions.replace(self.resolutions.read().limit(0))
        return _without_write_shuffle(self.rejects).replace(
            self._ready_to_write(get_history_rejects(order_items), _with_load_partition)
        )

    def rejects_with_status(self) -> DataFrame:
        """Return the rejects with a ``resolved`` flag marking those that have been replayed into silver."""
        rejects = self.rejects.read()
        if not self.resolutions.exists():
            return rejects.withColumn("resolved", F.lit(False))
        return rejects.join(self.resolutions.read(), list(REJECT_KEY), "left").fillna(
            False, ["resolved"]
        )

    def is_built(self) -> bool:
        """Return whether the orders and rejects tables both exist."""
        return self.orders.exists() and self.rejects.exists()

    def insert_valid(self, daily_df: DataFrame) -> int:
        """Insert the earliest valid record for each key not yet in silver. Existing lines are never updated."""
        new_lines = self.orders.missing(
            get_first_valid_lines(daily_df), LINE_KEY, key_source=daily_df
        )
        partition = (
            month_key("order_date")
            if self.orders.partition_by == ORDER_MONTH
            else _load_partition()
        )
        return _without_write_shuffle(self.orders).append(
            self._ready_to_write(new_lines, self.laid_out, partition)
        )

    def append_rejects(self, daily_df: DataFrame) -> int:
        """Append the invalid rows that are not already in the rejects table."""
        rejected_df = get_earliest_records(
            clean_lines(daily_df, DAILY_FEED).filter(INVALID_CONDITION),
            self._reject_key,
            ARRIVAL_ORDER,
        )
        if self.rejects.exists():
            existing_df = self.rejects.read().filter(F.col("feed") == DAILY_FEED)
            rejected_df = filter_new_records(
                rejected_df, existing_df, self._reject_key, key_source=daily_df
            )
        return _without_write_shuffle(self.rejects).append(
            self._ready_to_write(rejected_df, _with_load_partition, _load_partition())
        )

    def merge(self, daily_df: DataFrame) -> WriteCounts:
        """Apply a batch of daily rows to the orders and rejects tables."""
        writes = [
            lambda: self.insert_valid(daily_df),
            lambda: self.append_rejects(daily_df),
        ]
        row_counts = WriteCounts(*run_concurrently(self.spark, writes))
        log.info("Merged %d new lines and %d new rejects", *row_counts)
        return row_counts

    def catch_up(self, daily_df: DataFrame) -> WriteCounts:
        """Merge the loads missing from the load log, and log them once both writes succeed."""
        pending_df = self.pending(daily_df)
        row_counts = self.merge(pending_df)
        self.record(pending_df.withColumn("status", F.lit("merged")))
        return row_counts

    def pending(self, daily_df: DataFrame) -> DataFrame:
        """Return the rows from loads that are not yet in the load log."""
        return self._without_logged(daily_df, "true")

    def admitted(self, daily_df: DataFrame) -> DataFrame:
        """Return the rows from loads that were neither blocked nor rolled back."""
        return self._without_logged(daily_df, _NOT_MERGED)

    def record(self, loads: DataFrame) -> None:
        """Record each load's ``status`` in the load log."""
        entries = loads.select(LOAD_TIMESTAMP, "status").distinct()
        self.load_log.append(
            entries.subtract(self.load_log.read())
            if self.load_log.exists()
            else entries
        )

    def as_orders(self, lines: DataFrame, raw_df: DataFrame | None = None) -> DataFrame:
        """Enrich valid cleaned lines and conform them to the ``silver_orders`` schema."""
        return self.laid_out(self.snapshots.enrich(lines, raw_df))

    def laid_out(self, lines: DataFrame) -> DataFrame:
        """Project valid cleaned lines to the columns stored in ``silver_orders`` and add the partition column."""
        projected_df = lines.drop(
            LOAD_DAY, "rejection_reason", *(RAW_COLUMNS[name] for name in DATE_COLUMNS)
        )
        if self.orders.partition_by == ORDER_MONTH:
            return projected_df.withColumn(ORDER_MONTH, month_key("order_date"))
        missing_conditions = [
            dimension.is_lacking()
            for dimension in LATE_ARRIVING_DIMENSIONS
            if set(dimension.attributes) <= set(lines.columns)
        ]
        partition_suffix = F.when(
            reduce(or_, missing_conditions, F.lit(False)), INCOMPLETE
        )
        return projected_df.withColumn(
            LOAD_DAY, F.concat_ws("-", _load_partition(), partition_suffix)
        )

    def _ready_to_write(
        self,
        lines: DataFrame,
        apply_layout: Callable[[DataFrame], DataFrame],
        rebalance_by: Column | None = None,
        superset: DataFrame | None = None,
    ) -> DataFrame:
        """Enrich cleaned lines and apply the table layout so that the write needs no shuffle or sort.

        One shuffle, before attributes widen the rows, both repartitions the lines and joins the large dimensions. Lookup
        keys come from ``superset``, as in :func:`join_lookups`, or otherwise from a materialized copy of the lines.
        """
        large_snapshots, small_snapshots = self.snapshots.large_and_small()
        lines = apply_layout(lines).drop(LOAD_DAY, ORDER_MONTH)
        if large_snapshots.by_key:
            facts = materialize(lines) if superset is None else lines
            lines = join_lookups(
                facts,
                large_snapshots.by_key,
                (*LINE_KEY, "line_no"),
                superset,
                rebalance_by,
            )
        elif rebalance_by is not None:
            lines = (
                lines.withColumn("_partition", rebalance_by)
                .hint("rebalance", "_partition")
                .drop("_partition")
            )
        return with_unsorted_writes(apply_layout(small_snapshots.enrich(lines)))

    def _without_logged(self, daily_df: DataFrame, condition: str) -> DataFrame:
        if not self.load_log.exists():
            return daily_df
        logged_loads = measure_in_place(
            self.load_log.read().filter(condition).select(LOAD_TIMESTAMP)
        )
        return daily_df.join(
            logged_loads.broadcast_if_small(), LOAD_TIMESTAMP, "left_anti"
        )


def silver_orders_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver from the history and return its lines: the latest per key, enriched, cleaned and validated."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(
        warehouse or Warehouse.temporary(spark), Snapshots.take(feeds)
    )
    silver.rebuild(feeds[HISTORY_FEED])
    return silver.orders.read().select(*SILVER_COLUMNS)


def silver_rejected_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return the rejected history lines, each with the first validation rule it fails."""
    feeds = FeedFolder(spark, data_dir)
    silver = SilverTables(
        warehouse or Warehouse.temporary(spark), Snapshots.take(feeds)
    )
    reject_count = silver.rebuild_rejects(feeds[HISTORY_FEED])
    log.info("Stored %d rejects", reject_count)
    return silver.rejects.read().select(*SILVER_COLUMNS, "rejection_reason")


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published columns of the five silver lines with the lowest keys, as a deterministic build check.

    They are almost always among the lowest history keys, which a single-column scan finds. The full
    history is deduplicated only if too few of those are valid.
    """
    feeds = FeedFolder(spark, data_dir)
    history_df = feeds[HISTORY_FEED]

    def get_lowest_key_lines(df: DataFrame) -> DataFrame:
        return get_valid_history_lines(df).orderBy("row_id").limit(PREVIEW_ROWS)

    def get_preview_lines() -> DataFrame:
        lowest_keys = (
            history_df.select("row_id")
            .dropna()
            .orderBy("row_id")
            .limit(_PREVIEW_PROBE_ROWS)
        )
        candidates = measure(
            get_lowest_key_lines(
                history_df.filter(
                    F.col("row_id") <= lowest_keys.agg(F.max("row_id")).first()[0]
                )
            )
        )
        return (
            candidates.rows
            if candidates.count == PREVIEW_ROWS
            else materialize(get_lowest_key_lines(history_df))
        )

    snapshots, lines = run_concurrently(
        spark, [lambda: Snapshots.take(feeds), get_preview_lines]
    )
    return (
        snapshots.enrich(lines)
        .select(*SILVER_COLUMNS)
        .orderBy("row_id")
        .limit(PREVIEW_ROWS)
    )
