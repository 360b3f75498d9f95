"""Deduplication and merge rules for silver order lines, and the view that reports query.

Silver has one row per ``row_id``. The history feed is deduplicated to the latest record, and if that
record is invalid the key is rejected even when an older record was valid. Daily loads are
insert-only, so the daily feed is deduplicated to the earliest valid record.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    flag_bloom_matches,
    measure_keys,
    prefilter_by_keys,
)
from tillhouse.operators.ranking import get_earliest_records, get_latest_records
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    HISTORY_FEED,
    INVALID_CONDITION,
    VALID_CONDITION,
    clean_lines,
)
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, Snapshots
from tillhouse.schemas import ARRIVAL_ORDER
from tillhouse.scratch import materialize, measure
from tillhouse.session import get_broadcast_limit
from tillhouse.sources.feeds import FeedFolder, Feeds
from tillhouse.sources.folders import exists

LINE_KEY = ("row_id",)

_KEY_BYTES = 8


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``row_id``, regardless of validity."""
    return get_latest_records(
        lines_df.filter("row_id IS NOT NULL"), LINE_KEY, ARRIVAL_ORDER
    )


def get_valid_history_lines(order_items: DataFrame) -> DataFrame:
    """Clean the history feed, deduplicate to the latest record per key, and keep the valid lines."""
    return get_latest_lines(clean_lines(order_items, HISTORY_FEED)).filter(
        VALID_CONDITION
    )


def get_history_rejects(order_items: DataFrame) -> DataFrame:
    """Return rejected history lines: latest records that are invalid, and all rows with a null key.

    Only the few invalid rows are shuffled with all columns. Checking for a newer record needs just
    the key and arrival order columns.
    """
    invalid_df = materialize(
        clean_lines(order_items, HISTORY_FEED).filter(INVALID_CONDITION)
    )
    candidates_df = prefilter_by_keys(
        order_items.select("row_id", *ARRIVAL_ORDER), measure_keys(invalid_df, LINE_KEY)
    )
    last_arrivals_df = get_latest_lines(candidates_df).select(
        "row_id", F.struct(*ARRIVAL_ORDER).alias("last_arrival")
    )
    rejects_df = (
        get_latest_lines(invalid_df)
        .join(last_arrivals_df, "row_id")
        .filter(F.struct(*ARRIVAL_ORDER) >= F.col("last_arrival"))
    )
    return rejects_df.drop("last_arrival").unionByName(
        invalid_df.filter("row_id IS NULL")
    )


def get_first_valid_lines(daily_items: DataFrame) -> DataFrame:
    """Clean the daily feed and return the earliest valid record for each key."""
    return get_earliest_records(
        clean_lines(daily_items, DAILY_FEED).filter(VALID_CONDITION),
        LINE_KEY,
        ARRIVAL_ORDER,
    )


def build_merged_lines(order_items: DataFrame, daily_items: DataFrame) -> DataFrame:
    """Return the silver lines after merging all daily loads into the history, without persisting anything.

    Each feed is shuffled once by ``row_id``, pruned to the columns that the caller uses
    downstream. The join reuses that partitioning and sort order.
    """
    history_df = get_valid_history_lines(order_items)
    daily_df = get_first_valid_lines(daily_items)
    joined_df = history_df.alias("history").join(
        daily_df.alias("daily"), F.expr("history.row_id = daily.row_id"), "full"
    )
    return joined_df.selectExpr(
        *(
            f"if(history.row_id IS NULL, daily.{name}, history.{name}) AS {name}"
            for name in history_df.columns
        )
    )


def build_lines_for_write(
    order_items: DataFrame, daily_items: DataFrame | None = None
) -> DataFrame:
    """Build the silver lines, optimized for callers that need every column.

    Equivalent to :func:`get_valid_history_lines`, or to :func:`build_merged_lines` if ``daily_items`` is given.

    Rows with a unique key need no deduplication. When the keys alone exceed the broadcast limit, they are
    counted first so that only rows with a potentially duplicate key are shuffled. For a smaller history,
    the savings do not justify the two extra scans.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            get_valid_history_lines(df)
            if daily_items is None
            else build_merged_lines(df, daily_items)
        )

    if order_items.count() * _KEY_BYTES <= get_broadcast_limit(
        order_items.sparkSession
    ):
        return deduplicate(order_items)
    keys_df = order_items.select(*LINE_KEY)
    if daily_items is not None:
        keys_df = keys_df.union(daily_items.select(*LINE_KEY))
    duplicate_keys = measure(
        keys_df.dropna().groupBy(*LINE_KEY).count().filter("count > 1").drop("count")
    )
    flagged_df = flag_bloom_matches(order_items, duplicate_keys, "_contested")
    unique_df, candidates_df = (
        flagged_df.filter(condition).drop("_contested")
        for condition in ("NOT _contested", "_contested")
    )
    return (
        clean_lines(unique_df, HISTORY_FEED)
        .filter(VALID_CONDITION)
        .unionByName(deduplicate(candidates_df))
    )


@dataclass(frozen=True)
class SilverView:
    """A view of the silver lines that joins dimension attributes only when a report requests them.

    A stored ``silver_orders`` table already includes the attributes, so it needs no joins and
    ``feeds`` can be omitted.
    """

    lines: DataFrame
    feeds: Feeds | None = None

    @classmethod
    def of_feeds(cls, feeds: Feeds) -> "SilverView":
        """Build the view from the history feed and all daily loads."""
        return cls(build_merged_lines(feeds[HISTORY_FEED], feeds[DAILY_FEED]), feeds)

    def derive(self, **columns: Column) -> "SilverView":
        """Return a copy of the view with additional columns derived from the line columns."""
        return replace(self, lines=self.lines.withColumns(columns))

    def by_daily_load(self) -> "SilverView":
        """Return a view with a null ingestion timestamp on history lines, grouping them before all daily loads."""
        return self.derive(
            ingestion_timestamp=F.when(
                F.col("feed") == DAILY_FEED, F.col("ingestion_timestamp")
            )
        )

    def select(self, *columns: str) -> DataFrame:
        """Return one row per line with the requested line columns and dimension attributes."""
        return self._enriched(self._dimensions_for(columns)).select(*columns)

    def totals(self, *group_cols: str, **measures: Column) -> DataFrame:
        """Compute exact sums of ``sales``, ``line_count`` and ``measures``, grouped by line columns and attributes.

        Lines are pre-aggregated by join key before the largest dimension is joined, which reduces
        the join input and avoids skew from hot keys.
        """
        lines_per_row = (
            F.col("line_count") if "line_count" in self.lines.columns else F.lit(1)
        )
        measures = {"sales": F.col("sales"), "line_count": lines_per_row, **measures}
        agg_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
        dimensions = self._dimensions_for(group_cols)
        if not dimensions:
            return self.lines.groupBy(*group_cols).agg(*agg_exprs)
        largest_dim, *other_dims = dimensions
        pre_agg_cols = dict.fromkeys(
            largest_dim.key if name in largest_dim.attributes else name
            for name in group_cols
        )
        pre_agg_df = self._enriched(other_dims).groupBy(*pre_agg_cols).agg(*agg_exprs)
        enriched_df = pre_agg_df.join(
            largest_dim.current(self.feeds), largest_dim.key, "left"
        )
        return enriched_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def summed_by_each(self, *columns: str) -> dict[str, "SilverView"]:
        """Map each given line column to a view of totals grouped by that column, all computed in one pass."""
        agg_exprs = [F.sum("sales").alias("sales"), F.count("*").alias("line_count")]
        grouped_by = F.coalesce(
            *(F.when(F.grouping(name) == 0, name) for name in columns)
        ).alias("grouped_by")
        totals_df = materialize(
            self.lines.groupingSets([[name] for name in columns], *columns).agg(
                grouped_by, *agg_exprs
            )
        )
        return {
            name: replace(
                self,
                lines=totals_df.filter(F.col("grouped_by") == name).select(
                    name, "sales", "line_count"
                ),
            )
            for name in columns
        }

    def _dimensions_for(self, columns: Sequence[str]) -> list[Dimension]:
        missing_cols = set(columns) - set(self.lines.columns)
        return [
            dimension.only(missing_cols)
            for dimension in DIMENSIONS
            if missing_cols.intersection(dimension.attributes)
        ]

    def _enriched(self, dimensions: Sequence[Dimension]) -> DataFrame:
        if not dimensions:
            return self.lines
        snapshots = Snapshots(
            {dimension.key: dimension.bounded(self.feeds) for dimension in dimensions}
        )
        return snapshots.enrich(
            self.lines,
            raw_rows=self.feeds[HISTORY_FEED].unionByName(self.feeds[DAILY_FEED]),
        )


def open_silver(spark: SparkSession, data_dir: str) -> SilverView:
    """Return a view of the ``silver_orders`` table in ``data_dir``, or build it from the feeds if the table is missing."""
    feeds = FeedFolder(spark, data_dir)
    silver_path = f"{data_dir}/silver_orders"
    return (
        SilverView(spark.read.parquet(silver_path), feeds)
        if exists(spark, silver_path)
        else SilverView.of_feeds(feeds)
    )
