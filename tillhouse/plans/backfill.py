"""Late-arriving dimensions: backfill order lines that reached silver before their customer or product."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookups
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.dimensions import LATE_ARRIVING_DIMENSIONS, Dimension
from tillhouse.plans.loads import LOAD_TIMESTAMP, LOAD_DAY
from tillhouse.plans.silver import INCOMPLETE, SilverTables
from tillhouse.plans.silver_view import LINE_KEY, build_lines_for_write
from tillhouse.scratch import Measured, materialize, measure
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FeedFolder, Feeds
from tillhouse.sources.warehouse import Warehouse

DatedSnapshots = Mapping[Dimension, Measured]


def build_dated_snapshots(spark: SparkSession, feeds: Feeds) -> DatedSnapshots:
    """Snapshot each dimension as its ids and a struct, named after the feed, of current attributes and ``first_load``."""

    def build_snapshot(dim: Dimension) -> Measured:
        first_loads_df = (
            feeds[dim.feed]
            .groupBy(dim.key)
            .agg(F.min(LOAD_TIMESTAMP).alias("first_load"))
        )
        member_struct = F.struct("first_load", *dim.attributes).alias(dim.feed)
        return measure(
            dim.current(feeds)
            .join(first_loads_df, dim.key)
            .select(dim.key, member_struct)
        )

    return dict(
        zip(
            LATE_ARRIVING_DIMENSIONS,
            run_concurrently(
                spark,
                (partial(build_snapshot, dim) for dim in LATE_ARRIVING_DIMENSIONS),
            ),
        )
    )


def _join_snapshots(
    lines_df: DataFrame, snapshots: DatedSnapshots, raw_df: DataFrame
) -> DataFrame:
    return join_lookups(
        lines_df,
        {dim.key: snapshot for dim, snapshot in snapshots.items()},
        LINE_KEY,
        raw_df,
    )


def _is_late_arriving(dim: Dimension) -> Column:
    return F.col(dim.feed)["first_load"] > F.col(LOAD_TIMESTAMP)


def _has_attributes(dimension: Dimension) -> Column:
    return F.coalesce(
        *(F.col(dimension.feed)[name] for name in dimension.attributes)
    ).isNotNull()


def enrich_as_of_load(
    lines_df: DataFrame, snapshots: DatedSnapshots, raw_df: DataFrame
) -> DataFrame:
    """Enrich each line with attributes of the ids known at its load time. All lines must derive from ``raw_df``."""
    known_attributes = {
        name: F.when(~_is_late_arriving(dim), F.col(dim.feed)[name])
        for dim in snapshots
        for name in dim.attributes
    }
    return (
        _join_snapshots(lines_df, snapshots, raw_df)
        .withColumns(known_attributes)
        .drop(*(dim.feed for dim in snapshots))
    )


def backfill(silver: SilverTables, snapshots: DatedSnapshots) -> DataFrame:
    """Backfill ``silver_orders`` lines whose dimension records have arrived. Return one row per line and dimension filled.

    Unless silver is partitioned by month, only the partitions holding incomplete lines are read or written.
    """
    lines_df = silver.orders.read()
    if silver.orders.partition_by == LOAD_DAY:
        lines_df = lines_df.filter(F.col(LOAD_DAY).endswith(INCOMPLETE))
    incomplete_df = lines_df.filter(
        reduce(or_, (dim.is_lacking() for dim in snapshots))
    )
    resolved_members = {
        dim.feed: F.when(
            dim.is_lacking() & (_is_late_arriving(dim) | _has_attributes(dim)),
            F.col(dim.feed),
        )
        for dim in snapshots
    }
    matched_df = (
        _join_snapshots(incomplete_df, snapshots, incomplete_df)
        .withColumns(resolved_members)
        .dropna("all", subset=list(resolved_members))
    )
    filled_attributes = {
        name: F.coalesce(name, F.col(dim.feed)[name])
        for dim in snapshots
        for name in dim.attributes
    }
    updated_df = materialize(matched_df.withColumns(filled_attributes))
    silver.orders.upsert(
        updated_df.filter(reduce(or_, map(_has_attributes, snapshots))), LINE_KEY
    )

    report_dfs = (
        updated_df.filter(F.col(dim.feed).isNotNull()).select(
            "row_id",
            F.lit(dim.feed).alias("dimension"),
            F.col(dim.key).alias("dimension_id"),
            F.col(f"{dim.feed}.first_load").alias("resolved_at"),
            F.col(LATE_ARRIVING_DIMENSIONS[dim]).alias("filled_name"),
        )
        for dim in snapshots
    )
    return reduce(DataFrame.unionByName, report_dfs)


def late_dimension_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver as of each line's load time, then backfill late-arriving customers and products."""
    feeds = FeedFolder(spark, data_dir)
    snapshots = build_dated_snapshots(spark, feeds)
    silver = SilverTables(warehouse or Warehouse.temporary(spark))
    history_df = feeds[HISTORY_FEED]
    daily_df = feeds[DAILY_FEED]
    lines_df = enrich_as_of_load(
        build_lines_for_write(history_df, daily_df),
        snapshots,
        history_df.unionByName(daily_df),
    )
    replace(silver.orders, gather=False).replace(silver.laid_out(lines_df))
    return backfill(silver, snapshots)
