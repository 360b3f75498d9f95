"""Propagate customer, product and location dimension changes to the stored silver and gold tables."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.comparison import null_safe_equal
from tillhouse.operators.joins import (
    apply_bloom_filter,
    flag_bloom_matches,
    join_lookup,
    join_lookups,
)
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.gold import GOLD_TABLES, GoldTable, union_gold_tables
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.silver import SilverTables
from tillhouse.plans.silver_view import LINE_KEY
from tillhouse.scratch import Measured, measure
from tillhouse.session import run_concurrently

_ATTRIBUTES = [name for dimension in DIMENSIONS for name in dimension.attributes]


def refresh_dimensions(silver: SilverTables) -> DataFrame:
    """Update stored lines from silver's dimension snapshots, and restate the gold groups that they move between.

    Return each affected group of the published tables with its ``lines_out`` and ``lines_in`` and its updated
    values, which are null if the group is now empty. Silver is rewritten last, and only in partitions containing a
    stale line, so a retry completes a failed refresh and a refresh with no changes writes nothing. Unchanged
    lines in those partitions are copied to the new files without a shuffle.
    """
    gold = GoldLayer(silver)
    gold.catch_up()
    silver_df = silver.orders.read()
    stale_members = _find_stale_members(silver, silver_df)
    partition = F.col(silver.orders.partition_by).cast("string")
    is_changed = F.col("before") != F.struct(*_ATTRIBUTES)
    affected_partitions = F.collect_set(F.when(is_changed, partition))
    refreshed = measure(
        _refresh_line_attributes(
            _find_stale_candidates(silver_df, stale_members), stale_members, partition
        ),
        partitions=affected_partitions,
    )
    changed = refreshed.bounding(refreshed.rows.filter(is_changed))

    def restate_table(table: GoldTable) -> DataFrame:
        entries = _entries(table, changed.rows)
        lines_out = F.count_if(F.col("line_count") < 0)
        lines_in = F.count_if(F.col("line_count") > 0)
        move_counts = measure(
            entries.groupBy("group").agg(
                lines_out.alias("lines_out"), lines_in.alias("lines_in")
            )
        )
        if move_counts.count:
            gold.totals[table].restate(
                _compute_updated_totals(table, silver_df, entries, move_counts)
            )
        return move_counts.rows

    tables = [table for table in gold.totals if set(table.columns) <= set(_ATTRIBUTES)]
    move_counts_by_table = dict(
        zip(
            tables,
            run_concurrently(
                silver.spark, (partial(restate_table, table) for table in tables)
            ),
        )
    )
    if changed.observed["partitions"]:
        gold.publish_reports()
        replace(silver.orders, gather=False).exchange(changed, changed, LINE_KEY)

    def join_stored_totals(table: GoldTable) -> DataFrame:
        totals = (
            gold.tables()[table.name]
            .withColumn("group", F.struct(*table.keys))
            .drop(*table.keys)
        )
        return (
            move_counts_by_table[table]
            .join(totals, "group", "left")
            .select("group.*", "*")
            .drop("group")
        )

    return union_gold_tables(
        {
            table.name: join_stored_totals(table)
            for table in tables
            if table in GOLD_TABLES
        }
    )


def _find_stale_members(
    silver: SilverTables, silver_df: DataFrame
) -> dict[Dimension, Measured]:
    """Find dimension ids with stale attributes in silver, with the current values in a struct named after the feed."""

    def find_stale(dimension: Dimension) -> Measured:
        stored_attributes = (
            silver_df.select(dimension.key, *dimension.attributes)
            .distinct()
            .alias("held")
        )
        joined_df = stored_attributes.join(
            silver.snapshots.by_key[dimension.key].rows.alias("now"),
            dimension.key,
            "left",
        )
        current_attributes = F.struct(
            *(f"now.{name}" for name in dimension.attributes)
        ).alias(dimension.feed)
        stale_df = joined_df.filter(
            ~null_safe_equal("held", "now", dimension.attributes)
        )
        return measure(stale_df.select(dimension.key, current_attributes).distinct())

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                silver.spark,
                (partial(find_stale, dimension) for dimension in DIMENSIONS),
            ),
        )
    )


def _find_stale_candidates(
    silver_df: DataFrame, stale_members: Mapping[Dimension, Measured]
) -> DataFrame:
    """Use Bloom filters to select lines that may reference a stale id. False positives are possible."""
    flags = {dimension: f"_stale_{dimension.feed}" for dimension in stale_members}
    for dimension, flag in flags.items():
        silver_df = flag_bloom_matches(
            silver_df, stale_members[dimension].select(dimension.key), flag
        )
    is_candidate = F.expr(" OR ".join(flags.values()))
    return silver_df.filter(is_candidate).drop(*flags.values())


def _refresh_line_attributes(
    lines: DataFrame, stale_members: Mapping[Dimension, Measured], partition: Column
) -> DataFrame:
    """Update the lines' dimension attributes, keeping the previous values in the ``before`` struct."""
    lookups = {dimension.key: members for dimension, members in stale_members.items()}
    joined_df = join_lookups(lines, lookups, LINE_KEY, gather_by=partition).withColumn(
        "before", F.struct(*_ATTRIBUTES)
    )
    current_attributes = {
        name: F.when(F.isnull(dimension.feed), F.col(name)).otherwise(
            F.col(dimension.feed)[name]
        )
        for dimension in stale_members
        for name in dimension.attributes
    }
    return joined_df.withColumns(current_attributes).drop(
        *(dimension.feed for dimension in stale_members)
    )


def _to_signed_entries(
    table: GoldTable, lines: DataFrame, sign: int, column_prefix: str = ""
) -> DataFrame:
    """Convert lines to signed entries keyed by ``group``. Wrapping the keys in a struct makes joins null-safe."""
    group = F.struct(
        *(
            F.col(column_prefix + column).alias(key)
            for key, column in zip(table.keys, table.columns)
        )
    )
    amounts = [(F.col("sales") * sign).alias("sales"), F.lit(sign).alias("line_count")]
    return lines.select(group.alias("group"), "row_id", "order_id", *amounts)


def _entries(table: GoldTable, changed_lines: DataFrame) -> DataFrame:
    """For each line that changes group, return a negative entry for the old group and a positive one for the new."""
    moved_lines = changed_lines.alias("after").filter(
        ~null_safe_equal("before", "after", table.columns)
    )
    return _to_signed_entries(table, moved_lines, -1, "before.").union(
        _to_signed_entries(table, moved_lines, 1)
    )


def _compute_updated_totals(
    table: GoldTable, silver_df: DataFrame, entries: DataFrame, move_counts: Measured
) -> DataFrame:
    """Compute the affected groups' totals with ``entries`` applied. Recomputing from silver makes this idempotent."""
    existing_entries = _to_signed_entries(table, silver_df, 1)
    groups = move_counts.select("group")
    affected_entries = join_lookup(
        (
            existing_entries
            if groups.small
            else apply_bloom_filter(existing_entries, groups)
        ),
        groups,
        ["group"],
        LINE_KEY,
        how="left_semi",
    )
    combined_df = affected_entries.unionByName(entries)
    aggregations = [F.sum(name).alias(name) for name in ("sales", "line_count")]
    if table.counts_orders:
        combined_df = combined_df.groupBy("group", "order_id").agg(*aggregations)
        aggregations.append(
            F.count(F.when(F.col("line_count") > 0, F.col("order_id"))).alias("orders")
        )
    return (
        combined_df.groupBy("group")
        .agg(*aggregations)
        .select("group.*", "*")
        .drop("group")
    )
