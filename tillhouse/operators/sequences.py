"""Running totals and lag values over groups of any size.

A window function sorts each group in one task, which fails for a global ranking or a hot key.
``in_sequence`` computes the same results using range partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.comparison import null_safe_equal
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_latest_records
from tillhouse.scratch import materialize, measure

NamedColumns = Mapping[str, Column]

# Approximate row count at which a group is considered too large for a single task.
LONG_GROUP_ROWS = 10_000

_SAMPLED_ROWS_PER_LONG_GROUP = 50


def _with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def in_short_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: NamedColumns | None = None,
    previous: NamedColumns | None = None,
) -> DataFrame:
    """Add running sums of ``totals`` and lag values of ``previous`` within each group.

    Each group is processed by one task, so use this only for bounded groups, such as one row per day.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    sums = {
        name: F.sum(value).over(_with_cumulative_frame(window))
        for name, value in (totals or {}).items()
    }
    lags = {name: F.lag(value).over(window) for name, value in (previous or {}).items()}
    return rows.withColumns({**sums, **lags})


def in_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: NamedColumns | None = None,
    previous: NamedColumns | None = None,
) -> DataFrame:
    """Like :func:`in_short_sequence`, for groups that may be too large for one task.

    Rows are range-partitioned evenly and the window is applied within each partition. Only the last
    group of a partition can continue into the next, so one row per partition holds all the state that
    later partitions need. Summed values must not be null, and output column names must not already exist.
    """
    totals, previous = totals or {}, previous or {}
    window_keys = ["_slice", *keys]
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    window = Window.partitionBy(*window_keys).orderBy(*order_by)
    boundary_flags = {
        "_opens": F.lag("_slice").over(window).isNull(),
        "_closes": F.lead("_slice").over(window).isNull(),
    }
    partial_df = materialize(
        in_short_sequence(
            partitioned_df, window_keys, order_by, totals, previous
        ).withColumns(boundary_flags)
    )

    partition_ends_df = get_latest_records(
        partial_df.filter("_closes"), ["_slice"], window_keys
    )
    group_window = _with_cumulative_frame(Window.partitionBy(*keys).orderBy("_slice"))
    carryover_df = partition_ends_df.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice"),
        *keys,
        *(F.sum(name).over(group_window).alias(name) for name in totals),
        *(value.alias(name) for name, value in previous.items()),
    ).withColumnRenamed("_next_slice", "_slice")

    joined_df = partial_df.alias("own").join(
        F.broadcast(carryover_df).alias("carry"),
        null_safe_equal("own", "carry", window_keys),
        "left",
    )
    return joined_df.selectExpr(
        *(f"own.`{name}`" for name in rows.columns),
        *(f"own.{name} + coalesce(carry.{name}, 0) AS {name}" for name in totals),
        *(f"if(own._opens, carry.{name}, own.{name}) AS {name}" for name in previous),
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough for :func:`in_short_sequence` and large groups (None if there are none).

    Group sizes are estimated from a sample, but a group is never split between the two results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_LONG_GROUP / LONG_GROUP_ROWS)
    hashed_df = rows.withColumn("_group", F.xxhash64(*keys))
    sample_counts_df = (
        hashed_df.select("_group").sample(fraction, seed=1).groupBy("_group").count()
    )
    large_groups = measure(
        sample_counts_df.filter(F.col("count") >= LONG_GROUP_ROWS * fraction).select(
            "_group"
        )
    )
    if not large_groups.count:
        return rows, None
    small_df, large_df = (
        join_lookup(hashed_df, large_groups, ["_group"], spread_by, how)
        for how in ("left_anti", "left_semi")
    )
    return small_df.drop("_group"), large_df.drop("_group")
