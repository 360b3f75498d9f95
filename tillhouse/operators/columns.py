"""Helpers for evaluating expensive column expressions once per row and for tuning partition counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import estimate_partition_count

_MIN_ROWS_PER_TASK = 20_000


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the expressions, once per reference. It does not
    do so through a generator, so the values are produced by a single-row generator. Filters on other
    columns are still pushed down to the scan.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    generator = F.inline(
        F.array(
            F.struct(*(expr.alias(temp_names[name]) for name, expr in columns.items()))
        )
    )
    output_names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", generator).selectExpr(
        *(f"`{temp_names.get(name, name)}` AS `{name}`" for name in output_names)
    )


def ensure_min_parallelism(df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance ``df`` if it has fewer partitions than there are cores. Otherwise return it without a shuffle.

    Rows are partitioned by the ``spread_by`` columns, or by all columns if none are given.
    """
    needs_rebalance = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance", *(spread_by or df.columns)) if needs_rebalance else df


def coalesce_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` to a partition count suited to about ``row_count`` rows, to avoid writing many small files."""
    return df.coalesce(
        min(
            estimate_partition_count(df.sparkSession, row_count),
            1 + row_count // _MIN_ROWS_PER_TASK,
        )
    )
