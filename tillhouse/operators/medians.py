"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import in_sequence
from tillhouse.scratch import measure


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``size`` and ``median``, the smallest value with at least half the rows at or below it.

    Spark's built-in ``median`` collects a group's values in a single task. This uses a cumulative histogram
    distributed across tasks instead. Rows with a null key or value are excluded.
    """
    histogram = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    cumulative_counts = in_sequence(
        histogram, keys, [value_col], totals={"no_greater": F.col("equal")}
    )
    group_sizes = measure(
        cumulative_counts.groupBy(*keys).agg(F.sum("equal").alias("size"))
    )
    upper_half = join_lookup(
        cumulative_counts, group_sizes, keys, spread_by=[value_col], how="inner"
    ).filter("2 * no_greater >= size")
    return upper_half.groupBy(*keys, "size").agg(F.min(value_col).alias("median"))
