"""Top-N rows per group, with deduplication as the special case of one row per key.

Spark applies a limit on ``row_number`` in every map task before the shuffle, so even a heavily
skewed group shuffles only a few rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. With no keys, all rows form one group."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return get_top_n_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``."""
    return get_earliest_records(df, keys, [F.desc(name) for name in order_by])
