"""Helpers for filtering a feed by load. A load is the set of rows that share one ``ingestion_timestamp``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_TIMESTAMP = "ingestion_timestamp"

# Partition column for incrementally loaded tables.
LOAD_DAY = "load_day"


def load_time_literal(load_time: datetime | None) -> Column:
    """Return ``load_time`` as a ``timestamp_ntz`` literal, avoiding time zone conversion."""
    return F.lit(load_time and load_time.isoformat()).cast("timestamp_ntz")


def load_day(load_time: Column) -> Column:
    """Return a daily load's partition value, such as ``loaded-2025-01-02``. Values sort by date, after ``history``."""
    return F.concat(F.lit("loaded-"), load_time.cast("date").cast("string"))


def filter_loaded_since(df: DataFrame, load_time: datetime | None) -> DataFrame:
    """Return daily rows loaded at or after ``load_time``, pruning earlier partitions. None matches no rows."""
    pruned_df = (
        df.filter(F.col(LOAD_DAY) >= load_day(load_time_literal(load_time)))
        if LOAD_DAY in df.columns
        else df
    )
    return pruned_df.filter(F.col(LOAD_TIMESTAMP) >= load_time_literal(load_time))


def filter_by_load(df: DataFrame, load_time: datetime | None) -> DataFrame:
    """Return the rows loaded at ``load_time``. None matches no rows."""
    return df.filter(F.col(LOAD_TIMESTAMP) == load_time_literal(load_time))


def get_nth_load_time(df: DataFrame, n: int) -> datetime | None:
    """Return the nth load timestamp (1-based), the latest if there are fewer than ``n``, or None if there are none."""
    earliest_loads = (
        df.select(LOAD_TIMESTAMP).distinct().orderBy(LOAD_TIMESTAMP).limit(n)
    )
    return earliest_loads.select(F.max(LOAD_TIMESTAMP)).first()[0]
