"""Approximate distinct counts from HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers: at most about 16 KB per sketch and a standard error of 0.6%.
_LOG_REGISTERS = 15


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a sketch. Values are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
