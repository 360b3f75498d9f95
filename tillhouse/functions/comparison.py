"""Null-safe comparison of rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_equal(left: str, right: str, columns: Iterable[str]) -> Column:
    """Return whether two aliased DataFrames or structs are equal on ``columns``; null equals only null."""
    return reduce(
        and_, (F.expr(f"{left}.`{name}` <=> {right}.`{name}`") for name in columns)
    )


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
