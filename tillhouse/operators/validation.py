"""Rule-based validation that tags rows instead of filtering them, so that none are silently dropped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.comparison import matched_condition_names
from tillhouse.functions.text import sql_text


class DuplicateKeyError(ValueError):
    """Raised when a table violates its unique key constraint."""


@dataclass(frozen=True)
class Rule:
    """A named validation rule. A row fails if the SQL predicate ``broken_when`` is true; null counts as passing."""

    name: str
    broken_when: str


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row fails, or null if all pass."""
    branches = " ".join(
        f"WHEN {rule.broken_when} THEN {sql_text(rule.name)}" for rule in rules
    )
    return F.expr(f"CASE {branches} END")


def all_failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of all rules that a row fails, or an empty string if all pass."""
    return matched_condition_names(
        {rule.name: F.expr(rule.broken_when) for rule in rules}
    )


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``total_rows`` and ``distinct_keys``, which are equal if no key is null or duplicated."""
    return df.agg(
        F.count("*").alias("total_rows"), F.count_distinct(key).alias("distinct_keys")
    )


def require_unique(df: DataFrame, key: str, table_name: str) -> int:
    """Raise :class:`DuplicateKeyError` if any key is null or duplicated; otherwise return the row count."""
    total_rows, distinct_keys = count_keys(df, key).first()
    if total_rows != distinct_keys:
        raise DuplicateKeyError(
            f"{table_name} has {total_rows} rows but {distinct_keys} distinct values of {key}"
        )
    return total_rows
