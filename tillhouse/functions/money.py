"""Monetary expressions. Amounts are aggregated as exact decimals and rounded once, for presentation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Round an exact amount to two decimal places, half away from zero, and cast it to double."""
    return F.round(amount, 2).cast("double")


def revenue(sales: Column | str = "sales") -> Column:
    """Round an exact sales total and alias it as a report's ``revenue`` column."""
    return to_cents(sales).alias("revenue")
