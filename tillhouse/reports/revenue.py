"""Standard revenue reports: top products, top region and the monthly trend.

Ties are broken by name, nulls first, so that rankings are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, month_start
from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.sequences import in_short_sequence
from tillhouse.plans.gold import revenue_by
from tillhouse.plans.silver_view import SilverView, open_silver


def best_products(silver: SilverView, count: int = 5) -> DataFrame:
    """Return the top ``count`` product names by revenue. Product IDs that share a name are aggregated together."""
    ranked = get_top_n_per_group(
        revenue_by(silver, "product_name"),
        [],
        [F.desc("revenue"), "product_name"],
        count,
    )
    return ranked.select("position", "product_name", "revenue")


def best_region(silver: SilverView) -> DataFrame:
    """Return the region with the highest revenue, or no rows if silver is empty."""
    return revenue_by(silver, "region").orderBy(F.desc("revenue"), "region").limit(1)


def rank_best_sellers(
    totals: DataFrame, group_keys: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` product names per group, ranked by unrounded ``sales`` totals."""
    ranked = get_top_n_per_group(
        totals, group_keys, [F.desc("sales"), "product_name"], count
    )
    return ranked.select(*group_keys, "position", "product_name", revenue())


def best_product_per_region(silver: SilverView) -> DataFrame:
    """Return each region's best-selling product name, ordered by revenue descending."""
    top_products = rank_best_sellers(
        silver.totals("region", "product_name"), ["region"], 1
    )
    return top_products.drop("position").orderBy(F.desc("revenue"), "region")


def monthly_sales(silver: SilverView, *group_keys: str) -> DataFrame:
    """Return unrounded monthly ``sales``, ``running_sales`` and ``previous_sales`` (the previous month with data).

    Lines are pre-aggregated, so each window partition has one row per month regardless of input size.
    """
    monthly_totals = silver.derive(month=month_start("order_date")).totals(
        *group_keys, "month"
    )
    sales = F.col("sales")
    return in_short_sequence(
        monthly_totals,
        group_keys,
        ["month"],
        {"running_sales": sales},
        {"previous_sales": sales},
    )


def monthly_trend(silver: SilverView) -> DataFrame:
    """Compare monthly revenue to the previous month with data. Changes and totals are computed before rounding."""
    trend = monthly_sales(silver).select(
        month_key("month").alias("the_month"),
        to_cents("sales").alias("monthly_revenue"),
        to_cents("previous_sales").alias("previous_month_revenue"),
        to_cents(F.col("sales") - F.col("previous_sales")).alias("month_change"),
        to_cents("running_sales").alias("running_total"),
    )
    return trend.orderBy("the_month")


def top_five_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five product names with the highest revenue."""
    return best_products(open_silver(spark, data_dir))


def top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region with the highest revenue."""
    return best_region(open_silver(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per order month with the previous month's revenue, the change and a running total."""
    return monthly_trend(open_silver(spark, data_dir))


def top_product_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling product name of each region."""
    return best_product_per_region(open_silver(spark, data_dir))
