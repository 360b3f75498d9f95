"""Approximate reports based on sketches: bounded-size, mergeable summaries that tasks build independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.distinct import distinct_estimate, distinct_sketch
from tillhouse.plans.silver_view import SilverView, open_silver
from tillhouse.schemas import MONEY
from tillhouse.sources.warehouse import Warehouse

SALES_PERCENTILES = (25, 50, 75, 90, 99)

# A KLL sketch of this size has a normalized rank error of at most about 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def monthly_activity(silver: SilverView) -> DataFrame:
    """Return the line count and distinct-count sketches of customers and orders per region and month."""
    lines = silver.derive(the_month=month_key("order_date")).select(
        "region", "the_month", "customer_id", "order_id"
    )
    return lines.groupBy("region", "the_month").agg(
        F.count("*").alias("line_count"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("order_id").alias("orders"),
    )


def activity_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into line, customer and order counts per region for each month, year and 'all'."""
    period = F.explode(
        F.array("the_month", F.substring("the_month", 1, 4), F.lit("all"))
    )
    return (
        summaries.withColumn("period", period)
        .groupBy("region", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_estimate("customers").alias("customers"),
            distinct_estimate("orders").alias("orders"),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly sketches to a table and use them to estimate distinct customers and orders per region."""
    summary_table = (warehouse or Warehouse.temporary(spark)).table(
        "gold_monthly_activity"
    )
    summary_table.replace(monthly_activity(open_silver(spark, data_dir)))
    return activity_by_period(summary_table.read())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of line amounts per category, for setting outlier thresholds.

    Amounts are scaled losslessly to integers before sketching, so each quantile is an exact value from the input.
    """
    scale_factor = 10**MONEY.scale

    def estimate_quantile(percent: int) -> Column:
        scaled = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).cast(
            "decimal(20,0)"
        )
        return F.struct(
            F.lit(percent).alias("percent"),
            (scaled / scale_factor).cast(MONEY).alias("sales_quantile"),
        )

    sketch = F.kll_sketch_agg_bigint(
        (F.col("sales") * scale_factor).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    return (
        open_silver(spark, data_dir)
        .select("category", "sales")
        .groupBy("category")
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
        .select("*", F.inline(F.array(*map(estimate_quantile, SALES_PERCENTILES))))
        .select("category", "percent", "line_count", "sales_quantile")
    )
