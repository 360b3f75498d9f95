"""Reports on the time between order and shipment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents
from tillhouse.plans.silver_view import open_silver


def _delay_percentile(percentile: int) -> Column:
    return F.min(
        F.when(
            F.col("lines_so_far") * 100 >= F.col("all_lines") * percentile,
            F.col("delay"),
        )
    )


def shipping_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping delay statistics per ship mode and region, including the exact median and 95th percentile.

    Delays are whole days, so exact percentiles can be computed from a histogram.
    """
    keys = ["ship_mode", "region"]
    silver = open_silver(spark, data_dir).derive(
        delay=F.datediff("ship_date", "order_date")
    )
    histogram = (
        silver.select(*keys, "delay")
        .groupBy(*keys, "delay")
        .agg(F.count("*").alias("lines"))
    )
    window = Window.partitionBy(*keys)
    counts = {
        "all_lines": F.sum("lines").over(window),
        "lines_so_far": F.sum("lines").over(window.orderBy("delay")),
    }
    return (
        histogram.withColumns(counts)
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum(F.col("lines") * F.col("delay")) / F.sum("lines")).alias(
                "mean_days"
            ),
            _delay_percentile(50).alias("median_days"),
            _delay_percentile(95).alias("p95_days"),
            F.max("delay").alias("max_days"),
        )
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, units and value of ordered but unshipped lines per region and day.

    A line enters the backlog on its order date and leaves it on its ship date. The backlog is the running
    sum of these deltas, which avoids exploding each line into one row per open day.
    """
    lines = open_silver(spark, data_dir).select(
        "region", "order_date", "ship_date", "quantity", "sales"
    )
    events = lines.selectExpr(
        "*", "stack(2, order_date, 1L, ship_date, -1L) AS (day, sign)"
    )
    metrics = {
        "open_lines": "sign",
        "open_units": "sign * quantity",
        "open_sales": "if(sign > 0, sales, -sales)",
    }
    deltas = events.groupBy("region", "day").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )

    window = Window.partitionBy("region").orderBy("day")
    backlog = deltas.withColumns(
        {
            "next_change": F.lead("day").over(window),
            **{name: F.sum(name).over(window) for name in metrics},
        }
    )
    return backlog.filter("open_lines > 0").select(
        "region",
        F.explode(F.sequence("day", F.date_sub("next_change", 1))).alias("date"),
        "open_lines",
        "open_units",
        to_cents("open_sales").alias("open_value"),
    )
