"""Reports by product and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, month_start
from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import in_sequence
from tillhouse.plans.silver_view import SilverView, open_silver
from tillhouse.reports.revenue import rank_best_sellers
from tillhouse.scratch import materialize, measure

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

MOVING_AVERAGE_DAYS = (7, 28)
MONTHLY_TOP_N = 3


def daily_category_sales(silver: SilverView) -> DataFrame:
    """Return unrounded ``sales`` per ``category`` and ``date``, zero-filling gaps between the first and last order."""
    totals = materialize(
        silver.derive(date=F.col("order_date"))
        .totals("category", "date")
        .drop("line_count")
    )
    date_range = totals.select(F.sequence(F.min("date"), F.max("date"))).scalar()
    date_spine = (
        totals.select("category")
        .distinct()
        .select("category", F.explode(date_range), F.lit(0))
    )
    return (
        totals.union(date_spine)
        .groupBy("category", "date")
        .agg(F.sum("sales").alias("sales"))
    )


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category with 7-day and 28-day moving averages."""
    window = Window.partitionBy("category").orderBy("date")
    averages = (
        F.avg(F.col("sales").cast("double"))
        .over(window.rowsBetween(1 - days, 0))
        .alias(f"average_{days}")
        for days in MOVING_AVERAGE_DAYS
    )
    return daily_category_sales(open_silver(spark, data_dir)).select(
        "category", "date", revenue(), *averages
    )


def top_products_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three best-selling product names per category and month, with their rank in the previous month.

    The previous rank is one plus the number of names ranked higher. Computing it as a count avoids sorting
    all the products in a category.
    """
    silver = open_silver(spark, data_dir).derive(month=month_start("order_date"))
    totals = materialize(silver.totals("month", "category", "product_name"))
    top_products = materialize(
        rank_best_sellers(totals, ["month", "category"], MONTHLY_TOP_N)
    )

    # Struct join keys make the joins null-safe on category and product name.
    join_keys = {
        "shelf": F.struct("month", "category"),
        "product": F.struct("product_name"),
    }
    previous_totals = totals.withColumn("month", F.add_months("month", 1)).withColumns(
        join_keys
    )
    sort_key = F.struct((-F.col("sales")).alias("shortfall"), "product_name")
    top_products = top_products.withColumns(join_keys)
    previous_lookup = previous_totals.join(
        top_products.select(*join_keys, "position"), list(join_keys)
    )
    previous_lookup = measure(
        previous_lookup.select("shelf", "position", sort_key.alias("former_standing"))
    )
    previous_ranks = (
        join_lookup(
            previous_totals,
            previous_lookup,
            ["shelf"],
            spread_by=["product_name"],
            how="inner",
        )
        .groupBy("shelf", "position")
        .agg(
            F.count_if(sort_key <= F.col("former_standing"))
            .cast("int")
            .alias("previous_position")
        )
    )
    return top_products.join(previous_ranks, ["shelf", "position"], "left").select(
        month_key("month").alias("the_month"),
        "category",
        "position",
        "product_name",
        "revenue",
        "previous_position",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A (first 80% of cumulative revenue), B (next 15%) or C."""
    totals = (
        open_silver(spark, data_dir)
        .totals("product_id")
        .filter("product_id IS NOT NULL")
    )
    running_totals = {"position": F.lit(1), "running_sales": F.col("sales")}
    ranked = in_sequence(
        totals, [], [F.desc("sales"), "product_id"], totals=running_totals
    )
    total_sales = ranked.select(F.sum("sales")).scalar()
    preceding_sales = F.col("running_sales") - F.col("sales")
    classes = (
        F.when(preceding_sales * 100 < total_sales * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        "position",
        revenue(),
        to_cents("running_sales").alias("running_total"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit, margin and loss-making lines per category and 10-percentage-point discount band."""
    totals = (
        open_silver(spark, data_dir)
        .derive(discount_band=F.floor(F.col("discount") * 10).cast("long") * 10)
        .totals(
            "category",
            "discount_band",
            loss_lines=F.expr("if(profit < 0, 1, 0)"),
            known_profit=F.col("profit"),
            sales_with_profit=F.expr("if(profit IS NULL, NULL, sales)"),
        )
    )
    return totals.select(
        "category",
        "discount_band",
        "line_count",
        "loss_lines",
        revenue(),
        to_cents("known_profit").alias("profit"),
        F.try_divide(F.col("known_profit").cast("double"), "sales_with_profit").alias(
            "margin"
        ),
    )
