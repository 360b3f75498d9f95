"""Data quality checks for silver orders: duplicate lines, order header mismatches and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.medians import compute_lower_median
from tillhouse.operators.ranking import get_latest_records
from tillhouse.plans.silver_view import LINE_KEY, SilverView, open_silver
from tillhouse.schemas import ARRIVAL_ORDER
from tillhouse.scratch import materialize, measure
from tillhouse.sources.feeds import FeedFolder

# A price this many times above or below the product's median suggests a misplaced decimal point.
PRICE_FACTOR = 10

# Minimum number of lines a product needs for its median price to be meaningful.
PRICE_MIN_LINES = 5


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver lines duplicated under different keys, and the amount by which they overstate revenue."""
    business_key = ["order_id", "product_id", "order_date", "quantity", "sales"]
    groups = (
        open_silver(spark, data_dir)
        .lines.dropna(subset=["order_id", "product_id"])
        .groupBy(*business_key)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
    )
    excess_revenue = to_cents(F.col("sales") * (F.col("copies") - 1)).alias(
        "excess_revenue"
    )
    return groups.filter("copies > 1").select(
        "first_row_id", "last_row_id", *business_key, "copies", excess_revenue
    )


def order_header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's latest header with its silver lines: 'ok', 'mismatch', 'no_header' or 'no_lines'.

    Lines and headers are grouped by the compared columns, and a line matches if its group contains the header.
    This uses two partial aggregations and no join, so large orders do not cause skew.
    """
    feeds = FeedFolder(spark, data_dir)
    match_columns = ["order_id", "customer_id", "location_id", "order_date"]
    silver = SilverView.of_feeds(feeds).derive(order_date=F.col("raw_order_date"))
    lines = silver.lines.selectExpr(
        *match_columns, "sales", "1 AS lines", "false AS header"
    )
    headers = get_latest_records(
        feeds["order_headers"], ["order_id"], ARRIVAL_ORDER
    ).selectExpr(*match_columns, "0", "0", "true")
    orders = (
        lines.union(headers)
        .filter("order_id IS NOT NULL")
        .groupBy(*match_columns)
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("lines").alias("lines"),
            F.max("header").alias("header"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("lines").alias("line_count"),
            F.expr("if(max(header), sum(if(header, 0, lines)), 0)").alias(
                "disagreeing_lines"
            ),
            F.max("header").alias("has_header"),
        )
    )
    status = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("disagreeing_lines") > 0, "mismatch")
        .otherwise("ok")
    )
    return orders.select(
        "order_id", status.alias("status"), "line_count", "disagreeing_lines", revenue()
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver lines priced more than 10x above or below their product's median, which validation does not catch.

    The unit price is computed before discount. A null discount is treated as zero, as is a discount of 1 or more,
    which cannot be reversed. ``excess_sales`` is the line's sales minus the value of the same units at the median
    price; it is negative for an underpriced line.
    """
    lines = open_silver(spark, data_dir).lines.filter("product_id IS NOT NULL")
    paid_units = F.col("quantity") * (
        1 - F.expr("double(if(discount < 1, discount, 0))")
    )
    priced_lines = materialize(
        lines.select("row_id", "product_id", "sales", paid_units.alias("paid_units"))
    )
    priced_lines = priced_lines.withColumn(
        "unit_price", F.col("sales") / F.col("paid_units")
    )
    medians = compute_lower_median(priced_lines, ["product_id"], "unit_price").filter(
        f"size >= {PRICE_MIN_LINES}"
    )
    median_lookup = measure(medians.selectExpr("product_id", "median AS median_price"))
    is_outlier = f"unit_price > median_price * {PRICE_FACTOR} OR unit_price * {PRICE_FACTOR} < median_price"
    outliers = join_lookup(
        priced_lines, median_lookup, ["product_id"], LINE_KEY, how="inner"
    ).filter(is_outlier)
    excess_sales = (F.col("sales") - F.col("median_price") * F.col("paid_units")).alias(
        "excess_sales"
    )
    return outliers.select(
        "row_id", "product_id", "sales", "unit_price", "median_price", excess_sales
    )
