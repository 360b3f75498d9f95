"""Reports by geography."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rollups import rollup_with_distinct
from tillhouse.plans.cleaning import HISTORY_FEED, standardize
from tillhouse.plans.dimensions import LOCATIONS
from tillhouse.plans.silver_view import LINE_KEY, open_silver
from tillhouse.reports.revenue import monthly_sales
from tillhouse.scratch import measure
from tillhouse.sources.feeds import FeedFolder, Feeds

GEOGRAPHY_HIERARCHY = ("market", "region", "country")


def get_region_markets(feeds: Feeds) -> DataFrame:
    """Return the regions lookup, standardized to match silver. ``market`` is aliased because locations also has it."""
    return standardize(feeds["regions"]).select(
        "region", F.col("market").alias("region_market")
    )


def region_market_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the regions lookup to every silver line. A region that is listed twice duplicates its lines.

    The lookup is joined to locations first, so the lines go through one join instead of two.
    """
    feeds = FeedFolder(spark, data_dir)
    locations = (
        LOCATIONS.only(["region", "market"])
        .current(feeds)
        .join(get_region_markets(feeds), "region", "left")
    )
    lines = open_silver(spark, data_dir).select(
        "row_id", "order_id", "sales", "location_id"
    )
    joined = join_lookup(
        lines,
        measure(locations),
        ["location_id"],
        LINE_KEY,
        key_source=feeds[HISTORY_FEED],
    )
    return joined.select(
        "row_id", "order_id", "sales", "region", "market", "region_market"
    )


def geography_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, distinct orders, distinct customers and revenue per country, region, market and in total."""
    lines = open_silver(spark, data_dir).select(
        *GEOGRAPHY_HIERARCHY, "order_id", "customer_id", "sales"
    )
    rolled_up = rollup_with_distinct(
        lines.withColumn("line_count", F.lit(1)),
        GEOGRAPHY_HIERARCHY,
        distinct={"orders": "order_id", "customers": "customer_id"},
        sums=["line_count", "sales"],
    )
    level = F.lit(["total", *GEOGRAPHY_HIERARCHY])[F.col("depth")].alias("level")
    return rolled_up.select(
        level, *GEOGRAPHY_HIERARCHY, "line_count", "orders", "customers", revenue()
    )


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per region with the month-over-month change, running total and prior-year revenue."""
    same_month_window = Window.partitionBy("region", F.month("month")).orderBy(
        F.year("month")
    )
    prior_year_sales = F.max("sales").over(same_month_window.rangeBetween(-1, -1))
    return monthly_sales(open_silver(spark, data_dir), "region").select(
        "region",
        month_key("month").alias("the_month"),
        revenue(),
        to_cents(F.col("sales") - F.col("previous_sales")).alias("month_change"),
        to_cents("running_sales").alias("running_total"),
        to_cents(prior_year_sales).alias("prior_year_revenue"),
    )
