"""Customer reports. Order lines may be heavily skewed toward one account, such as the walk-in customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, month_start
from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.ranking import get_latest_records
from tillhouse.operators.sequences import (
    in_sequence,
    in_short_sequence,
    split_by_group_size,
)
from tillhouse.plans.cleaning import standardize
from tillhouse.plans.silver_view import SilverView, open_silver
from tillhouse.schemas import ARRIVAL_ORDER
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import FeedFolder

RFM_SCORES = 5


def compute_rfm_metrics(silver: SilverView) -> DataFrame:
    """Compute ``recency_days`` (as of silver's last order date), distinct ``orders`` and ``revenue`` per customer."""
    totals = materialize(
        silver.lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("orders"),
            revenue(F.sum("sales")),
        )
    )
    recency = F.datediff(totals.select(F.max("last_order")).scalar(), "last_order")
    known_customers = totals.filter("customer_id IS NOT NULL")
    return known_customers.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, orders and revenue, by the share of customers who rank lower.

    Scores are monotonic in each metric, so a minimum threshold defines each score. The thresholds, at most
    five per metric, are computed from a histogram, which avoids sorting or joining the customer rows.
    """
    customers = compute_rfm_metrics(open_silver(spark, data_dir))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("revenue"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = unpivoted.groupBy("measure", "merit").agg(F.count("*").alias("equal"))
    ranked = in_sequence(
        histogram, ["measure"], ["merit"], totals={"no_better": F.col("equal")}
    )
    scored = ranked.withColumn(
        "everyone", customers.select(F.count("*")).scalar()
    ).selectExpr(
        "measure",
        "merit",
        f"1 + {RFM_SCORES} * (no_better - equal) DIV everyone AS score",
    )
    thresholds = (
        scored.groupBy("measure", "score").agg(F.min("merit").alias("merit")).collect()
    )

    def compute_score(metric: str) -> Column:
        scores = (
            F.when(metrics[metric] >= row.merit, row.score)
            for row in thresholds
            if row.measure == metric
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.withColumns({metric: compute_score(metric) for metric in metrics})


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and running spend."""
    orders = materialize(
        open_silver(spark, data_dir)
        .lines.dropna(subset=["customer_id", "order_id"])
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            F.sum("sales").alias("sales"),
        )
    )
    sequence_kwargs = {
        "keys": ["customer_id"],
        "order_by": ["order_date", "order_id"],
        "totals": {"order_no": F.lit(1), "running_sales": F.col("sales")},
        "previous": {"previous_date": F.col("order_date")},
    }
    regular_orders, skewed_orders = split_by_group_size(
        orders, ["customer_id"], spread_by=["order_id"]
    )
    history = in_short_sequence(regular_orders, **sequence_kwargs)
    if skewed_orders is not None:
        history = history.unionByName(in_sequence(skewed_orders, **sequence_kwargs))
    return history.select(
        "customer_id",
        "order_id",
        "order_date",
        "line_count",
        revenue(),
        "order_no",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        to_cents("running_sales").alias("running_total"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by the month of the first order.

    Lines are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    silver = open_silver(spark, data_dir).derive(month=month_start("order_date"))
    customer_months = silver.totals("customer_id", "month").filter(
        "customer_id IS NOT NULL"
    )
    cohort_months = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_months.select(
        month_key("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("month_offset"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        revenue(),
    )


def segment_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly revenue by the customer's segment as of the order date and by their current segment.

    The as-of join is a single window pass over each customer's timeline, which has at most one segment
    change and one sales total per day.
    """
    feeds = FeedFolder(spark, data_dir)
    sales = (
        open_silver(spark, data_dir)
        .derive(day=F.col("order_date"))
        .totals("customer_id", "day")
    )
    customers = (
        feeds["customers"]
        .filter("customer_id IS NOT NULL")
        .withColumn("day", F.to_date("ingestion_timestamp"))
    )
    # Wrap the segment in a struct so that ignorenulls does not skip a change to null.
    changes = standardize(
        get_latest_records(customers, ["customer_id", "day"], ARRIVAL_ORDER)
    ).select("customer_id", "day", F.struct("segment").alias("change"))

    window = Window.partitionBy("customer_id").orderBy("day", F.isnull("change"))
    last_change = F.last("change", ignorenulls=True)
    segments = {
        "segment_then": last_change.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "segment_now": last_change.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    return (
        sales.unionByName(changes, allowMissingColumns=True)
        .withColumns({name: change["segment"] for name, change in segments.items()})
        .filter("change IS NULL")
        .groupBy(F.year("day").alias("order_year"), *segments)
        .agg(F.sum("line_count").alias("line_count"), revenue(F.sum("sales")))
    )
