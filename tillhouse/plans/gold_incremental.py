"""Incremental gold table updates that upsert only the rows affected by each daily load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.money import to_cents
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.corrections import Corrections, find_corrections
from tillhouse.plans.gold import CUSTOMER_METRICS, SALES_DAILY, GoldTable
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.plans.running_totals import RunningTotals
from tillhouse.plans.silver_view import SilverView, get_valid_history_lines, open_silver
from tillhouse.schemas import ARRIVAL_ORDER
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FeedFolder, Feeds
from tillhouse.sources.warehouse import Warehouse


class RegionMonthTotals:
    """Maintains ``gold_sales_region_month`` as running totals that corrections can increase or decrease.

    Alongside current sales, it tracks the amounts ``retracted`` from the history and ``added`` by daily lines.
    """

    def __init__(self, warehouse: Warehouse, feeds: Feeds):
        keys = ["region", "the_month"]
        self.totals = RunningTotals(
            warehouse, "gold_sales_region_month", keys, ["retracted", "added"]
        )
        self._feeds = feeds

    def start(self, history: DataFrame) -> None:
        """Overwrite the table with totals aggregated from the historical order lines."""
        zero = F.lit(0).cast("decimal(18,5)")
        totals = self._view(history).totals("region", "the_month")
        self.totals.start(totals.withColumns({"retracted": zero, "added": zero}))

    def restate(self, corrections: Corrections) -> None:
        """Update the region and month totals by subtracting the outgoing lines and adding the incoming lines."""

        def to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
            delta_exprs = [
                "-sales AS sales" if sign < 0 else "sales",
                f"{sign} AS line_count",
            ]
            return lines.selectExpr("feed", "location_id", "order_date", *delta_exprs)

        deltas = self._view(
            to_signed_deltas(corrections.outgoing, -1).unionByName(
                to_signed_deltas(corrections.incoming, 1)
            )
        )
        is_historical = F.col("feed") == HISTORY_FEED
        changes = deltas.totals(
            "region",
            "the_month",
            retracted=F.when(is_historical, -F.col("sales")).otherwise(0),
            added=F.when(is_historical, 0).otherwise(F.col("sales")),
        )
        self.totals.add(
            changes.withColumn(
                LOAD_TIMESTAMP,
                corrections.incoming.select(F.max(LOAD_TIMESTAMP)).scalar(),
            )
        )

    def _view(self, lines: DataFrame) -> SilverView:
        return SilverView(lines, self._feeds).derive(the_month=month_key("order_date"))


def upsert_loads_incrementally(
    table: GoldTable, warehouse: Warehouse, lines: DataFrame
) -> DataFrame:
    """Initialize a gold table from the historical lines (null load timestamp), then upsert each daily load in turn.

    ``lines`` may be pre-aggregated as far as the table allows. Returns the state of the affected rows after each load.
    """
    history = lines.filter(F.isnull(LOAD_TIMESTAMP))
    daily_lines = lines.filter(F.isnotnull(LOAD_TIMESTAMP))
    totals = table.stored_in(warehouse)
    totals.start(table.totals(SilverView(history)))
    changes = totals.add_step_by_step(table.changes(daily_lines, earlier=history))
    return changes.withColumnsRenamed(
        {"applied_through": LOAD_TIMESTAMP, "added_line_count": "added_lines"}
    )


def gold_daily_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh daily revenue and return the dates that each load inserted or updated."""
    daily_totals = materialize(
        open_silver(spark, data_dir)
        .by_daily_load()
        .totals(LOAD_TIMESTAMP, "order_date")
    )
    changes = upsert_loads_incrementally(
        SALES_DAILY, warehouse or Warehouse.temporary(spark), daily_totals
    )
    action = F.when(F.col("is_new"), "insert").otherwise("update")
    return changes.select(
        LOAD_TIMESTAMP, "date", action.alias("action"), "added_lines", "revenue"
    )


def gold_customer_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh customer revenue and distinct order counts. An order that spans loads is counted once."""
    lines = (
        open_silver(spark, data_dir)
        .by_daily_load()
        .select(LOAD_TIMESTAMP, "customer_name", "order_id", "sales")
    )
    order_totals = materialize(
        SilverView(lines).totals(LOAD_TIMESTAMP, "customer_name", "order_id")
    )
    changes = upsert_loads_incrementally(
        CUSTOMER_METRICS, warehouse or Warehouse.temporary(spark), order_totals
    )
    return changes.select(
        LOAD_TIMESTAMP, "customer", "added_lines", "revenue", "orders"
    )


def gold_region_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate monthly regional revenue for corrections that change a line's amount, month or region."""
    feeds = FeedFolder(spark, data_dir)
    gold = RegionMonthTotals(warehouse or Warehouse.temporary(spark), feeds)
    columns = ["row_id", "feed", *ARRIVAL_ORDER, "location_id", "order_date", "sales"]
    history = materialize(get_valid_history_lines(feeds[HISTORY_FEED]).select(*columns))
    _, corrections = run_concurrently(
        spark,
        [
            lambda: gold.start(history),
            lambda: find_corrections(history, feeds[DAILY_FEED]),
        ],
    )
    gold.restate(corrections)
    return gold.totals.table.newest().select(
        "region",
        "the_month",
        to_cents(F.expr("sales + retracted - added")).alias("revenue_before"),
        to_cents("retracted").alias("retracted"),
        to_cents("added").alias("added"),
        F.col("revenue").alias("revenue_after"),
    )
