"""Incremental revenue totals over streaming order lines. Late lines are included and duplicates are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.running_totals import RunningTotals
from tillhouse.plans.silver_view import (
    LINE_KEY,
    SilverView,
    get_first_valid_lines,
    get_valid_history_lines,
)
from tillhouse.reports.revenue import rank_best_sellers
from tillhouse.sources.feeds import Feeds, create_empty_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start

LEADERBOARD_SIZE = 3


class LiveTotals:
    """Running totals grouped by ``keys`` in table ``name``, with a ledger of processed lines.

    The ledger records each line's micro-batch ID, and the totals are computed from it. A batch that is
    retried after a failure between the two writes can therefore still recover its lines.
    """

    def __init__(
        self, warehouse: Warehouse, feeds: Feeds, name: str, keys: Sequence[str]
    ):
        self.totals = RunningTotals(
            warehouse, name, keys, step="batch_id", step_type="long"
        )
        self.ledger = warehouse.table(f"{name}_ledger")
        self._feeds = feeds

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the ledger and totals from ``lines``, unless the totals table already exists."""
        if not self.totals.table.exists():
            self.ledger.replace(self._entries(lines, None))
            self.totals.start(
                SilverView(self.ledger.read(), self._feeds).totals(*self.totals.keys)
            )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert a micro-batch's new lines into the ledger and add them to the totals."""
        self.ledger.insert_new(
            self._entries(get_first_valid_lines(batch_df), batch_id),
            LINE_KEY,
            key_source=batch_df,
        )
        batch_view = SilverView(
            self.ledger.read().filter(F.col("batch_id") == batch_id), self._feeds
        )
        self.totals.add(batch_view.totals(*self.totals.keys, "batch_id"))

    @staticmethod
    def _entries(lines: DataFrame, batch_id: int | None) -> DataFrame:
        entries = lines.selectExpr(
            "row_id", "order_date AS date", "product_id", "location_id", "sales"
        )
        return entries.withColumn("batch_id", F.lit(batch_id).cast("long"))


def start_daily_revenue(
    daily: DataFrame, feeds: Feeds, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``gold_sales_daily_live`` to match a full rebuild over the history and received loads."""
    live_totals = LiveTotals(warehouse, feeds, "gold_sales_daily_live", ["date"])
    live_totals.start_from(get_valid_history_lines(feeds[HISTORY_FEED]))
    return start(daily, live_totals.add, warehouse, "daily_revenue", every)


def start_product_board(
    daily: DataFrame, feeds: Feeds, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``gold_product_board``: each region's three best-selling product names, from the daily feed only."""
    live_totals = LiveTotals(
        warehouse, feeds, "gold_product_sales_live", ["region", "product_name"]
    )
    live_totals.start_from(
        get_first_valid_lines(create_empty_feed(warehouse.spark, DAILY_FEED))
    )
    leaderboard = warehouse.table("gold_product_board")

    def refresh_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        live_totals.add(batch_df, batch_id)
        leaderboard.replace(
            rank_best_sellers(
                live_totals.totals.table.read(), ["region"], LEADERBOARD_SIZE
            )
        )

    return start(daily, refresh_leaderboard, warehouse, "product_board", every)
