"""Match streaming order lines to the header feed to flag lines with a late or missing header.

A watermarked stream-stream join would delay the latest unmatched lines, drop rows when one feed lags,
and pair every line of an order with every header. Instead, each line is written immediately using the headers
received so far, and matches are recomputed for the load dates around each micro-batch.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import join_lookup
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.schemas import ARRIVAL_ORDER
from tillhouse.scratch import measure
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start

MATCH_WINDOW = timedelta(hours=48)


def match_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add to each line the count and earliest load time of its order's headers within ``MATCH_WINDOW``.

    Both inputs are aggregated to one row per order and load timestamp before matching.
    """
    events = lines.selectExpr("order_id", LOAD_TIMESTAMP, "0 AS headers").union(
        headers.selectExpr("order_id", LOAD_TIMESTAMP, "1")
    )
    loads = (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id", LOAD_TIMESTAMP)
        .agg(
            F.sum("headers").alias("headers"),
            (F.min("headers") == 0).alias("has_lines"),
        )
    )
    epoch_micros = F.expr(
        f"bigint(cast({LOAD_TIMESTAMP} - TIMESTAMP_NTZ '1970-01-01' AS decimal(19,6)) * 1000000)"
    )
    window_micros = MATCH_WINDOW // timedelta(microseconds=1)
    window_spec = (
        Window.partitionBy("order_id")
        .orderBy(epoch_micros)
        .rangeBetween(-window_micros, window_micros)
    )
    match_columns = {
        "matching_headers": F.sum("headers").over(window_spec),
        "first_header_at": F.min(
            F.when(F.col("headers") > 0, F.col(LOAD_TIMESTAMP))
        ).over(window_spec),
    }
    matched = measure(
        loads.withColumns(match_columns)
        .filter("has_lines")
        .select("order_id", LOAD_TIMESTAMP, *match_columns)
    )
    return join_lookup(
        lines, matched, ["order_id", LOAD_TIMESTAMP], spread_by=["line_no"]
    ).fillna(0, ["matching_headers"])


def _within_padded_date_range(
    min_date: date, max_date: date, padding: timedelta
) -> Column:
    return F.col("load_date").between(
        F.date_sub(F.lit(min_date), padding.days),
        F.date_add(F.lit(max_date), padding.days),
    )


class HeaderMatcher:
    """Maintains ``order_header_matches`` (one row per distinct line) and the header arrivals it is computed from."""

    def __init__(self, warehouse: Warehouse):
        self.matches = warehouse.table("order_header_matches", partition_by="load_date")
        self.headers = warehouse.table("order_header_arrivals")

    def add(self, batch_df: DataFrame) -> None:
        """Process lines and headers, distinguished by ``is_header``. Idempotent and independent of arrival order."""
        deduplicated_df = batch_df.distinct().withColumn(
            "load_date", F.to_date(LOAD_TIMESTAMP)
        )
        batch = measure(
            deduplicated_df, first=F.min("load_date"), last=F.max("load_date")
        )
        min_date = batch.observed["first"]
        max_date = batch.observed["last"]
        self.headers.insert_new(
            batch.rows.filter("is_header").drop("is_header", "row_id"), ARRIVAL_ORDER
        )

        lines = batch.rows.filter("NOT is_header").drop("is_header")
        if self.matches.exists():
            affected_lines = self.matches.read().filter(
                _within_padded_date_range(min_date, max_date, MATCH_WINDOW)
            )
            lines = lines.unionByName(affected_lines.select(*lines.columns)).distinct()
        headers = self.headers.read().filter(
            _within_padded_date_range(min_date, max_date, 2 * MATCH_WINDOW)
        )
        self.matches.upsert(match_headers(lines, headers), ARRIVAL_ORDER)


def start_header_match(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``order_header_matches`` from both feeds, even if one lags behind the other."""
    events = lines.selectExpr(
        *ARRIVAL_ORDER, "order_id", "row_id", "false AS is_header"
    ).union(headers.selectExpr(*ARRIVAL_ORDER, "order_id", "NULL", "true"))
    matcher = HeaderMatcher(warehouse)
    return start(
        events,
        lambda batch_df, _batch_id: matcher.add(batch_df),
        warehouse,
        "header_match",
        every,
    )
