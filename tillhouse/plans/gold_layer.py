"""Gold tables and standard reports, fully rebuilt from silver or updated incrementally from new silver lines."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import measure_keys, prefilter_by_keys
from tillhouse.operators.validation import require_unique
from tillhouse.plans.cleaning import DAILY_FEED
from tillhouse.plans.gold import (
    CUSTOMER_METRICS,
    GOLD_TABLES,
    SALES_DAILY,
    SALES_PRODUCT,
    SALES_REGION,
    GoldTable,
)
from tillhouse.plans.loads import LOAD_TIMESTAMP, load_time_literal, filter_loaded_since
from tillhouse.plans.silver import SilverTables
from tillhouse.plans.silver_view import LINE_KEY, SilverView
from tillhouse.reports.revenue import (
    best_product_per_region,
    best_products,
    best_region,
    monthly_trend,
)
from tillhouse.scratch import materialize, measure
from tillhouse.session import run_concurrently

# Maps each report name to its builder and the gold table whose unrounded sums it reads.
STANDARD_REPORTS = {
    "report_top_products": (best_products, SALES_PRODUCT),
    "report_top_region": (best_region, SALES_REGION),
    "report_monthly_trend": (monthly_trend, SALES_DAILY),
    "report_top_product_per_region": (best_product_per_region, SALES_PRODUCT),
}


class GoldLayer:
    """Gold tables built from stored silver. ``gold_load_log`` records the last daily load applied to all of them."""

    def __init__(self, silver: SilverTables):
        self._silver = silver
        self._warehouse = silver.warehouse
        self._load_log = silver.warehouse.table("gold_load_log")
        self.totals = {
            table: table.stored_in(silver.warehouse)
            for table in (*GOLD_TABLES, SALES_PRODUCT)
        }

    def rebuild(self) -> dict[str, int]:
        """Validate that silver keys are unique, then overwrite every table. Return the row count per table.

        One scan of silver computes all additive totals, and a second counts distinct orders per customer.
        """
        lines = self._silver.orders.read()
        latest_load = F.max(F.when(F.col("feed") == DAILY_FEED, F.col(LOAD_TIMESTAMP)))
        additive_tables = [table for table in self.totals if not table.counts_orders]
        group_columns = list(
            dict.fromkeys(
                column for table in additive_tables for column in table.columns
            )
        )
        sums_df = lines.groupingSets(
            [table.columns for table in additive_tables], *group_columns
        ).agg(
            F.array_compact(
                F.array(
                    *(F.when(F.grouping(name) == 0, name) for name in group_columns)
                )
            ).alias("grouped_by"),
            F.sum("sales").alias("sales"),
            F.count("*").alias("line_count"),
            latest_load.alias(LOAD_TIMESTAMP),
        )
        jobs = [
            lambda: measure(sums_df, newest=F.max(LOAD_TIMESTAMP).cast("string")),
            lambda: materialize(CUSTOMER_METRICS.totals(SilverView(lines))),
            lambda: require_unique(lines, "row_id", self._silver.orders.name),
        ]
        aggregated, customer_totals, _ = run_concurrently(lines.sparkSession, jobs)

        grouped_by = F.col("grouped_by")
        views = {
            table: SilverView(
                aggregated.rows.filter(grouped_by == F.lit(table.columns))
            )
            for table in additive_tables
        }
        totals = {
            CUSTOMER_METRICS: customer_totals,
            **{table: table.keyed(view.lines) for table, view in views.items()},
        }
        watermark = F.lit(aggregated.observed["newest"]).cast("timestamp_ntz")
        writes = {
            table.name: partial(
                self.totals[table].start, df.withColumn("applied_through", watermark)
            )
            for table, df in totals.items()
        }
        row_counts = self._write_all({**writes, **self._report_writes(views)})
        self._load_log.replace(self._log_entry(aggregated.observed["newest"]))
        return row_counts

    def catch_up(self) -> dict[str, int]:
        """Apply the daily lines added to silver after the last logged load. Return the rows written per table.

        Only key columns are read from earlier silver lines: ``row_id``, to check new keys for duplicates, and
        ``order_id`` with its customer, so that an order spanning several loads is counted once.
        """
        watermark = (
            self._load_log.read().agg(F.max(LOAD_TIMESTAMP)).first()[0] or datetime.min
        )
        lines = self._silver.orders.read()
        is_new = (F.col("feed") == DAILY_FEED) & (
            F.col(LOAD_TIMESTAMP) > load_time_literal(watermark)
        )
        columns = {
            "row_id",
            "order_id",
            "sales",
            LOAD_TIMESTAMP,
            *(name for table in self.totals for name in table.columns),
        }
        new_lines = measure(
            filter_loaded_since(lines, watermark).filter(is_new).select(*columns),
            newest=F.max(LOAD_TIMESTAMP).cast("string"),
        )
        if not new_lines.count:
            return {}
        candidate_keys = prefilter_by_keys(
            lines.select(*LINE_KEY), measure_keys(new_lines.rows, LINE_KEY)
        )
        require_unique(candidate_keys, "row_id", self._silver.orders.name)

        def apply_changes(table: GoldTable) -> int:
            return self.totals[table].add(
                table.changes(new_lines.rows, earlier=lines.filter(~is_new))
            )

        row_counts = (
            self._write_all(
                {table.name: partial(apply_changes, table) for table in self.totals}
            )
            | self.publish_reports()
        )
        self._load_log.append(self._log_entry(new_lines.observed["newest"]))
        return row_counts

    def publish_reports(self) -> dict[str, int]:
        """Overwrite the standard reports using only the gold tables. Return the row count per report."""
        current_totals = {
            table: totals.table.read() for table, totals in self.totals.items()
        }
        # Cache the largest table: two reports read it, and resolving its latest row versions requires a shuffle.
        product_totals = (
            current_totals[SALES_PRODUCT]
            .select(*SALES_PRODUCT.keys, "sales", "line_count")
            .persist()
        )
        try:
            product_totals.count()
            views = {
                table: table.as_lines(df)
                for table, df in {
                    **current_totals,
                    SALES_PRODUCT: product_totals,
                }.items()
            }
            return self._write_all(self._report_writes(views))
        finally:
            product_totals.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        """Return the four published gold tables by name."""
        return {
            table.name: self._warehouse.table(table.name).read()
            for table in GOLD_TABLES
        }

    def reports(self) -> dict[str, DataFrame]:
        """Return the stored standard reports by name."""
        return {name: self._warehouse.table(name).read() for name in STANDARD_REPORTS}

    def _report_writes(
        self, views: Mapping[GoldTable, SilverView]
    ) -> dict[str, partial]:
        def write_report(name: str) -> int:
            build_report, source_table = STANDARD_REPORTS[name]
            return self._warehouse.table(name).replace(
                build_report(views[source_table])
            )

        return {name: partial(write_report, name) for name in STANDARD_REPORTS}

    def _write_all(self, writes: Mapping[str, partial]) -> dict[str, int]:
        return dict(
            zip(writes, run_concurrently(self._warehouse.spark, writes.values()))
        )

    def _log_entry(self, load_time: str | None) -> DataFrame:
        return self._warehouse.spark.range(1, numPartitions=1).select(
            F.lit(load_time).cast("timestamp_ntz").alias(LOAD_TIMESTAMP)
        )
