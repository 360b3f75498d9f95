"""Gold table definitions and their full rebuild from silver. Revenue is the sum of ``sales``."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.operators.joins import filter_new_records
from tillhouse.operators.sequences import in_sequence
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.plans.running_totals import RunningTotals
from tillhouse.plans.silver_view import SilverView, open_silver
from tillhouse.sources.warehouse import Warehouse


def revenue_by(silver: SilverView, column: str) -> DataFrame:
    """Aggregate revenue by a silver column. Null values form their own group."""
    return silver.totals(column).select(column, revenue())


def revenue_by_date(silver: SilverView) -> DataFrame:
    """Aggregate revenue by order ``date``. Dates without order lines are omitted."""
    return revenue_by(silver, "order_date").withColumnRenamed("order_date", "date")


@dataclass(frozen=True, eq=False)
class GoldTable:
    """Revenue and an optional distinct order count, grouped by silver ``columns`` that are renamed to ``keys``."""

    name: str
    keys: list[str]
    columns: list[str]
    counts_orders: bool = False

    def stored_in(self, warehouse: Warehouse) -> RunningTotals:
        """Return the backing table in ``warehouse``. Full rebuilds and incremental runs share the same layout."""
        return RunningTotals(
            warehouse, self.name, self.keys, ["orders"] if self.counts_orders else []
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Rename the silver grouping columns in ``df`` to this table's keys."""
        return df.withColumnsRenamed(dict(zip(self.columns, self.keys)))

    def as_lines(self, totals: DataFrame) -> SilverView:
        """Wrap this table's exact totals as a silver view, for reports that only need its columns."""
        return SilverView(totals.withColumnsRenamed(dict(zip(self.keys, self.columns))))

    def totals(self, silver: SilverView) -> DataFrame:
        """Compute exact totals per group. The distinct count shuffles by group and order, which mitigates skew."""
        if not self.counts_orders:
            return self.keyed(silver.totals(*self.columns))
        with_line_count = (
            silver
            if "line_count" in silver.lines.columns
            else silver.derive(line_count=F.lit(1))
        )
        grouped = with_line_count.select(
            *self.columns, "order_id", "sales", "line_count"
        ).groupBy(*self.columns)
        sums = (F.sum(name).alias(name) for name in ("sales", "line_count"))
        return self.keyed(
            grouped.agg(*sums, F.count_distinct("order_id").alias("orders"))
        )

    def changes(self, new_lines: DataFrame, earlier: DataFrame) -> DataFrame:
        """Compute the deltas per load and group from enriched ``new_lines``.

        Distinct counts are not additive, so an order is counted in the first load where it appears in a group, and
        only if ``earlier`` does not have it in that group. Only order ids and grouping columns are read from ``earlier``.
        """
        if not self.counts_orders:
            return self.keyed(
                SilverView(new_lines).totals(LOAD_TIMESTAMP, *self.columns)
            )

        def prepare_order_keys(lines: DataFrame) -> DataFrame:
            # Wrap the grouping columns in a struct to make the join key null-safe.
            return lines.filter("order_id IS NOT NULL").withColumn(
                "group", F.struct(*self.columns)
            )

        first_seen = (
            prepare_order_keys(new_lines)
            .groupBy("order_id", "group")
            .agg(F.min(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP))
        )
        new_orders = filter_new_records(
            first_seen,
            prepare_order_keys(earlier),
            ["order_id", "group"],
            key_source=prepare_order_keys(new_lines),
        )
        deltas = (
            SilverView(new_lines)
            .totals(LOAD_TIMESTAMP, *self.columns)
            .withColumn("orders", F.lit(0))
        )
        deltas = deltas.unionByName(
            new_orders.selectExpr(LOAD_TIMESTAMP, "group.*", "1 AS orders"),
            allowMissingColumns=True,
        )
        return self.keyed(
            SilverView(deltas).totals(
                LOAD_TIMESTAMP, *self.columns, orders=F.col("orders")
            )
        )


SALES_DAILY = GoldTable("gold_sales_daily", ["date"], ["order_date"])
SALES_REGION = GoldTable("gold_sales_region", ["region"], ["region"])
SALES_CATEGORY = GoldTable("gold_sales_category", ["category"], ["category"])
CUSTOMER_METRICS = GoldTable(
    "gold_customer_metrics", ["customer"], ["customer_name"], counts_orders=True
)
GOLD_TABLES = (SALES_DAILY, SALES_REGION, SALES_CATEGORY, CUSTOMER_METRICS)

# Maintained alongside GOLD_TABLES so that the product reports do not have to rescan silver.
SALES_PRODUCT = GoldTable(
    "gold_sales_product", ["region", "product_name"], ["region", "product_name"]
)


def union_gold_tables(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the gold tables, with each table's name in ``gold_table`` and its key cast to string in ``group_key``."""

    def label_table(name: str, table: DataFrame) -> DataFrame:
        key, *measures = table.columns
        return table.select(
            F.lit(name).alias("gold_table"),
            F.col(key).cast("string").alias("group_key"),
            *measures
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, (label_table(name, table) for name, table in gold_tables.items())
    )


def _rebuild_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, table: GoldTable
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    table.stored_in(warehouse).start(table.totals(open_silver(spark, data_dir)))
    return warehouse.table(table.name).read()


def gold_sales_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild revenue per order date. Late-arriving lines are attributed to their order date."""
    return _rebuild_table(spark, data_dir, warehouse, SALES_DAILY)


def gold_sales_region(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild revenue per region. Lines with no matching location are grouped under a null region."""
    return _rebuild_table(spark, data_dir, warehouse, SALES_REGION)


def gold_sales_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild revenue per product category. Lines with no matching product are grouped under a null category."""
    return _rebuild_table(spark, data_dir, warehouse, SALES_CATEGORY)


def gold_customer_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild revenue and distinct order counts per customer name. Ids that share a name are aggregated together."""
    return _rebuild_table(spark, data_dir, warehouse, CUSTOMER_METRICS)


def gold_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows of each gold table by descending revenue, breaking ties by ascending key with nulls first."""
    pre_aggregated = open_silver(spark, data_dir).summed_by_each(
        "order_date", "location_id", "product_id", "customer_id"
    )
    gold_rows = union_gold_tables(
        {
            "gold_sales_daily": revenue_by_date(pre_aggregated["order_date"]),
            "gold_sales_region": revenue_by(pre_aggregated["location_id"], "region"),
            "gold_sales_category": revenue_by(pre_aggregated["product_id"], "category"),
            "gold_customer_metrics": revenue_by(
                pre_aggregated["customer_id"], "customer_name"
            ),
        }
    )
    ranked = in_sequence(
        gold_rows,
        ["gold_table"],
        [F.desc("revenue"), "group_key"],
        totals={"position": F.lit(1)},
    )
    return ranked.select("gold_table", "position", "group_key", "revenue")
