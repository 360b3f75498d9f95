"""Standalone loading and reconciliation of the order-line history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.bronze import (
    get_bronze_table,
    copy_to_bronze,
    get_raw_quarantine_table,
)
from tillhouse.plans.cleaning import HISTORY_FEED
from tillhouse.plans.silver import SilverTables, WriteCounts
from tillhouse.schemas import ARRIVAL_ORDER, FEED_SCHEMAS
from tillhouse.sources.warehouse import Table, Warehouse


def read_bronze_history(warehouse: Warehouse) -> DataFrame:
    """Read the history from bronze, keeping only the columns in the declared schema."""
    return (
        get_bronze_table(warehouse, HISTORY_FEED)
        .read()
        .select(*FEED_SCHEMAS[HISTORY_FEED].names)
    )


def reload_history(silver: SilverTables, landed_df: DataFrame) -> WriteCounts:
    """Overwrite the bronze history with ``landed_df``, then rebuild silver and the rejects from it.

    A failed write leaves that table unchanged, and a retry completes the reload.
    """
    get_bronze_table(silver.warehouse, HISTORY_FEED).replace(landed_df)
    return silver.rebuild(read_bronze_history(silver.warehouse))


def reload_history_from_files(
    silver: SilverTables, path: str, multi_line: bool = True
) -> WriteCounts:
    """Like :func:`reload_history`, from a CSV file or folder. Malformed records are quarantined without failing."""
    copy_to_bronze(silver.warehouse, HISTORY_FEED, path, multi_line=multi_line)
    return silver.rebuild(read_bronze_history(silver.warehouse))


def classify_history_records(silver: SilverTables) -> DataFrame:
    """Label each history source record with its ``outcome``: 'quarantined', 'superseded', 'rejected' or 'silver'."""
    valid_df = silver.orders.read().selectExpr(
        *ARRIVAL_ORDER, "feed", "'silver' AS outcome", "NULL AS rejection_reason"
    )
    rejected_df = (
        silver.rejects.read()
        .selectExpr(*ARRIVAL_ORDER, "feed", "'rejected'", "rejection_reason")
        .distinct()
    )
    classified_df = (
        valid_df.union(rejected_df).filter(F.col("feed") == HISTORY_FEED).drop("feed")
    )

    lineage_columns = ["source_file_name", "file_line_no"]
    bronze_df = (
        get_bronze_table(silver.warehouse, HISTORY_FEED)
        .read()
        .select(*ARRIVAL_ORDER, *lineage_columns, "row_id", "sales")
    )
    outcomes_df = (
        bronze_df.join(classified_df, list(ARRIVAL_ORDER), "left")
        .drop(*ARRIVAL_ORDER)
        .fillna("superseded", ["outcome"])
    )
    quarantine = get_raw_quarantine_table(silver.warehouse, HISTORY_FEED)
    if not quarantine.exists():
        return outcomes_df
    quarantined_df = quarantine.read().selectExpr(
        *lineage_columns, "'quarantined' AS outcome"
    )
    return outcomes_df.unionByName(quarantined_df, allowMissingColumns=True)


def counts_by_file(*tables: Table) -> DataFrame:
    """Return the row count, distinct key count and total sales per source file for each order-line table."""

    def read_with_table_name(table: Table) -> DataFrame:
        table_name = F.lit(table.name.rpartition(".")[2])
        return table.read().select(
            table_name.alias("table_name"), "source_file_name", "row_id", "sales"
        )

    return (
        reduce(DataFrame.unionByName, map(read_with_table_name, tables))
        .groupBy("table_name", "source_file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_id").alias("distinct_keys"),
            F.sum("sales").cast("double").alias("sales_total"),
        )
    )
