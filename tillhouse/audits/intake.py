"""Row count reconciliation for every file seen by the daily ingestion."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.cleaning import DAILY_FEED
from tillhouse.plans.csv_intake import CsvIngestor
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.warehouse import Warehouse


def delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per delivery with its status and row counts by outcome, based on the stored tables.

    Each line counts towards ``malformed_rows`` (quarantined), ``invalid_rows`` (rejected), ``inserted`` (in silver)
    or, otherwise, ``unmerged_rows``: resends of existing keys and rows from blocked or rolled-back loads.
    """
    ingestor = CsvIngestor(warehouse)
    silver = SilverTables(warehouse)
    rejects, orders = (
        table.read().filter(F.col("feed") == DAILY_FEED)
        for table in (silver.rejects, silver.orders)
    )
    counts = [
        ingestor.quarantine.read()
        .groupBy(LOAD_TIMESTAMP)
        .agg(F.count("*").alias("malformed_rows")),
        ingestor.bronze.read()
        .groupBy(LOAD_TIMESTAMP)
        .agg(F.count("*").alias("loaded_rows")),
        rejects.groupBy(LOAD_TIMESTAMP).agg(F.count("*").alias("invalid_rows")),
        orders.groupBy(LOAD_TIMESTAMP).agg(
            F.count("*").alias("inserted"),
            F.sum("sales").cast("double").alias("inserted_sales"),
        ),
    ]
    deliveries = ingestor.deliveries().select(
        LOAD_TIMESTAMP, "source_file_name", "modified_at", "status"
    )
    report = reduce(
        lambda left, right: left.join(right, LOAD_TIMESTAMP, "left"), counts, deliveries
    ).fillna(0)
    return report.withColumn(
        "unmerged_rows", F.expr("loaded_rows - invalid_rows - inserted")
    ).drop("loaded_rows")
