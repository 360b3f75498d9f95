"""The bronze layer: unmodified copies of the raw CSV sources, with ingestion time and source file metadata."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.plans.cleaning import DAILY_FEED
from tillhouse.plans.loads import LOAD_TIMESTAMP, LOAD_DAY, load_day, load_time_literal
from tillhouse.schemas import ORDER_LINE, SOURCE_SCHEMAS, with_landing_columns
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import exists
from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Fallback file names, used when <source>.csv does not exist.
FILE_NAME_OVERRIDES = {"order_headers": "orders.csv"}


def ingestion_time(loaded_at: datetime | None) -> Column:
    """Return the given load time, defaulting to the start time of the write, which is the same for all rows."""
    return load_time_literal(loaded_at) if loaded_at else F.localtimestamp()


def get_bronze_table(warehouse: Warehouse, name: str) -> Table:
    """Return a feed's bronze table. The daily feed grows with each load, so its table is partitioned by day."""
    return warehouse.table(
        f"bronze_{name}",
        partition_by=LOAD_DAY if name == DAILY_FEED else None,
        gather=False,
    )


def get_raw_quarantine_table(warehouse: Warehouse, name: str) -> Table:
    """Return a raw source's quarantine table, which is only created once a malformed record is found."""
    return warehouse.table(f"bronze_{name}_quarantine")


def copy_to_bronze(
    warehouse: Warehouse,
    name: str,
    path: str,
    loaded_at: datetime | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Overwrite ``bronze_<name>`` with the source's CSV file or folder at ``path``, and return the stored table.

    Nothing is cleaned, but malformed records go to :func:`get_raw_quarantine_table` with their raw text. The files form
    one load: ``line_no`` counts across them in path order, while ``file_line_no`` is the line within the record's file.
    Exports of earlier loads keep their existing landing columns. An existing ``line_no`` is kept only if the record
    also has a load timestamp, since it would otherwise break the ordering of the current load.
    """
    schema = SOURCE_SCHEMAS.get(name, ORDER_LINE)
    default_metadata = {
        LOAD_TIMESTAMP: ingestion_time(loaded_at),
        "source_file_name": F.col("origin.file"),
        "line_no": F.col("origin.position"),
    }
    raw_df = read_csv(warehouse.spark, path, with_landing_columns(schema), multi_line)
    source_metadata = {key: F.col(key) for key in default_metadata} | {
        "line_no": F.when(F.isnotnull(LOAD_TIMESTAMP), F.col("line_no"))
    }
    landing_columns = {
        key: F.coalesce(source_metadata[key], default_metadata[key])
        for key in default_metadata
    } | {"file_line_no": F.col("origin.line")}
    data_columns = (
        column
        for column in raw_df.columns
        if column not in (*landing_columns, "origin", "malformed", "line_text")
    )

    table = get_bronze_table(warehouse, name)
    quarantine = get_raw_quarantine_table(warehouse, name)
    observation = Observation()
    valid_df = raw_df.observe(
        observation, F.count_if("malformed").alias("malformed")
    ).filter("NOT malformed")
    bronze_df = valid_df.withColumns(landing_columns).select(
        *data_columns, *landing_columns
    )
    written_count = table.replace(
        bronze_df.withColumn(LOAD_DAY, load_day(F.col(LOAD_TIMESTAMP)))
        if table.partition_by
        else bronze_df
    )
    # The optimizer removes an empty source from the plan, along with its observed metric.
    malformed_count = (
        observation.get["malformed"]
        if written_count
        else raw_df.filter("malformed").count()
    )
    if malformed_count or quarantine.exists():
        origin_columns = [
            "origin.file AS source_file_name",
            "origin.line AS file_line_no",
        ]
        malformed_df = raw_df.filter("malformed").selectExpr(
            *origin_columns, "line_text"
        )
        quarantine.replace(
            malformed_df.withColumn(LOAD_TIMESTAMP, default_metadata[LOAD_TIMESTAMP])
        )
    log.info(
        "Loaded %d rows into %s and set %d aside",
        written_count,
        table.name,
        malformed_count,
    )
    return table.read()


def load_sources(
    warehouse: Warehouse,
    raw_dir: str,
    loaded_at: datetime | None = None,
    multi_line: bool = True,
    sources: Collection[str] = tuple(SOURCE_SCHEMAS),
) -> Feeds:
    """Copy each ``<raw_dir>/<source>.csv`` to bronze and return the stored tables keyed by source."""

    def resolve_path(source: str) -> str:
        default_path = f"{raw_dir}/{source}.csv"
        use_fallback = source in FILE_NAME_OVERRIDES and not exists(
            warehouse.spark, default_path
        )
        return (
            f"{raw_dir}/{FILE_NAME_OVERRIDES[source]}" if use_fallback else default_path
        )

    copy_tasks = (
        partial(
            copy_to_bronze, warehouse, name, resolve_path(name), loaded_at, multi_line
        )
        for name in sources
    )
    return dict(zip(sources, run_concurrently(warehouse.spark, copy_tasks)))


def profile_bronze_columns(bronze: Feeds) -> DataFrame:
    """Return row, null and character counts for each source column in bronze, for reconciliation with the source."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in bronze.items())
    )


def _profile_table(source: str, df: DataFrame) -> DataFrame:
    def profile_column(name: str, data_type: str) -> Column:
        char_count = (
            F.coalesce(F.sum(F.length(name)), F.lit(0))
            if data_type == "string"
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
            char_count.cast("long").alias("char_count"),
        )

    column_stats = F.array(
        *(
            profile_column(name, data_type)
            for name, data_type in df.dtypes
            if name in SOURCE_SCHEMAS[source].names
        )
    )
    source_file_name = F.substring_index(F.max("source_file_name"), "/", 1)
    summary_df = df.agg(
        F.coalesce(source_file_name, F.lit(f"{source}.csv")).alias("source_file_name"),
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        F.count("*").alias("row_count"),
        column_stats.alias("columns"),
    )
    return summary_df.select("*", F.inline("columns")).select(
        F.lit(f"bronze_{source}").alias("table_name"),
        "column_name",
        "source_file_name",
        "row_count",
        "null_count",
        "char_count",
        "ingestion_timestamp",
    )
