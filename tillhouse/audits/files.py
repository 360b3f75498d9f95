"""Schema inference and schema drift detection for incoming CSV files, before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_cells import INTEGER_PATTERN, NUMBER_PATTERN, null_if_empty
from tillhouse.schemas import ORDER_LINE
from tillhouse.sources.csv_lines import (
    filter_data_lines,
    extract_file_headers,
    read_landed_lines,
    split_lines,
)
from tillhouse.sources.feeds import FeedFolder

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty value count and the narrowest compatible type for each column of each file."""
    type_ranks = {name: rank for rank, name in enumerate(INFERRED_TYPES)}
    cell = F.col("cell")
    cell_type_rank = (
        F.when(~cell.rlike(NUMBER_PATTERN), type_ranks["string"])
        .when(
            ~cell.rlike(INTEGER_PATTERN) | cell.try_cast("bigint").isNull(),
            type_ranks["double"],
        )
        .when(cell.try_cast("bigint").between(-(2**31), 2**31 - 1), type_ranks["int"])
        .otherwise(type_ranks["bigint"])
    )
    headers = extract_file_headers(lines_df)
    column_stats_df = (
        split_lines(lines_df, headers)
        .select("source_file_name", F.posexplode_outer("cells").alias("index", "cell"))
        .filter("cell != ''")
        .groupBy("source_file_name", "index")
        .agg(F.count("*").alias("filled_cells"), F.max(cell_type_rank).alias("width"))
    )
    columns_df = headers.rows.select(
        "source_file_name", F.posexplode("header").alias("index", "name")
    )
    empty_column_defaults = {"filled_cells": 0, "width": type_ranks["string"]}
    inferred_df = columns_df.join(
        column_stats_df, ["source_file_name", "index"], "left"
    ).fillna(empty_column_defaults)
    return inferred_df.select(
        "source_file_name",
        (F.col("index") + 1).alias("position"),
        null_if_empty(F.col("name")).alias("column_name"),
        "filled_cells",
        F.lit(list(INFERRED_TYPES))[F.col("width")].alias("inferred_type"),
    )


def detect_header_drift(lines_df: DataFrame, expected_columns: list[str]) -> DataFrame:
    """Classify each file's columns as 'same', 'moved', 'missing' or 'added', and count the affected lines.

    Headers are split on every comma so that those with malformed quoting can still be classified.
    """
    headers = extract_file_headers(lines_df).select("source_file_name", "header_text")
    line_counts_df = (
        filter_data_lines(lines_df, headers)
        .groupBy("source_file_name")
        .agg(F.count("*").alias("data_lines"))
    )
    expected_header = F.lit(expected_columns)
    actual_header = F.split(F.replace("header_text", F.lit('"')), ",")
    columns_df = headers.rows.join(
        line_counts_df, "source_file_name", "left"
    ).withColumn(
        "column_name", F.explode(F.array_union(expected_header, actual_header))
    )
    positions = {
        name: F.nullifzero(F.array_position(header, F.col("column_name"))).cast("int")
        for name, header in (
            ("declared_position", expected_header),
            ("file_position", actual_header),
        )
    }
    status = (
        F.when(F.isnull("file_position"), "missing")
        .when(F.isnull("declared_position"), "added")
        .when(F.col("file_position") != F.col("declared_position"), "moved")
        .otherwise("same")
    )
    affected_lines = F.when(status == "same", 0).otherwise(F.zeroifnull("data_lines"))
    return columns_df.withColumns(positions).select(
        "source_file_name",
        "column_name",
        *positions,
        status.alias("status"),
        affected_lines.alias("affected_lines")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all its values, showing where a bad value widens a numeric column to string."""
    return infer_types(read_landed_lines(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the declared order-line schema."""
    return detect_header_drift(
        FeedFolder(spark, data_dir)["csv_lines"], ORDER_LINE.names
    )
