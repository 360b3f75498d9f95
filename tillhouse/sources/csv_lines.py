"""Read CSV files as numbered text lines and parse each file using its own header.

Each line is a row of ``source_file_name``, ``line_no`` and ``line_text``. Lines are parsed without grouping
them by file, so one large file gets the same parallelism as many small ones.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.csv_cells import split_cells, cast_cell
from tillhouse.operators.columns import ensure_min_parallelism, with_columns_no_pushdown
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import in_sequence, in_short_sequence
from tillhouse.schemas import FILE_POSITION
from tillhouse.scratch import Measured, materialize, measure
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.folders import to_relative_path

# Quotes at least this many lines apart are treated as unmatched, not as delimiters of one multiline field.
MAX_QUOTED_FIELD_LINES = 100_000

_ODD_QUOTES = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
)

# Columns that the readers add alongside the source columns.
_ADDED_COLUMNS = (
    *FILE_POSITION,
    "line_text",
    "cells",
    "malformed",
    "origin",
    "file_line_no",
)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path``, splitting on line feeds only. Filters on ``_metadata`` prune whole files."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def number_lines(
    text_df: DataFrame, folder: str, multi_line: bool = False
) -> DataFrame:
    """Number each file's lines from 1, regardless of input splits. File names are paths relative to ``folder``.

    A scan assigns consecutive IDs within a block, so only per-block line counts are shuffled. With
    ``multi_line``, lines spanned by a quoted field are merged into one record with the first line's number.
    """
    blocks = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )
    quote_metrics = {"unclosed": F.count_if(F.expr(_ODD_QUOTES))} if multi_line else {}
    scanned = measure(
        blocks.withColumn("scan_id", F.monotonically_increasing_id()), **quote_metrics
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    file_name = to_relative_path(text_df.sparkSession, folder, F.col("file_path"))
    offsets = (
        scanned.rows.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("scan_id").alias("last_id"))
        .select(
            *block_keys,
            file_name.alias("source_file_name"),
            (cumulative_lines - F.col("last_id")).alias("shift"),
        )
    )
    with_offsets = join_lookup(
        scanned.rows, measure(offsets), block_keys, spread_by=["scan_id"], how="inner"
    )
    lines = with_offsets.selectExpr(
        "source_file_name", "scan_id + shift AS line_no", "line_text"
    )
    if scanned.observed.get("unclosed"):
        lines = _merge_multiline_records(lines)
    return lines.withColumn("line_text", _strip_trailing_cr(F.col("line_text")))


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a multiline quoted field into one record.

    Opening and closing lines both have an odd quote count, so such lines are paired in order within each file.
    Only lines within a pair are shuffled. If the merged record has invalid quoting, its lines are kept separate.
    """
    boundaries = measure(lines.filter(_ODD_QUOTES).select(*FILE_POSITION))
    sequence_fn = in_short_sequence if boundaries.small else in_sequence
    paired = sequence_fn(
        boundaries.rows,
        ["source_file_name"],
        ["line_no"],
        {"nth": F.lit(1)},
        {"opened": F.col("line_no")},
    )
    spans = paired.filter(
        f"nth % 2 = 0 AND line_no - opened < {MAX_QUOTED_FIELD_LINES}"
    )
    span_lines = measure(
        spans.selectExpr(
            "source_file_name",
            "explode(sequence(opened, line_no)) AS line_no",
            "opened",
        )
    )

    multiline_df, single_line_df = (
        join_lookup(lines, span_lines, FILE_POSITION, ["line_no"], how)
        for how in ("inner", "left_anti")
    )
    fragments = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))
    grouped = multiline_df.groupBy("source_file_name", "opened").agg(
        fragments.alias("pieces")
    )
    record_text = F.array_join("pieces.line_text", "\n")
    merged = F.array(
        F.struct(F.col("opened").alias("line_no"), record_text.alias("line_text"))
    )
    records = F.when(
        split_cells(_strip_trailing_cr(record_text)).isNotNull(), merged
    ).otherwise(F.col("pieces"))
    return single_line_df.unionByName(
        materialize(grouped.select("source_file_name", F.inline(records)))
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under ``folder`` as numbered lines."""
    return number_lines(scan_text(spark, folder), folder)


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ``csv_lines`` feed."""
    return ensure_min_parallelism(FeedFolder(spark, data_dir)["csv_lines"])


def aggregate_by_file(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per file with its first line as ``header_text``, the parsed ``header`` and any ``aggregates``.

    ``header`` is null if its quoting is invalid.
    """
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    files_df = lines.groupBy("source_file_name").agg(
        F.min_by("line_text", "line_no").alias("header_text"), *extra_aggs
    )
    return files_df.withColumn("header", split_cells(F.col("header_text")))


def extract_file_headers(lines: DataFrame) -> Measured:
    """Materialize each file's header, as returned by :func:`aggregate_by_file`."""
    return measure(aggregate_by_file(lines))


def get_first_file_by_column(headers: Measured) -> dict[str, str]:
    """Map each header name to the first file that contains it. The keys form the merged schema of all files."""
    names = headers.rows.select(
        "source_file_name", F.posexplode("header").alias("position", "name")
    )
    first_seen = (
        names.filter("name != ''")
        .groupBy("name")
        .agg(F.min(F.struct("source_file_name", "position")).alias("at"))
    )
    return {
        row.name: row.at.source_file_name
        for row in sorted(first_seen.collect(), key=lambda row: row.at)
    }


def to_column_name(header_name: str) -> str:
    """Convert a header name to a valid table column name.

    Header names are arbitrary text, while column names are case-insensitive and allow few characters. A name that is
    reserved or not a plain lowercase identifier gets a hash suffix, so ``Sales`` and ``sales`` do not collide.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9]*(_[a-z0-9]+)*", header_name)
        and header_name not in _ADDED_COLUMNS
    ):
        return header_name
    sanitized = re.sub(r"[^a-z0-9]+", "_", header_name.lower())
    return f"{sanitized}__{hashlib.sha256(header_name.encode()).hexdigest()[:16]}"


def filter_data_lines(lines: DataFrame, headers: Measured) -> DataFrame:
    """Join each line to its file's header, dropping empty lines and lines identical to the header."""
    with_header = join_lookup(
        lines.filter("line_text != ''"),
        headers,
        ["source_file_name"],
        ["line_no"],
        how="inner",
    )
    return with_header.filter("line_text != header_text")


def split_lines(lines: DataFrame, headers: Measured) -> DataFrame:
    """Split data lines into ``cells``, which is null if quoting is invalid or the count differs from the header's."""
    split_df = with_columns_no_pushdown(
        filter_data_lines(lines, headers), {"cells": split_cells(F.col("line_text"))}
    )
    return split_df.withColumn(
        "cells", F.expr("if(array_size(cells) = array_size(header), cells, NULL)")
    )


def align_cells_by_name(
    lines: DataFrame, headers: Measured, names: Sequence[str]
) -> DataFrame:
    """Split lines and reorder their ``cells`` to match ``names``. Empty or missing cells become null.

    Names must match exactly, and duplicate names resolve to the first occurrence. Indices are computed once per file.
    """
    indices = F.transform(
        F.lit(list(names)).cast("array<string>"),
        lambda name: F.array_position("header", name) - 1,
    )
    split_df = split_lines(
        lines,
        headers.with_column("places", indices.cast("array<int>"), words=len(names) + 3),
    )
    aligned_cells = F.expr(
        "if(cells IS NULL, NULL, transform(places, place -> nullif(get(cells, place), '')))"
    )
    return split_df.withColumn("cells", aligned_cells).drop(
        "header_text", "header", "places"
    )


def parse_lines(
    lines: DataFrame,
    headers: Measured,
    schema: StructType,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse data lines into the ``schema`` columns plus a ``malformed`` flag. Values in flagged rows are undefined.

    A line is malformed if it cannot be split to match its header or a cell cannot be cast to its column's type.
    The header names in ``extra_columns`` are also included, as string columns.
    """
    cell_exprs = {
        name: f"get(cells, {index})" for index, name in enumerate(schema.names)
    }
    columns = {
        field.name: cast_cell(F.expr(cell_exprs[field.name]), field.dataType)
        for field in schema
    }
    cast_failures = (
        f"(`{field.name}` IS NULL AND {cell_exprs[field.name]} IS NOT NULL)"
        for field in schema
        if not isinstance(field.dataType, StringType)
    )
    columns |= {
        to_column_name(name): F.get("cells", index)
        for index, name in enumerate(extra_columns, len(schema))
    }
    typed_df = align_cells_by_name(
        lines, headers, [*schema.names, *extra_columns]
    ).withColumns(columns)
    return typed_df.withColumn(
        "malformed", F.expr(" OR ".join(["cells IS NULL", *cast_failures]))
    ).drop("cells")
