"""CSV file reader and writer. All values round-trip, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.csv_cells import split_cells
from tillhouse.schemas import FILE_POSITION
from tillhouse.scratch import measure
from tillhouse.sources.csv_lines import (
    get_first_file_by_column,
    number_lines,
    parse_lines,
    aggregate_by_file,
    scan_text,
)

_POSITIONS_PER_FILE = 10**11

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of one file in a folder; ``[]`` if it is empty or badly quoted."""
    first_blocks = scan_text(spark, path).filter("_metadata.file_block_start = 0")
    header = first_blocks.select(split_cells(F.rtrim("value", F.lit("\r")))).first()
    return (header and header[0]) or []


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. Files of any size can be split across tasks.

    Columns are matched by each file's own header: missing columns are null and extra columns are read as strings. A
    record that cannot be parsed is flagged ``malformed`` and has only its ``line_text``. Quoted values may contain
    line breaks if ``multi_line`` is set.

    ``origin`` holds each record's source location: its ``file`` (starting at the last component of ``path``), its
    ``line`` number, and a monotonically increasing but non-consecutive ``position`` across all files in path order.
    """
    lines = number_lines(scan_text(spark, path), f"{path}/..", multi_line)
    file_index = F.row_number().over(Window.orderBy("source_file_name")) - 1
    files = aggregate_by_file(lines.filter("line_no = 1")).withColumn(
        "_before", file_index * _POSITIONS_PER_FILE
    )
    has_extra_columns = F.array_size(F.array_except("header", F.lit(schema.names))) > 0
    headers = measure(files, unknown=F.count_if(has_extra_columns))
    columns = get_first_file_by_column(headers) if headers.observed["unknown"] else []

    lines_with_origin = lines.withColumn(
        "origin", F.expr("struct(source_file_name AS file, line_no AS line)")
    )
    records = parse_lines(
        lines_with_origin,
        headers,
        schema,
        [name for name in columns if name not in schema.names],
    )
    origin = F.col("origin").withField(
        "position", F.col("_before") + F.col("origin.line")
    )
    return records.withColumn("origin", origin).drop(
        "_before", *(set(FILE_POSITION) - set(schema.names))
    )


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, compression: str = "none"
) -> None:
    """Write ``df`` to a new folder of CSV files that :func:`read_csv` can read back."""
    writer = df.write.options(**_CSV_OPTIONS, compression=compression)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)
