"""Expressions to split a CSV line according to RFC 4180 and cast its cells.

Spark's ``from_csv`` repairs malformed quoting and rounds numbers that do not fit. These expressions
detect both cases, so the affected lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers prevent backtracking, so matching stays linear and long cells cannot overflow the stack.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into an array of unquoted cells, or return null if its quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_cells, _unquote)
    )


def null_if_empty(cell: Column) -> Column:
    """Convert an empty cell to null."""
    return F.nullif(cell, F.lit(""))


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, or return null. Numbers must use plain notation and fit without rounding."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, TimestampNTZType):
        return cell.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = rf"\A-?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?\z"
    else:
        raise TypeError(f"CSV cells cannot be read as {data_type.simpleString()}")
    return F.when(cell.rlike(pattern), cell.try_cast(data_type))
