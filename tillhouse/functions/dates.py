"""Strict date parsing and calendar keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format used by the source feeds.
FEED_DATE_PATTERN = "dd-MM-yyyy"

_FIELDS = ("yyyy", "MM", "dd")


def parse_date_strict(column: str, pattern: str = FEED_DATE_PATTERN) -> Column:
    """Parse a string column as a date, returning null unless it matches ``pattern`` exactly and is a valid date.

    ``pattern`` must contain ``yyyy``, ``MM`` and ``dd`` once each, with ASCII separators. The fields are sliced
    as bytes and cast, which is much faster than ``to_date`` or a regular expression and does not depend on
    ANSI mode or the time parser policy. The cast rejects any field that is not all digits, except for a
    one-digit day followed by padding, and it accepts year 0. Those two cases are checked explicitly.
    """

    def slice_bytes(start: int, length: int) -> str:
        return f"substr(binary(`{column}`), {start + 1}, {length})"

    year, month, day = (
        slice_bytes(pattern.index(field), len(field)) for field in _FIELDS
    )
    format_checks = [
        f"octet_length(`{column}`) = {len(pattern)}",
        *(
            f"{slice_bytes(offset, 1)} = binary('{char}')"
            for offset, char in enumerate(pattern)
            if not char.isalpha()
        ),
        f"{slice_bytes(pattern.index('dd') + 1, 1)} BETWEEN binary('0') AND binary('9')",
        f"{year} != binary('0000')",
    ]
    iso_date = f"string(concat({year}, binary('-'), {month}, binary('-'), {day}))"
    return F.expr(
        f"if({' AND '.join(format_checks)}, try_cast({iso_date} AS date), NULL)"
    )


def month_key(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(date, "yyyy-MM")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
