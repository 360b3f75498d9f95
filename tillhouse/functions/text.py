"""Text normalization. Only the space character counts as padding or as a word separator."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: object) -> str:
    """Quote a value as a SQL string literal. Braces are escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", str(value)) + "'"


def title_cased(text: Column | str) -> Column:
    """Trim text and convert it to title case."""
    return F.initcap(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that matching ignores padding and case."""
    return F.lower(F.trim(text))


def remove_char_at(text: str, position: Column) -> Column:
    """Remove the code point at the 1-based ``position``. Position 0 returns the text unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
