"""Cleaning and validation applied to every order line, regardless of how it is ingested."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import FEED_DATE_PATTERN, parse_date_strict
from tillhouse.functions.text import title_cased
from tillhouse.operators.columns import with_columns_no_pushdown
from tillhouse.operators.validation import Rule, first_failed_rule
from tillhouse.sources.feeds import Feeds

# The two order-line feeds: historical data for the initial load, and daily incremental files.
HISTORY_FEED = "order_items"
DAILY_FEED = "daily_items"

# Rejection reasons in order of precedence. "unknown" means a missing or unparseable date.
LINE_RULES = (
    Rule("row_id is null", "row_id IS NULL"),
    Rule("sales is null", "sales IS NULL"),
    Rule("quantity is null", "quantity IS NULL"),
    Rule("sales < 0", "sales < 0"),
    Rule("quantity <= 0", "quantity <= 0"),
    Rule("ship_date < order_date", "ship_date < order_date"),
    Rule("unknown", "order_date IS NULL OR ship_date IS NULL"),
)

VALID_CONDITION = "rejection_reason IS NULL"
INVALID_CONDITION = "rejection_reason IS NOT NULL"

# A load or period with more than this percentage of invalid rows indicates an upstream problem.
INVALID_PERCENT_LIMIT = 10

# Standardization function for each text column. Other text columns are left unchanged.
TEXT_RULES: Mapping[str, Callable[[str], Column]] = {
    "segment": title_cased,
    "region": title_cased,
    "ship_mode": F.trim,
    "category": F.trim,
    "product_name": F.trim,
}

DATE_COLUMNS = ("order_date", "ship_date")

# Maps each order-line column that cleaning modifies to the column that preserves its raw value.
RAW_COLUMNS = {name: f"raw_{name}" for name in (*DATE_COLUMNS, "ship_mode")}


def standardize(
    df: DataFrame, rules: Mapping[str, Callable[[str], Column]] = TEXT_RULES
) -> DataFrame:
    """Apply the text standardization rules to the matching columns of ``df``."""
    return df.withColumns(
        {name: rules[name](name) for name in df.columns if name in rules}
    )


def clean_lines(
    df: DataFrame,
    feed: str,
    rules: Sequence[Rule] = LINE_RULES,
    date_patterns: Sequence[str] = (FEED_DATE_PATTERN,),
) -> DataFrame:
    """Parse dates, standardize text and tag each line with its ``feed`` and ``rejection_reason``.

    No rows are dropped: invalid rows are tagged with the first rule they fail.
    """
    raw_values = {raw_name: F.col(name) for name, raw_name in RAW_COLUMNS.items()}
    parsed_dates = {
        name: F.coalesce(
            *(parse_date_strict(name, pattern) for pattern in date_patterns)
        )
        for name in DATE_COLUMNS
    }
    parsed_df = standardize(
        with_columns_no_pushdown(df.withColumns(raw_values), parsed_dates)
    )
    return parsed_df.withColumns(
        {"feed": F.lit(feed), "rejection_reason": first_failed_rule(rules)}
    )


def clean_all_lines(feeds: Feeds) -> DataFrame:
    """Clean and union both order-line feeds, keeping duplicates and invalid rows."""
    return clean_lines(feeds[HISTORY_FEED], HISTORY_FEED).unionByName(
        clean_lines(feeds[DAILY_FEED], DAILY_FEED)
    )
