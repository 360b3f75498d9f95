"""Load audits that trace delivered rows from the raw feeds to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.comparison import matched_condition_names
from tillhouse.functions.money import revenue, to_cents
from tillhouse.operators.joins import (
    apply_bloom_filter,
    measure_keys,
    prefilter_by_keys,
    filter_by_exact_keys,
    salted_join,
)
from tillhouse.operators.ranking import get_earliest_records
from tillhouse.operators.sequences import in_short_sequence
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    HISTORY_FEED,
    INVALID_CONDITION,
    RAW_COLUMNS,
    VALID_CONDITION,
    clean_lines,
)
from tillhouse.plans.daily import compute_load_quality
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.plans.silver_view import (
    LINE_KEY,
    get_first_valid_lines,
    build_merged_lines,
    get_latest_lines,
    open_silver,
)
from tillhouse.schemas import ARRIVAL_ORDER, FILE_POSITION, LINE_VALUE_COLUMNS, MONEY
from tillhouse.scratch import materialize
from tillhouse.session import clone_session_with_smaller_tasks
from tillhouse.sources.feeds import FeedFolder, Feeds

# Inclusive upper bound of each lag bucket, in days. Longer lags fall into LAST_LAG_BUCKET.
LAG_BUCKETS = {"early": -1, "0-7": 7, "8-31": 31, "32-92": 92}
LAST_LAG_BUCKET = "93+"


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid, invalid and inserted row counts per daily load, with silver's row count before and after."""
    feeds = FeedFolder(spark, data_dir)
    inserted = (
        open_silver(spark, data_dir)
        .by_daily_load()
        .totals(LOAD_TIMESTAMP)
        .selectExpr(LOAD_TIMESTAMP, "line_count AS inserted")
    )
    load_stats = (
        compute_load_quality(feeds[DAILY_FEED])
        .join(inserted, LOAD_TIMESTAMP, "full")
        .fillna(0, ["inserted"])
    )
    running_totals = in_short_sequence(
        load_stats, [], [LOAD_TIMESTAMP], totals={"silver_after": F.col("inserted")}
    )
    return running_totals.filter(F.isnotnull(LOAD_TIMESTAMP)).selectExpr(
        LOAD_TIMESTAMP,
        "source_file_name",
        "total_rows - invalid_rows AS incoming_valid",
        "invalid_rows AS incoming_invalid",
        "inserted",
        "silver_after - inserted AS silver_before",
        "silver_after",
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's lag from order date to load date, showing how far back it restates revenue."""
    lag = F.datediff(F.to_date(LOAD_TIMESTAMP), "order_date")
    bucket = F.coalesce(
        *(F.when(lag <= days, name) for name, days in LAG_BUCKETS.items()),
        F.lit(LAST_LAG_BUCKET),
    )
    return (
        open_silver(spark, data_dir)
        .lines.groupBy("source_file_name", bucket.alias("lag_band"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_date").alias("order_dates"),
            F.min("order_date").alias("oldest_order_date"),
            F.max(lag).alias("max_lag_days"),
            revenue(F.sum("sales")),
        )
    )


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows and sum their sales by file and reason, across the initial build and the daily loads."""
    feeds = FeedFolder(spark, data_dir)
    history = clean_lines(feeds[HISTORY_FEED], HISTORY_FEED)
    initial_rejects = (
        get_latest_lines(history)
        .unionByName(history.filter("row_id IS NULL"))
        .filter(INVALID_CONDITION)
    )
    daily_rejects = get_earliest_records(
        clean_lines(feeds[DAILY_FEED], DAILY_FEED).filter(INVALID_CONDITION),
        FILE_POSITION,
        ARRIVAL_ORDER,
    )
    return (
        initial_rejects.unionByName(daily_rejects)
        .groupBy("source_file_name", "rejection_reason")
        .agg(
            F.count("*").alias("rejected_rows"),
            to_cents(F.sum("sales")).alias("sales_total"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts and sales per file by outcome: 'silver', 'invalid', 'superseded' or 'resent'.

    Each row first gets a provisional outcome, as if deduplication had dropped it. Offsetting entries then move
    the surviving row for each key to its actual outcome, so the duplicates of a key never need to be co-located.
    """
    feeds = FeedFolder(spark, data_dir)
    history, daily = (
        clean_lines(feeds[name], name) for name in (HISTORY_FEED, DAILY_FEED)
    )

    def build_entry_sql(alias: str, outcome: str, sign: str = "+") -> str:
        return (
            f"struct({alias}.feed AS table_name, {alias}.source_file_name, {outcome} AS outcome, "
            f"{sign}1 AS row_count, {sign}{alias}.sales AS sales)"
        )

    all_lines = history.unionByName(daily).alias("line")
    provisional_outcome = (
        f"CASE WHEN row_id IS NULL THEN 'invalid' WHEN feed = '{HISTORY_FEED}' THEN 'superseded' "
        f"WHEN {VALID_CONDITION} THEN 'resent' ELSE 'invalid' END"
    )
    deduplicated = (
        get_latest_lines(history)
        .alias("old")
        .join(
            get_first_valid_lines(feeds[DAILY_FEED]).alias("new"),
            F.expr("old.row_id = new.row_id"),
            "full",
        )
    )
    has_valid_history = f"old.row_id IS NOT NULL AND old.{VALID_CONDITION}"
    adjustments = [
        build_entry_sql("old", "'superseded'", "-"),
        build_entry_sql("old", f"if({has_valid_history}, 'silver', 'invalid')"),
        build_entry_sql("new", "'resent'", "-"),
        build_entry_sql("new", f"if({has_valid_history}, 'resent', 'silver')"),
    ]
    entries = all_lines.selectExpr(
        f"inline(array({build_entry_sql('line', provisional_outcome)}))"
    ).unionByName(
        deduplicated.selectExpr(f"inline(array({', '.join(adjustments)}))").filter(
            "table_name IS NOT NULL"
        )
    )
    return (
        entries.groupBy("table_name", "source_file_name", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(F.sum("sales")).cast("double").alias("sales_total"),
        )
        .filter("row_count > 0")
    )


def _find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Return the daily feed's keys that are duplicated within that feed or also appear in the history."""
    history, daily = (
        feeds[name].select(*LINE_KEY, F.lit(name).alias("feed")).dropna()
        for name in (HISTORY_FEED, DAILY_FEED)
    )
    candidate_keys = apply_bloom_filter(history, measure_keys(daily, LINE_KEY)).union(
        daily
    )
    is_resent = (F.count("*") > 1) & F.bool_or(F.col("feed") == DAILY_FEED)
    return (
        candidate_keys.groupBy(*LINE_KEY)
        .agg(is_resent.alias("resent"))
        .filter("resent")
        .select(*LINE_KEY)
    )


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid daily rows that the insert-only merge ignores although their values differ from silver's.

    A row with a unique key cannot conflict with silver, so only rows with duplicate keys are fully sorted and joined.
    In memory these rows take many times their compressed size, so tasks are kept small and the rows are never broadcast.
    """
    feeds = FeedFolder(clone_session_with_smaller_tasks(spark), data_dir)
    duplicate_keys = measure_keys(materialize(_find_duplicate_keys(feeds)), LINE_KEY)
    history, daily = (
        prefilter_by_keys(feeds[name], duplicate_keys)
        for name in (HISTORY_FEED, DAILY_FEED)
    )
    silver = filter_by_exact_keys(build_merged_lines(history, daily), duplicate_keys)

    source_columns = {name: RAW_COLUMNS.get(name, name) for name in LINE_VALUE_COLUMNS}
    existing = silver.selectExpr(
        "row_id",
        "source_file_name AS silver_file",
        *(f"{raw} AS held_{name}" for name, raw in source_columns.items()),
    )
    joined = salted_join(
        clean_lines(daily, DAILY_FEED).filter(VALID_CONDITION),
        materialize(existing),
        LINE_KEY,
        ARRIVAL_ORDER,
        "inner",
        daily,
    )
    changed_columns = matched_condition_names(
        {
            name: F.expr(f"{raw} IS DISTINCT FROM held_{name}")
            for name, raw in source_columns.items()
        }
    )
    difference = (
        (F.col("sales") - F.col("held_sales")).cast(MONEY).alias("sales_difference")
    )
    conflicts = joined.select(
        *ARRIVAL_ORDER,
        "row_id",
        "silver_file",
        changed_columns.alias("changed_columns"),
        difference,
    )
    return conflicts.filter("changed_columns != ''").distinct()
