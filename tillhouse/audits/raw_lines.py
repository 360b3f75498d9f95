"""Data profiling for the raw order-line feeds, including duplicates and invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillhouse.functions.distinct import distinct_estimate, distinct_sketch
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.validation import Rule, all_failed_rules
from tillhouse.plans.cleaning import (
    DAILY_FEED,
    HISTORY_FEED,
    INVALID_CONDITION,
    clean_all_lines,
    clean_lines,
)
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.schemas import ARRIVAL_ORDER, MONEY, ORDER_LINE
from tillhouse.scratch import materialize
from tillhouse.session import clone_session_with_smaller_tasks
from tillhouse.sources.feeds import FeedFolder, Feeds

# More granular than the rejection reasons: each rule checks one defect in one column, and a null fails only its null rule.
DEFECT_RULES = (
    Rule("key_null", "row_id IS NULL"),
    Rule("sales_null", "sales IS NULL"),
    Rule("quantity_null", "quantity IS NULL"),
    Rule("sales_negative", "sales < 0"),
    Rule("quantity_not_positive", "quantity <= 0"),
    Rule("order_date_null", "raw_order_date IS NULL"),
    Rule("order_date_bad", "raw_order_date IS NOT NULL AND order_date IS NULL"),
    Rule("ship_date_null", "raw_ship_date IS NULL"),
    Rule("ship_date_bad", "raw_ship_date IS NOT NULL AND ship_date IS NULL"),
    Rule("ship_before_order", "ship_date < order_date"),
)

HOT_KEY_PERCENT = 1
SAMPLE_ROWS_PER_REASON = 100


def _union_feeds(feeds: Feeds) -> DataFrame:
    history, daily = (
        feeds[name].withColumn("table_name", F.lit(name))
        for name in (HISTORY_FEED, DAILY_FEED)
    )
    return history.unionByName(daily)


def profile_columns(
    df: DataFrame, group_column: str, groups: list[str], schema: StructType
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus string length or numeric range, per group and column.

    All columns share one scan and one shuffle of their distinct values, which are pre-aggregated in each task.
    Every group in ``groups`` is reported, even if it has no rows.
    """

    def build_cell_struct(field: StructField) -> Column:
        slot_types = {"text": StringType, "whole": IntegralType}
        target_slot = next(
            (
                slot
                for slot, slot_type in slot_types.items()
                if isinstance(field.dataType, slot_type)
            ),
            "amount",
        )
        slots = (
            (F.col(field.name) if slot == target_slot else F.lit(None))
            .cast(data_type)
            .alias(slot)
            for slot, data_type in (
                ("text", "string"),
                ("whole", "long"),
                ("amount", MONEY),
            )
        )
        return F.struct(F.lit(field.name).alias("column_name"), *slots)

    cells = df.select(group_column, F.inline(F.array(*map(build_cell_struct, schema))))
    placeholder_rows = (
        df.sparkSession.range(1)
        .select(F.explode(F.lit(groups)).alias(group_column))
        .to(df.schema)
    )
    zero_counts = placeholder_rows.select(
        group_column, F.inline(F.array(*map(build_cell_struct, schema))), F.lit(0)
    )
    value_counts = (
        cells.groupBy(*cells.columns)
        .agg(F.count("*").alias("times"))
        .union(zero_counts)
    )
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.col("amount").cast("double")
    )
    is_null = F.isnull("text") & numeric_value.isNull()
    return value_counts.groupBy(group_column, "column_name").agg(
        F.sum("times").alias("row_count"),
        F.sum(F.when(is_null, F.col("times")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(
            F.col("column_name").isin(
                [
                    field.name
                    for field in schema
                    if isinstance(field.dataType, StringType)
                ]
            ),
            F.sum(F.expr("if(text != trim(text), times, 0)")),
        ).alias("padded_count"),
        F.max(F.length("text")).alias("max_length"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def find_hot_values(df: DataFrame, columns: list[str], min_percent: float) -> DataFrame:
    """Return each string column's non-null values that occur in at least ``min_percent`` of rows, with their counts.

    The first pass finds frequent items with a fixed number of counters per column, which allows false positives
    but no false negatives. The second pass counts only those candidates.
    """
    candidates = df.freqItems(columns, min_percent / 200).first()
    candidate_columns = (
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(columns, candidates)
    )
    counts = (
        df.select(*candidate_columns)
        .unpivot([], columns, "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
    )
    return counts.filter(
        F.isnotnull("key_value")
        & (F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of both order-line feeds, to compare the daily files with the history."""
    feeds = FeedFolder(clone_session_with_smaller_tasks(spark), data_dir)
    return profile_columns(
        _union_feeds(feeds), "table_name", [HISTORY_FEED, DAILY_FEED], ORDER_LINE
    )


def rule_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by their full set of failed rules, since the rejection reason shows only the first failure."""
    failed_rules = F.coalesce(
        F.nullif(all_failed_rules(DEFECT_RULES), F.lit("")), F.lit("none")
    )
    lines = clean_all_lines(FeedFolder(spark, data_dir)).withColumns(
        {"table_name": F.col("feed"), "failed_rules": failed_rules}
    )
    counts = lines.groupBy("table_name", "failed_rules").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("table_name")),
    )


def approx_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per file, per feed and overall in one scan, without shuffling the keys."""
    per_file = (
        _union_feeds(FeedFolder(spark, data_dir))
        .groupBy("table_name", "source_file_name")
        .agg(
            F.count("*").alias("all_rows"),
            F.count("row_id").alias("keyed"),
            distinct_sketch("row_id").alias("keys"),
        )
    )
    scopes = "stack(3, 'file', source_file_name, 'table', table_name, 'all', 'all') AS (scope, scope_name)"
    return (
        per_file.selectExpr("*", scopes)
        .groupBy("scope", "scope_name")
        .agg(
            F.sum("all_rows").alias("total_rows"),
            F.sum(F.col("all_rows") - F.col("keyed")).alias("null_keys"),
            distinct_estimate("keys").alias("distinct_keys"),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and location ids that occur in at least 1% of history rows, without counting all ids."""
    key_columns = [dimension.key for dimension in DIMENSIONS]
    return find_hot_values(
        FeedFolder(spark, data_dir)[HISTORY_FEED], key_columns, HOT_KEY_PERCENT
    )


def rejected_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 100 distinct invalid history rows per rejection reason for manual review.

    Rows are ordered by a hash of their identifying columns, so the sample is uniform and independent of input order.
    """
    lines = clean_lines(FeedFolder(spark, data_dir)[HISTORY_FEED], HISTORY_FEED)
    invalid = materialize(
        lines.filter(INVALID_CONDITION)
        .select(*ARRIVAL_ORDER, "row_id", "rejection_reason")
        .distinct()
    )
    sample = get_top_n_per_group(
        invalid,
        ["rejection_reason"],
        [F.xxhash64(*ARRIVAL_ORDER), *ARRIVAL_ORDER],
        SAMPLE_ROWS_PER_REASON,
    )
    reason_counts = invalid.groupBy("rejection_reason").agg(
        F.count("*").alias("reason_rows")
    )
    return sample.join(reason_counts, "rejection_reason").select(
        *invalid.columns, "reason_rows"
    )
