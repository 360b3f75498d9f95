"""Audits of dimensions and lookup tables against the order lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue, to_cents
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.cleaning import HISTORY_FEED, standardize
from tillhouse.plans.dimensions import CUSTOMERS, DIMENSIONS, Dimension
from tillhouse.plans.silver_view import open_silver
from tillhouse.scratch import materialize, measure
from tillhouse.sources.feeds import FeedFolder

# Maps each lookup table to the order-line column that determines its values and the columns to validate.
LOOKUP_LISTS = {
    "categories": ("product_id", ("category", "sub_category")),
    "regions": ("location_id", ("region", "market")),
    "ship_modes": ("ship_mode", ("ship_mode",)),
}

_MEMBER_KEY = ["dimension", "dimension_id"]


def _explode_dimension_keys(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the foreign keys into one row per order line and dimension."""
    key_columns = [
        F.col(dimension.key).alias(dimension.feed) for dimension in DIMENSIONS
    ]
    return lines_df.unpivot(list(columns), key_columns, *_MEMBER_KEY)


def _select_dimension_members(
    df: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    return df.select(
        F.lit(dimension.feed).alias("dimension"),
        F.col(dimension.key).alias("dimension_id"),
        *columns
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys and the extra rows that join fan-out would produce without deduplication."""
    feeds = FeedFolder(spark, data_dir)
    variant_dfs = (
        _select_dimension_members(
            feeds[dimension.feed].groupBy(dimension.key, *dimension.attributes).count(),
            dimension,
            "count",
        )
        for dimension in DIMENSIONS
    )
    duplicate_keys_df = (
        reduce(DataFrame.union, variant_dfs)
        .groupBy(*_MEMBER_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter("dimension_id IS NOT NULL AND row_count > 1")
    )
    fact_counts_df = (
        _explode_dimension_keys(feeds[HISTORY_FEED])
        .groupBy(*_MEMBER_KEY)
        .agg(F.count("*").alias("fact_rows"))
    )
    joined_df = duplicate_keys_df.join(fact_counts_df, _MEMBER_KEY, "left").fillna(
        0, ["fact_rows"]
    )
    return joined_df.withColumn(
        "extra_rows", F.col("fact_rows") * (F.col("row_count") - 1)
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in silver that match no dimension row, with their revenue and a suggested correction."""
    feeds = FeedFolder(spark, data_dir)
    dimension_keys_df = reduce(
        DataFrame.union,
        (
            _select_dimension_members(feeds[dimension.feed], dimension)
            for dimension in DIMENSIONS
        ),
    )
    dimension_keys_df = dimension_keys_df.dropna().distinct()
    fact_keys_df = (
        _explode_dimension_keys(
            open_silver(spark, data_dir).lines, "order_date", "sales"
        )
        .groupBy(*_MEMBER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            revenue(F.sum("sales")),
        )
    )
    normalized_key = normalize_text("dimension_id").alias("spelling")
    suggestions_df = dimension_keys_df.groupBy("dimension", normalized_key).agg(
        F.min("dimension_id").alias("suggested_id")
    )
    orphans_df = fact_keys_df.join(dimension_keys_df, _MEMBER_KEY, "left_anti").select(
        "*", normalized_key
    )
    return orphans_df.join(suggestions_df, ["dimension", "spelling"], "left").drop(
        "spelling"
    )


def lookup_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories, regions and ship modes in silver that are missing from the lookup tables."""
    feeds = FeedFolder(spark, data_dir)
    aggregates = open_silver(spark, data_dir).summed_by_each(
        *(key_column for key_column, _ in LOOKUP_LISTS.values())
    )

    def find_unmatched_values(lookup_name: str) -> DataFrame:
        key_column, value_columns = LOOKUP_LISTS[lookup_name]
        unmatched_df = (
            aggregates[key_column]
            .totals(*value_columns)
            .join(standardize(feeds[lookup_name]), list(value_columns), "left_anti")
        )
        first_value, second_value, *_ = [*map(F.col, value_columns), F.lit(None)]
        return unmatched_df.select(
            F.lit(lookup_name).alias("list_name"),
            first_value.alias("first_value"),
            second_value.alias("second_value"),
            "line_count",
            revenue(),
        )

    return reduce(DataFrame.union, map(find_unmatched_values, LOOKUP_LISTS))


def customer_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct customer IDs that the gold customer table merges because it groups by name."""
    feeds = FeedFolder(spark, data_dir)
    totals_by_id_df = (
        open_silver(spark, data_dir)
        .lines.groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales")
        )
    )
    names_df = (
        CUSTOMERS.current(feeds)
        .select("customer_id", F.col("customer_name").alias("customer"))
        .dropna()
    )
    customers_df = materialize(totals_by_id_df.join(names_df, "customer_id"))
    totals_by_name_df = customers_df.groupBy("customer").agg(
        F.count("*").alias("ids_with_name"),
        to_cents(F.sum("sales")).alias("name_revenue"),
    )
    collisions_df = join_lookup(
        customers_df,
        measure(totals_by_name_df.filter("ids_with_name > 1")),
        ["customer"],
        ["customer_id"],
        how="inner",
    )
    return collisions_df.select(
        "customer_id", "customer", "ids_with_name", "orders", revenue(), "name_revenue"
    )
