"""Market basket analysis reports. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    compute_page_rank,
    count_cooccurring_items,
)
from tillhouse.plans.silver_view import open_silver
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

PAIR_MIN_ORDERS = 3

SET_MIN_ORDERS = 5
SET_MIN_SHARE = Fraction(2, 10_000)

PAGE_RANK_ITERATIONS = 15
PAGE_RANK_DAMPING = 0.85


def _load_order_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(
        open_silver(spark, data_dir).lines, basket="order_id", item="product_id"
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, and compute their lift."""
    baskets = _load_order_baskets(spark, data_dir)
    expected_orders = (
        F.col("baskets_a").cast("double") * F.col("baskets_b") / baskets.count
    )
    return find_frequent_pairs(baskets, PAIR_MIN_ORDERS).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("baskets").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("baskets") / expected_orders).alias("lift"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets of any size that appear in at least five orders and 0.02% of all orders."""
    baskets = _load_order_baskets(spark, data_dir)
    min_orders = max(SET_MIN_ORDERS, math.ceil(SET_MIN_SHARE * baskets.count))
    return find_frequent_itemsets(baskets, min_orders).select(
        F.array_join("items", ",").alias("product_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
        (F.col("baskets") / baskets.count).alias("support"),
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank score and neighbour count in the co-purchase graph."""
    baskets = _load_order_baskets(spark, data_dir)
    neighbour_counts, scores = run_concurrently(
        spark,
        [
            lambda: materialize(count_cooccurring_items(baskets)),
            lambda: compute_page_rank(baskets, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING),
        ],
    )
    return neighbour_counts.join(scores, "item").selectExpr(
        "item AS product_id", "partners AS neighbours", "score"
    )
