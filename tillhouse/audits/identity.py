"""Entity resolution for product and customer ids, using connected components over equal or similar names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tillhouse.operators.typos import build_one_edit_edges
from tillhouse.plans.dimensions import CUSTOMERS
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FeedFolder

# Shorter names produce too many false matches at edit distance 1.
MIN_MATCH_LENGTH = 5


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that share a current or historical name, since reports rank products by name."""
    products = FeedFolder(spark, data_dir)["products"].filter("product_id IS NOT NULL")
    product_names = products.selectExpr(
        "product_id AS node", "trim(product_name) AS name"
    ).filter("name != ''")

    # All ids that share a name end up in one component, so count each name once, under its smallest id.
    name_counts = (
        product_names.groupBy("name")
        .agg(F.min("node").alias("node"))
        .selectExpr("node", "1 AS names")
    )
    nodes = (
        name_counts.union(products.selectExpr("product_id", "0"))
        .groupBy("node")
        .agg(F.sum("names").alias("names"))
    )
    groups = connected_components(
        nodes, build_edges_by_shared_key(product_names, ["name"]), sums=["names"]
    )
    return groups.select(
        F.col("node").alias("product_id"), "group_id", "group_size", "group_names"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts whose current names, ignoring case and padding, are within edit distance 1."""
    customers = CUSTOMERS.current(FeedFolder(spark, data_dir))
    accounts = materialize(
        customers.select(
            F.col("customer_id").alias("node"),
            normalize_text("customer_name").alias("text"),
        )
    )
    matchable = accounts.filter(F.length("text") >= MIN_MATCH_LENGTH)
    names = matchable.groupBy("text").agg(F.min("node").alias("node"))
    exact_edges, fuzzy_edges = run_concurrently(
        spark,
        [
            lambda: build_edges_by_shared_key(matchable, ["text"]),
            lambda: build_one_edit_edges(materialize(names)),
        ],
    )
    groups = connected_components(
        accounts.select("node"), exact_edges.unionByName(fuzzy_edges)
    )
    return groups.select(F.col("node").alias("customer_id"), "group_id", "group_size")
