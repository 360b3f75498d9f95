"""Naive Bayes classification of products into categories from the words in their names.

The model consists only of counts, so leave-one-out prediction just subtracts a product's own counts. Each product
is predicted from all the others, so accuracy on the labelled products is free of label leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.plans.cleaning import standardize
from tillhouse.plans.dimensions import PRODUCTS
from tillhouse.scratch import materialize, measure
from tillhouse.sources.feeds import FeedFolder

# Pseudo-count that smooths each word's counts towards the category prior, limiting the influence of rare words.
PRIOR_PRODUCTS = 20

# Log-probabilities are summed as fixed-point integers so the result does not depend on summation order.
_LOG_SCALE = 1_000_000


def predict_categories(products: DataFrame) -> DataFrame:
    """Compute ``predicted_category`` for rows of ``product_id``, ``product_name`` and a nullable ``known_category``.

    Each known category becomes a count column, so category cardinality should be low.
    """
    products = materialize(products)
    labelled = products.filter("known_category IS NOT NULL")
    category_counts = dict(
        labelled.groupBy("known_category").count().orderBy("known_category").collect()
    )
    if not category_counts:
        return products.selectExpr(
            "product_id", "known_category", "known_category AS predicted_category"
        )

    # Add an empty token to every name so that explode does not drop names without letters.
    words = F.array_union(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"(\p{L}+)")), F.lit([""])
    )
    product_words = products.select(
        "product_id", "known_category", F.explode(words).alias("word")
    )
    one_hot = [
        F.col("known_category").eqNullSafe(category).cast("int")
        for category in category_counts
    ]
    has_label = F.isnotnull("known_category").cast("int")
    word_counts = product_words.groupBy("word").agg(
        F.sum(has_label).alias("uses"),
        *(F.sum(flag).alias(f"uses_{index}") for index, flag in enumerate(one_hot)),
    )

    def to_fixed_point_log(probability: Column) -> Column:
        return F.round(F.ln(probability) * _LOG_SCALE).cast("long")

    def score_category(index: int, category: str) -> Column:
        prior = F.try_divide(
            category_counts[category] - one_hot[index],
            sum(category_counts.values()) - has_label,
        )
        posterior = (
            F.col(f"uses_{index}") - one_hot[index] + prior * PRIOR_PRODUCTS
        ) / (F.col("uses") - has_label + PRIOR_PRODUCTS)
        score = to_fixed_point_log(prior) + F.sum(
            to_fixed_point_log(F.try_divide(posterior, prior))
        )
        return F.when(
            prior > 0, F.struct(score.alias("score"), F.lit(category).alias("category"))
        )

    best = F.array_max(
        F.array(
            *(
                score_category(index, category)
                for index, category in enumerate(category_counts)
            )
        )
    )
    return (
        join_lookup(
            product_words, measure(word_counts), ["word"], spread_by=["product_id"]
        )
        .groupBy("product_id", "known_category")
        .agg(best["category"].alias("predicted_category"))
    )


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every named product's category from its name, to impute missing or invalid categories."""
    feeds = FeedFolder(spark, data_dir)
    valid_categories = (
        standardize(feeds["categories"])
        .selectExpr("category", "category AS known_category")
        .distinct()
    )
    named_products = PRODUCTS.current(feeds).filter("product_name != ''")
    labelled = join_lookup(
        named_products,
        measure(valid_categories),
        ["category"],
        spread_by=["product_id"],
    )
    return predict_categories(
        labelled.select("product_id", "product_name", "known_category")
    )
