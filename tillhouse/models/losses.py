"""Predicting which order lines lose money.

A line loses money when its discount exceeds the product's margin on the list price. That margin is not
known when the order is placed, so it is estimated per product from historical lines, smoothed towards the
sub-category mean for products with few lines. A logistic regression maps the headroom (estimated margin
minus discount) to a loss probability.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.holdout import with_holdout
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions import PRODUCTS
from tillhouse.plans.silver_view import LINE_KEY, open_silver
from tillhouse.scratch import measure

# Smoothing pseudo-count: the parent group's estimate is weighted as this many order lines.
PRIOR_LINES = 3

# Training lines are aggregated into headroom bins, so the regression iterates over a few thousand rows at most.
_HEADROOM_STEPS = 1000

# Margins are summed as fixed-point integers so the result does not depend on summation order.
_MARGIN_SCALE = 1_000_000


def _smoothed_mean_sql(total: str, count: str, prior: str) -> str:
    """Build a SQL expression for a mean that shrinks towards ``prior`` when ``count`` is low."""
    return f"(coalesce({total}, 0) + {PRIOR_LINES} * {prior}) / (coalesce({count}, 0) + {PRIOR_LINES})"


def _with_headroom(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``headroom``: the expected list margin minus the discount. Estimates are leave-one-out to avoid leakage."""
    margin = "1 - (1 - double(profit) / double(sales)) * (1 - double(discount))"
    scaled_margin = f"bigint(least(greatest({margin}, -1), 1) * {_MARGIN_SCALE})"
    lines = lines.withColumn(
        "margin",
        F.expr(f"if(holdout OR sales = 0 OR discount IS NULL, NULL, {scaled_margin})"),
    )

    product_totals = (
        lines.filter("margin IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.sum("margin").alias("margins"),
            F.count("*").alias("lines"),
            F.sum("discount").alias("discounts"),
        )
    )
    product_stats = measure(
        product_totals.join(
            products.select("product_id", "sub_category"), "product_id", "full"
        ),
        margin=F.expr("coalesce(sum(margins) / sum(lines), 0)"),
        discount=F.expr("coalesce(double(sum(discounts)) / sum(lines), 0)"),
    )
    mean_margin, mean_discount = (
        f"double('{product_stats.observed[name]}')" for name in ("margin", "discount")
    )

    group_margin = F.expr(
        _smoothed_mean_sql("sum(margins)", "sum(lines)", mean_margin)
    ).alias("group_margin")
    sub_category_margins = measure(
        product_stats.rows.groupBy("sub_category").agg(group_margin)
    )
    margin_lookup = join_lookup(
        product_stats.rows,
        sub_category_margins,
        ["sub_category"],
        spread_by=["product_id"],
    )
    margin_lookup = product_stats.bounding(
        margin_lookup.select("product_id", "margins", "lines", "group_margin")
    )

    leave_one_out = ("margins - coalesce(margin, 0)", "lines - int(margin IS NOT NULL)")
    expected_margin = f"{_smoothed_mean_sql(*leave_one_out, f'coalesce(group_margin, {mean_margin})')} / {_MARGIN_SCALE}"
    headroom = f"least(greatest({expected_margin} - coalesce(double(discount), {mean_discount}), -1), 1)"
    binned_headroom = F.expr(
        f"rint({headroom} * {_HEADROOM_STEPS}) / {_HEADROOM_STEPS}"
    )
    return join_lookup(lines, margin_lookup, ["product_id"], LINE_KEY).withColumn(
        "headroom", binned_headroom
    )


def _fit_loss_probability(training: DataFrame) -> Column:
    """Fit the model and return the loss probability as an expression over ``headroom`` and ``no_discount``."""
    feature_cols = ["headroom", "no_discount"]
    bins = training.groupBy(
        *feature_cols, F.col("is_loss").cast("double").alias("label")
    ).count()
    counts = measure(bins, labels=F.collect_set("label"))
    if len(counts.observed["labels"]) < 2:
        return F.lit(max(counts.observed["labels"], default=0.0))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        counts.rows
    )
    model = LogisticRegression(weightCol="count", regParam=1e-5, maxIter=30).fit(
        assembled
    )
    terms = (
        F.col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.tolist())
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)


def predict_losses(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the actual ``is_loss`` and predicted ``loss_probability`` for holdout lines with a non-null profit."""
    split = with_holdout(
        lines.select(
            "row_id", "order_date", "product_id", "sales", "discount", "profit"
        )
    )
    flags = {
        "is_loss": F.col("profit") < 0,
        "no_discount": F.isnull("discount").cast("double"),
    }
    features = _with_headroom(split.filter("profit IS NOT NULL"), products).withColumns(
        flags
    )
    probability = _fit_loss_probability(features.filter("NOT holdout"))
    return features.filter("holdout").select(
        "row_id", "is_loss", probability.alias("loss_probability")
    )


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which order lines in the last 90 days lose money, using their product, discount and earlier lines."""
    silver = open_silver(spark, data_dir)
    return predict_losses(silver.lines, PRODUCTS.current(silver.feeds))
