"""Regression model for the shipping cost of an order line.

Cost grows sublinearly with the line's value and is multiplied by ship mode and priority factors, so the
model is linear in log space. The log transform also limits the influence of outliers, such as amounts
entered a hundred times too large.
"""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.models.holdout import with_holdout
from tillhouse.plans.silver_view import open_silver
from tillhouse.schemas import MONEY

# Feature hashing needs no vocabulary, so free text in the priority column cannot inflate the model.
_HASHED_FEATURES = 256

# Offset added to amounts to avoid log(0).
_CENT = 0.01
_LOG_LARGEST_AMOUNT = math.log(10 ** (MONEY.precision - MONEY.scale))


def predict_shipping_costs(lines: DataFrame) -> DataFrame:
    """Return a ``predicted_cost`` for lines with no shipping cost ('missing') and for 'holdout' lines."""
    split_df = with_holdout(
        lines.select(
            "row_id",
            "order_date",
            "ship_mode",
            "order_priority",
            "sales",
            "quantity",
            "shipping_cost",
        )
    )
    log_sales = F.log1p("sales")
    feature_cols = {
        "ship_mode": normalize_text("ship_mode"),
        "order_priority": normalize_text("order_priority"),
        "log_sales": log_sales,
        "log_sales_squared": log_sales * log_sales,
        "log_quantity": F.ln("quantity"),
    }
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(feature_cols), outputCol="features"
    )
    label = F.ln(F.greatest(F.col("shipping_cost").cast("double"), F.lit(0.0)) + _CENT)
    features_df = hasher.transform(
        split_df.withColumns({**feature_cols, "label": label})
    )
    training_df = features_df.filter("NOT holdout AND shipping_cost IS NOT NULL")
    scoring_df = features_df.filter("holdout OR shipping_cost IS NULL")

    min_label, max_label = training_df.select(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = scoring_df.withColumn(
            "prediction", F.lit(math.log(_CENT) if min_label is None else min_label)
        )
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )

    cost = F.greatest(
        F.exp(F.least("prediction", F.lit(_LOG_LARGEST_AMOUNT))) - _CENT, F.lit(0.0)
    )
    role = F.when(F.isnull("shipping_cost"), "missing").otherwise("holdout")
    return predictions.select(
        "row_id",
        role.alias("role"),
        "shipping_cost",
        F.round(cost, 2).alias("predicted_cost"),
    )


def shipping_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shipping costs and predict costs for the last 90 days, which are held out for evaluation."""
    return predict_shipping_costs(open_silver(spark, data_dir).lines)
