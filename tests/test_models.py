"""Each model must outperform a simple baseline on holdout data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query_layers
from tests.feeds import make_order_line, write_feeds
from tillhouse.models import recommendations
from tillhouse.models.categories import predict_categories, product_category_imputation
from tillhouse.models.clusters import customer_value_clusters
from tillhouse.models.forecast import category_revenue_forecast
from tillhouse.models.losses import loss_line_classifier, predict_losses
from tillhouse.models.recommendations import (
    PRIOR_CUSTOMERS,
    product_recommendations,
    recommend,
)
from tillhouse.models.shipping import predict_shipping_costs, shipping_cost_model
from tillhouse.plans.dimensions import PRODUCTS
from tillhouse.plans.silver_view import open_silver
from tillhouse.scratch import measure

HOLDOUT_SPLIT_SQL = "(SELECT *, order_date > (SELECT max(order_date) - 90 FROM silver) AS holdout FROM silver)"


def negate_holdout_values(df, column):
    in_holdout = F.col("order_date") > F.date_sub(
        F.lit(df.agg(F.max("order_date")).first()[0]), 90
    )
    return df.withColumn(
        column, F.when(in_holdout, -F.col(column)).otherwise(F.col(column))
    )


def test_forecast_outperforms_training_mean_baseline(spark, larger_sample_dir):
    training_means = dict(
        query_layers(
            larger_sample_dir,
            """
            WITH span AS (SELECT max(order_date) - 28 AS last, last - min(order_date) + 1 AS days FROM silver)
            SELECT category, coalesce(sum(sales) FILTER (order_date <= last), 0) / days FROM silver, span
            GROUP BY category, days
            """,
        )
    )
    rows = category_revenue_forecast(spark, larger_sample_dir).collect()
    assert Counter(row.category for row in rows) == dict.fromkeys(training_means, 28)
    model_error = sum(abs(row.revenue - row.forecast) for row in rows)
    baseline_error = sum(
        abs(row.revenue - training_means[row.category]) for row in rows
    )
    assert model_error < baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_days(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(70)]
    lines = [
        make_order_line(
            offset,
            order_date=f"{day:%d-%m-%Y}",
            sales=day.isoweekday() if offset < 42 else 1000,
        )
        for offset, day in enumerate(days)
    ]
    rows = category_revenue_forecast(
        spark, write_feeds(tmp_path, order_items=lines)
    ).collect()
    assert {row.date: row.forecast for row in rows} == pytest.approx(
        {day: day.isoweekday() for day in days[42:]}
    )


def test_loss_classifier_outperforms_loss_rate_by_discount_baseline(
    spark, larger_sample_dir
):
    [(holdout_count, baseline_error)] = query_layers(
        larger_sample_dir,
        f"""
        WITH known AS (SELECT holdout, discount, (profit < 0)::INTEGER AS loss FROM {HOLDOUT_SPLIT_SQL} WHERE profit IS NOT NULL)
        SELECT count(*), avg((loss - rate) ** 2)
        FROM (SELECT *, avg(loss) FILTER (NOT holdout) OVER (PARTITION BY discount) AS rate FROM known)
        WHERE holdout
        """,
    )
    rows = loss_line_classifier(spark, larger_sample_dir).collect()
    assert len(rows) == holdout_count
    assert (
        fmean((row.is_loss - row.loss_probability) ** 2 for row in rows)
        < baseline_error
    )


def test_loss_classifier_does_not_leak_holdout_profits(spark, odd_dir):
    silver = open_silver(spark, odd_dir)
    original, perturbed = (
        predict_losses(df, PRODUCTS.current(silver.feeds)).drop("is_loss").collect()
        for df in (silver.lines, negate_holdout_values(silver.lines, "profit"))
    )
    assert original
    assert all(0 <= row.loss_probability <= 1 for row in original)
    assert_same_rows(original, perturbed)


def test_shipping_model_outperforms_fixed_share_of_sales_baseline(
    spark, larger_sample_dir
):
    [(missing_count, holdout_count, baseline_error)] = query_layers(
        larger_sample_dir,
        f"""
        SELECT count(*) - count(shipping_cost), count(shipping_cost) FILTER (holdout),
            avg(abs(shipping_cost - sales * share)) FILTER (holdout)
        FROM {HOLDOUT_SPLIT_SQL},
            (SELECT sum(shipping_cost) / sum(sales) AS share FROM {HOLDOUT_SPLIT_SQL} WHERE NOT holdout AND shipping_cost NOTNULL)
        """,
    )
    rows = shipping_cost_model(spark, larger_sample_dir).collect()
    assert Counter(row.role for row in rows) == {
        "missing": missing_count,
        "holdout": holdout_count,
    }
    errors = [
        abs(float(row.shipping_cost) - row.predicted_cost)
        for row in rows
        if row.role == "holdout"
    ]
    assert fmean(errors) < baseline_error


def test_shipping_model_does_not_leak_holdout_costs(spark, odd_dir):
    lines_df = open_silver(spark, odd_dir).lines
    original, perturbed = (
        predict_shipping_costs(df).drop("shipping_cost").collect()
        for df in (lines_df, negate_holdout_values(lines_df, "shipping_cost"))
    )
    assert original
    assert all(0 <= row.predicted_cost < float("inf") for row in original)
    assert_same_rows(original, perturbed)


def test_clustering_converges_outperforms_revenue_quintiles_and_is_deterministic(
    spark, spark_at_scale, larger_sample_dir
):
    rows, rerun_rows = (
        customer_value_clusters(session, larger_sample_dir)
        .orderBy("revenue", "customer_id")
        .collect()
        for session in (spark, spark_at_scale)
    )
    features = np.log1p([row[1:4] for row in rows])
    features /= features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(rows))
    clusters = np.array([row.cluster for row in rows])
    quintiles = indices * 5 // len(rows)
    assert rows == rerun_rows
    assert set(clusters) == set(range(5))
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.97
    assert (
        compute_squared_distances(clusters)[indices, clusters].sum()
        < compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


def get_purchases(folder):
    """Return each customer's purchased products as a pair of (training, holdout) mappings."""
    query = f"SELECT holdout, customer_id, product_id FROM {HOLDOUT_SPLIT_SQL} WHERE customer_id NOTNULL AND product_id NOTNULL"
    purchases = defaultdict(set), defaultdict(set)
    for is_holdout, customer, product in query_layers(folder, query):
        purchases[is_holdout][customer].add(product)
    return purchases


def get_validated_recommendations(spark, folder):
    """Return recommended products by customer, asserting each list is complete, ranked and excludes prior purchases."""
    train_purchases, _ = get_purchases(folder)
    all_products = set().union(*train_purchases.values())
    rows_by_customer = {customer: [] for customer in train_purchases}
    for row in product_recommendations(spark, folder).orderBy("position").collect():
        rows_by_customer[row.customer_id].append(row)
    for customer, rows in rows_by_customer.items():
        candidates = all_products - train_purchases[customer]
        assert [row.position for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert rows == sorted(rows, key=lambda row: -row.score)
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in rows_by_customer.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, larger_sample_dir):
    train_purchases, holdout_purchases = get_purchases(larger_sample_dir)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                [product for product in popular_products if product not in purchased][
                    :5
                ]
            )
        )
        for customer, purchased in train_purchases.items()
    )
    recommended = get_validated_recommendations(spark, larger_sample_dir)
    assert (
        sum(
            len(products & holdout_purchases[customer])
            for customer, products in recommended.items()
        )
        > baseline_hits
    )


def test_recommendations_match_brute_force_scoring(either_session, monkeypatch):
    rng = random.Random(4)
    all_products = [f"P{i:02}" for i in range(30)]
    popularity = [1 / rank for rank in range(1, 31)]
    customers = [
        f"{group}{i}"
        for group, size in {"a": 30, "b": 6, "c": 1}.items()
        for i in range(size)
    ]
    purchases = {
        customer: set(
            rng.choices(all_products, popularity, k=rng.choice([1, 3, 8, 40]))
        )
        for customer in customers
    }

    def group_by_id_prefix(purchases_df):
        return measure(
            purchases_df.selectExpr(
                "customer_id", "left(customer_id, 1) AS taste"
            ).distinct()
        )

    def get_top_five_products(customer):
        def compute_support(product):
            buyers = [buyer for buyer in customers if product in purchases[buyer]]
            return sum(buyer[0] == customer[0] for buyer in buyers) + len(
                buyers
            ) * PRIOR_CUSTOMERS / len(customers)

        candidates = set().union(*purchases.values()) - purchases[customer]
        return sorted(
            candidates, key=lambda product: (-compute_support(product), product)
        )[:5]

    monkeypatch.setattr(recommendations, "taste_groups", group_by_id_prefix)
    lines = [
        {"customer_id": customer, "product_id": product}
        for customer in customers
        for product in purchases[customer]
    ]
    recommended_df = recommend(
        either_session.createDataFrame(pa.Table.from_pylist(lines))
    ).drop("score")
    expected = [
        (customer, *ranked_product)
        for customer in customers
        for ranked_product in enumerate(get_top_five_products(customer), 1)
    ]
    assert_same_rows(recommended_df.collect(), expected)


def test_recommends_fewer_than_five_products_only_when_candidates_run_out(
    spark, odd_dir
):
    lengths = set(map(len, get_validated_recommendations(spark, odd_dir).values()))
    assert min(lengths) < max(lengths) == 5


def test_category_imputation_is_accurate_on_held_out_products(spark, larger_sample_dir):
    rows = product_category_imputation(spark, larger_sample_dir).collect()
    labelled = [row for row in rows if row.known_category is not None]
    category_counts = Counter(row.known_category for row in labelled)
    assert {row.predicted_category for row in rows} <= set(category_counts)
    accuracy = fmean(row.known_category == row.predicted_category for row in labelled)
    assert accuracy >= (1 + max(category_counts.values()) / len(labelled)) / 2


@pytest.mark.parametrize("own_category", ["Tools", "Lights", "Unique", None])
def test_category_prediction_does_not_leak_own_label(spark, own_category):
    products = {
        "product_id": ["own", "a", "b", "c", "digits"],
        "product_name": ["Odd Saw", "Hand saw", "Lamp", "Desk Lamp", "123"],
        "known_category": [own_category, "Tools", "Lights", "Lights", None],
    }
    predicted = {
        row[0]: row[2]
        for row in predict_categories(
            spark.createDataFrame(pa.table(products))
        ).collect()
    }
    assert predicted["own"] == "Lights"
    assert predicted["digits"] is not None
