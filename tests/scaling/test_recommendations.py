from tests.comparison import assert_same_rows
from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.models import recommendations


def test_propagation_step_shuffles_purchases_once_even_when_chunked(
    spark_at_scale, monkeypatch
):
    def make_purchases_df(session):
        id_exprs = [
            "id DIV 40 AS customer_id",
            "id % 40 + 40 * (id DIV 1000) AS product_id",
        ]
        numeric_id_exprs = [
            "customer_id AS customer_id_number",
            "product_id AS product_id_number",
        ]
        count_exprs = [
            "1L AS lines",
            "40L AS customer_id_lines",
            "25L AS product_id_lines",
            "25L AS buyers",
        ]
        return session.range(LINES).selectExpr(
            *id_exprs, *numeric_id_exprs, *count_exprs
        )

    monkeypatch.setattr(recommendations, "PROPAGATION_STEPS", 2)
    monkeypatch.setattr(recommendations, "_LINES_PER_PIECE", 16)
    with stages_run(spark_at_scale) as stages:
        groups = recommendations.taste_groups(make_purchases_df(spark_at_scale))
    assert count_large_shuffles(stages) == 2 + 2 * recommendations.PROPAGATION_STEPS
    assert_same_rows(
        groups.rows.collect(),
        [(customer_id, customer_id // 25 * 40) for customer_id in range(100)],
    )
