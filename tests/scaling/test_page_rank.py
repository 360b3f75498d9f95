import pytest

from tests.scaling.traffic import count_large_shuffles, stages_run
from tillhouse.operators.baskets import Baskets, compute_page_rank
from tillhouse.session import BROADCAST_LIMIT_SETTING, clone_session


def test_iteration_needs_only_one_value_per_item_to_fit_broadcast_limit(spark):
    n_items, iterations = 600, 3
    session = clone_session(spark, {BROADCAST_LIMIT_SETTING: str(8 * n_items)})
    star_graph_df = session.range(10 * (n_items - 1)).selectExpr(
        "id", f"explode(array(0L, 1 + id % {n_items - 1})) AS product"
    )
    baskets = Baskets.of(star_graph_df, "id", "product")
    with stages_run(spark) as stages:
        scores = dict(compute_page_rank(baskets, iterations, 0.85).collect())
    assert count_large_shuffles(stages, 20 * (n_items - 1)) == 2

    hub_rank = leaf_rank = 1 / n_items
    for _ in range(iterations):
        hub_rank, leaf_rank = 0.15 / n_items + 0.85 * leaf_rank * (
            n_items - 1
        ), 0.15 / n_items + 0.85 * hub_rank / (n_items - 1)
    assert scores == pytest.approx(
        {0: hub_rank, **dict.fromkeys(range(1, n_items), leaf_rank)}
    )
