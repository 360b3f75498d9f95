from tests.scaling.traffic import count_large_shuffles, stages_run
from tillhouse.plans.backfill import late_dimension_backfill


def test_backfill_joins_both_late_dimensions_with_one_key_shuffle_and_one_row_shuffle(
    spark_at_scale, plain_dir
):
    with stages_run(spark_at_scale) as stages:
        assert late_dimension_backfill(spark_at_scale, plain_dir).collect() == []
    assert count_large_shuffles(stages) == 2
