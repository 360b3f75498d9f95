from collections import Counter

from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.plans.corrections import daily_upsert_latest


def test_upsert_shuffles_unchanged_rows_only_to_count_keys_and_repartition_by_month(
    spark_at_scale, plain_dir
):
    with stages_run(spark_at_scale) as stages:
        action_counts = Counter(
            row.action
            for row in daily_upsert_latest(spark_at_scale, plain_dir).collect()
        )
    assert action_counts == {"kept": LINES - 1, "updated": 1, "inserted": 1}
    assert count_large_shuffles(stages) == 3
