from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.operators.joins import apply_bloom_filter, filter_new_records
from tillhouse.scratch import measure


def test_batch_too_large_to_broadcast_does_not_shuffle_existing_keys(spark_at_scale):
    existing_df = spark_at_scale.range(LINES)
    batch_df = spark_at_scale.range(0, LINES + 1, 40)
    with stages_run(spark_at_scale) as stages:
        assert filter_new_records(batch_df, existing_df, ["id"]).collect() == [(LINES,)]
    assert count_large_shuffles(stages) == 0


def test_bloom_filter_keeps_all_matches_with_mixed_key_types_and_nulls(spark):
    df = spark.range(LINES).selectExpr("nullif(id, 0) AS key")
    keys = measure(spark.range(0, LINES, 40).selectExpr("int(nullif(id, 0)) AS key"))
    retained_keys = {row.key for row in apply_bloom_filter(df, keys).collect()}
    assert retained_keys >= {None, *range(40, LINES, 40)}
    assert len(retained_keys) < LINES / 10
