from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.operators import joins
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.silver import silver_orders_build
from tillhouse.scratch import measure


def test_large_build_shuffles_keys_once_and_rows_once(spark_at_scale, plain_dir):
    with stages_run(spark_at_scale) as stages:
        orders_df = silver_orders_build(spark_at_scale, plain_dir)
    assert count_large_shuffles(stages) == 2
    assert (
        orders_df.filter(
            "customer_name IS NOT NULL AND product_name IS NOT NULL"
        ).count()
        == LINES
    )
    assert orders_df.filter("row_id = 5").select("sales").collect() == [(7,)]


def test_partitioned_join_matches_left_joins_and_spreads_skewed_key(spark_at_scale):
    facts_df = spark_at_scale.range(LINES).selectExpr(
        "id", "if(id % 5 = 0, id % 60, 1) AS a", "nullif(id % 9, 0) AS b"
    )
    lookup_a_df = spark_at_scale.range(50).selectExpr("id AS a", "id * 2 AS x")
    lookup_b_df = spark_at_scale.range(7).selectExpr("id AS b", "id * 3 AS y")
    joined_df = join_lookups(
        facts_df, {"a": measure(lookup_a_df), "b": measure(lookup_b_df)}, ["id"]
    )
    expected_df = facts_df.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left")
    assert_same_rows(
        joined_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < LINES * 0.7
    )


def test_lookup_key_shared_by_many_join_cells_is_not_requested_per_cell(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_CELL", LINES // 130)
    facts_df = spark_at_scale.range(0, LINES, 1, 1).selectExpr("id", "id % 100 AS key")
    lookup = measure(
        spark_at_scale.range(100).selectExpr("id AS key", "id * 2 AS value")
    )
    with stages_run(spark_at_scale) as stages:
        joined_rows = (
            join_lookups(facts_df, {"key": lookup}, ["id"], gather_by=F.lit(0))
            .select("id", "value")
            .collect()
        )
    assert sorted(joined_rows) == [(i, i % 100 * 2) for i in range(LINES)]
    assert count_large_shuffles(stages) == 2
