"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.feeds import make_feed_df, make_order_line
from tillhouse.operators.joins import join_lookup, filter_new_records
from tillhouse.operators.typos import build_one_edit_edges
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.gold import revenue_by
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.silver import SilverTables
from tillhouse.plans.silver_view import SilverView, open_silver
from tillhouse.reports.affinity import product_copurchase_rank
from tillhouse.reports.customers import customer_order_history
from tillhouse.reports.revenue import (
    best_product_per_region,
    top_five_products,
    top_region,
)
from tillhouse.scratch import measure
from tillhouse.session import BROADCAST_LIMIT_SETTING
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.folders import exists
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changes import log_changes


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the intermediate DataFrames that a job writes to Parquet, keyed by path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


def shuffled_columns(node):
    """Return the names of all columns that pass through an Exchange at or below a physical plan node."""
    node_columns = (
        re.findall(r"(\w+)#", node.output().toString())
        if node.nodeName() == "Exchange"
        else []
    )
    child_columns = (
        shuffled_columns(node.children().apply(index))
        for index in range(node.children().size())
    )
    return set(node_columns).union(*child_columns)


def test_silver_shuffles_each_feed_once_after_partial_deduplication(
    spark, sample_dir, plan_of
):
    plan = plan_of(open_silver(spark, sample_dir).lines)
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(row_id"] * 2
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_report_prunes_unused_columns_and_dimensions(spark, sample_dir, plan_of):
    plan = plan_of(revenue_by(open_silver(spark, sample_dir), "region"), "formatted")
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    cleaning_columns = {
        "row_id",
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "ingestion_timestamp",
        "line_no",
    }
    assert scanned_columns == {*cleaning_columns, "location_id", "region"}
    assert "PushedFilters: [IsNotNull(row_id)]" in plan


@pytest.mark.parametrize("job", [top_five_products, top_region])
def test_top_n_reports_avoid_global_sort(spark, sample_dir, plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, sample_dir))


def test_reports_on_materialized_silver_avoid_joins_and_prune_partitions(
    spark, warehouse, odd_dir, plan_of
):
    feeds = FeedFolder(spark, odd_dir)
    SilverTables(warehouse, Snapshots.take(feeds), by_month=True).rebuild(
        feeds["order_items"]
    )
    january_df = (
        warehouse.table("silver_orders").read().filter("order_month = '2023-01'")
    )
    plan = plan_of(best_product_per_region(SilverView(january_df)))
    assert "Join" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*= 2023-01", plan)


def test_small_batch_merge_does_not_shuffle_existing_keys(spark, plan_of):
    existing_df = spark.range(10**12)
    plan = plan_of(filter_new_records(spark.range(3), existing_df, ["id"]))
    joins = re.findall(r"(\w+Join) .* (Left\w+)", plan)
    assert joins == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]


def test_table_over_limit_is_not_broadcast_regardless_of_compression(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    lookup = measure(
        session.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    )
    facts_df = session.range(1000)
    assert "SortMergeJoin" in plan_of(join_lookup(facts_df, lookup, ["id"], ["id"]))
    assert "SortMergeJoin" not in plan_of(
        join_lookup(facts_df, lookup.select("id"), ["id"], ["id"])
    )


def test_gold_and_reports_are_built_from_two_silver_scans(
    spark_at_scale, odd_dir, stored_steps, plan_of
):
    feeds = FeedFolder(spark_at_scale, odd_dir)
    silver = SilverTables(Warehouse.temporary(spark_at_scale), Snapshots.take(feeds))
    silver.rebuild(feeds["order_items"])
    stored_steps.clear()
    GoldLayer(silver).rebuild()
    scans = [
        re.findall(r"FileScan parquet \S*silver_orders", plan_of(df))
        for df in stored_steps.values()
    ]
    assert list(map(len, scans)) == [1, 1]


def test_name_variants_are_built_only_after_hashes_match(spark_at_scale, stored_steps):
    build_one_edit_edges(
        spark_at_scale.range(3).selectExpr(
            "id AS node", "repeat('ab', int(id)) AS text"
        )
    )
    candidates_df = next(
        df for df in stored_steps.values() if df.columns == ["node", "form", "position"]
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().executedPlan()
    assert "form" not in shuffled_columns(plan)
    assert "text" not in shuffled_columns(plan.children().head().children().head())


def test_page_rank_at_scale_materializes_basket_items_once_and_cleans_up_iterations(
    spark_at_scale, odd_dir, stored_steps
):
    product_copurchase_rank(spark_at_scale, odd_dir)
    assert not any(
        {"basket", "score"} <= set(df.columns) for df in stored_steps.values()
    )
    iteration_paths = [
        path for path, df in stored_steps.items() if df.columns[-1] in ("pool", "score")
    ]
    assert [exists(spark_at_scale, path) for path in iteration_paths] == [
        False
    ] * 30 + [True]


def test_customer_order_history_shuffles_once_without_hot_keys(
    spark_at_scale, sample_dir, stored_steps, plan_of
):
    plan = plan_of(customer_order_history(spark_at_scale, sample_dir))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(customer_id"]
    assert not any("rangepartitioning" in plan_of(df) for df in stored_steps.values())


def test_log_changes_prunes_unused_change_log_columns(
    spark, warehouse, stored_steps, plan_of
):
    table = warehouse.table("changes")
    for load in (1, 2):
        log_changes(table, make_feed_df(spark, [make_order_line(1, load, sales=load)]))
    scans = re.findall(
        r"FileScan parquet \S*changes\[(.*?)\]",
        "".join(map(plan_of, stored_steps.values())),
    )
    expected_columns = {
        "row_id",
        "version",
        "ingestion_timestamp",
        "line_no",
        "fingerprint",
        "sales",
    }
    assert [set(re.findall(r"(\w+)#", scan)) for scan in scans] == [expected_columns]
