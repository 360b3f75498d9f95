import re

from tests.feeds import ingested_row, make_order_line, write_feeds
from tests.scaling.traffic import LINES, count_large_shuffles, plans_run, stages_run
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.silver import SilverTables
from tillhouse.session import clone_session
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.layers import start_daily_merge
from tillhouse.streaming.runner import read_feed_stream


def test_streaming_merge_shuffles_silver_only_during_initial_build(
    spark_at_scale, plain_dir, tmp_path
):
    feeds = FeedFolder(spark_at_scale, plain_dir)
    warehouse = Warehouse.temporary(spark_at_scale)
    landing_dir = str(tmp_path / "landing")
    feeds["daily_items"].write.parquet(landing_dir)
    with stages_run(spark_at_scale) as stages:
        start_daily_merge(
            read_feed_stream(spark_at_scale, landing_dir, "daily_items"),
            feeds,
            warehouse,
        ).awaitTermination()
    assert warehouse.table("silver_orders").read().count() == LINES + 1
    assert count_large_shuffles(stages) == 2


def test_streaming_merge_does_not_sort_rows_on_write(
    spark_at_scale, plain_dir, tmp_path
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    spark = clone_session(spark_at_scale, {max_writers_key: "0"})
    feeds = FeedFolder(spark, plain_dir)
    warehouse = Warehouse.temporary(spark)
    landing_dir = str(tmp_path / "landing")
    feeds["daily_items"].write.parquet(landing_dir)
    with plans_run(spark) as plans:
        start_daily_merge(
            read_feed_stream(spark, landing_dir, "daily_items"), feeds, warehouse
        ).awaitTermination()
    assert (
        warehouse.table("silver_orders")
        .read()
        .filter("customer_name IS NOT NULL")
        .count()
        == LINES + 1
    )
    assert any("WriteFiles" in plan and "silver_orders" in plan for plan in plans)
    assert not any(re.search(r"load_day#\d+ ASC", plan) for plan in plans)
    assert spark.conf.get(max_writers_key) == "0"


def test_small_batch_does_not_shuffle_entire_dimension(spark_at_scale, tmp_path):
    customers = [
        ingested_row(0, i, customer_id=f"C{i}", customer_name=f"N{i}")
        for i in range(LINES)
    ]
    daily_rows = [
        make_order_line(1, 1, customer_id="C7"),
        make_order_line(2, 1, customer_id="C8", sales=-1),
    ]
    feeds = FeedFolder(
        spark_at_scale,
        write_feeds(tmp_path, daily_items=daily_rows, customers=customers),
    )
    silver = SilverTables(Warehouse.temporary(spark_at_scale), Snapshots.take(feeds))
    with stages_run(spark_at_scale) as stages:
        silver.merge(feeds["daily_items"])
    assert silver.orders.read().select("row_id", "customer_name").collect() == [
        (1, "N7")
    ]
    assert silver.rejects.read().select("row_id", "customer_name").collect() == [
        (2, "N8")
    ]
    assert count_large_shuffles(stages) == 0
