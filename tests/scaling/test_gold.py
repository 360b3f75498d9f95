from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.refresh import refresh_dimensions
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.feeds import FeedFolder


def test_dimension_refresh_does_not_shuffle_unchanged_rows(spark, warehouse, plain_dir):
    feeds = FeedFolder(spark, plain_dir)
    stale_feeds = {
        **feeds,
        "customers": feeds["customers"].filter("customer_name != 'Renamed'"),
    }
    silver = SilverTables(warehouse, Snapshots.take(stale_feeds))
    silver.rebuild(feeds["order_items"])
    GoldLayer(silver).rebuild()
    with stages_run(spark) as stages:
        refresh_dimensions(SilverTables(warehouse, Snapshots.take(feeds)))
    assert count_large_shuffles(stages) == 0
    orders_df = silver.orders.read()
    assert (
        orders_df.count(),
        orders_df.filter("customer_name = 'Renamed'").count(),
    ) == (LINES, LINES // 200)
