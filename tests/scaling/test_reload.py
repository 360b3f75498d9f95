from tests.scaling.traffic import LINES, stages_run
from tillhouse.plans.history import reload_history
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse


def test_large_reload_shuffles_only_keys_for_rows_without_duplicates(
    spark_at_scale, plain_dir
):
    silver = SilverTables(Warehouse.temporary(spark_at_scale))
    with stages_run(spark_at_scale) as stages:
        assert reload_history(
            silver, FeedFolder(spark_at_scale, plain_dir)["order_items"]
        ) == (LINES, 0)
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 14 * LINES
