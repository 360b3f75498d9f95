from tests.scaling.traffic import LINES, stages_run
from tillhouse.audits.raw_lines import bronze_column_profile
from tillhouse.session import clone_session
from tillhouse.sources.feeds import FeedFolder


def test_profiling_uses_smaller_input_partitions_than_plain_scan(spark, plain_dir):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "16k"})
    baseline_partitions = FeedFolder(session, plain_dir)[
        "order_items"
    ].rdd.getNumPartitions()
    with stages_run(spark) as stages:
        assert (
            max(
                row.distinct_count
                for row in bronze_column_profile(session, plain_dir).collect()
            )
            == LINES
        )
    assert (
        max(stage.numTasks() for stage in stages if stage.inputRecords() > LINES)
        >= 4 * baseline_partitions
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16k"
