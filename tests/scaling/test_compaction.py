from tests.scaling.traffic import LINES, stages_run
from tillhouse.plans.compaction import (
    compact_appended_partitions,
    get_partition_file_stats,
)


def test_compaction_writes_partitions_without_buffering_rows(spark, warehouse):
    table = warehouse.table("lines", partition_by="month")
    df = spark.range(LINES).selectExpr("id AS row_id", "concat('m', id % 5) AS month")
    table.replace(df.filter("row_id >= 10"))
    table.append(df.filter("row_id < 10"))
    with stages_run(spark) as stages:
        compact_appended_partitions(table)
    assert [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == LINES
    ] == [0]
    assert [row.files for row in get_partition_file_stats(table).collect()] == [1] * 5
    assert sorted(table.read().collect()) == df.collect()
