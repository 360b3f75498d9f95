from tests.scaling.traffic import LINES
from tillhouse.audits.deliveries import redelivered_loads


def test_aggregates_records_per_file_before_sorting(spark, plain_dir, capsys):
    loads_df = redelivered_loads(spark, plain_dir)
    loads_df.explain()
    assert capsys.readouterr().out.rpartition("Sort ")[2].count("Exchange") == 2
    assert max(row.records for row in loads_df.collect()) == LINES
