from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.scratch import materialize
from tillhouse.sources.csv_files import read_csv, write_csv


def test_tables_and_intermediate_results_use_zstd_compression(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.append(spark.range(3))
    files = [*table.read().inputFiles(), *materialize(spark.range(3)).inputFiles()]
    assert {path.rsplit(".", 2)[1] for path in files} == {"zstd"}


def test_compressed_csv_round_trips(spark, tmp_path):
    source_df = spark.range(3).selectExpr(
        "string(id) AS region", "concat('a', char(10), 'b') AS market"
    )
    write_csv(source_df, str(tmp_path / "regions"), compression="gzip")
    assert list((tmp_path / "regions").glob("*.gz"))
    loaded_df = read_csv(spark, str(tmp_path / "regions"), SOURCE_SCHEMAS["regions"])
    assert sorted(loaded_df.select(*source_df.columns).collect()) == source_df.collect()
