"""Tests for warehouse tables, scratch storage and CSV files."""

import atexit
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.feeds import make_feed_df, ingested_row, make_order_line
from tillhouse.schemas import FEED_SCHEMAS, ORDER_LINE, SOURCE_SCHEMAS
from tillhouse.scratch import (
    materialize,
    measure,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)
from tillhouse.session import (
    BROADCAST_LIMIT_SETTING,
    get_broadcast_limit,
    clone_session,
)
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.csv_lines import extract_file_headers, read_lines, scan_text
from tillhouse.sources.folders import exists
from tillhouse.sources.warehouse import Warehouse


def values(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(key, value, part)")


def test_replace_overwrites_schema(spark, warehouse):
    table = warehouse.table("things")
    assert table.replace(spark.range(3)) == 3
    assert table.replace(values(spark, "(1, 'a', 1)")) == 1
    assert table.read().collect() == [(1, "a", 1)]


def test_append_matches_columns_by_name_and_evolves_schema_without_rewrite(
    spark, warehouse
):
    table = warehouse.table("things", partition_by="part")
    table.append(values(spark, "(1, 'a', 1)"))
    original_files = set(table.read().inputFiles())
    table.append(spark.sql("SELECT 1 AS part, 'new' AS note, 2 AS key"))
    assert_same_rows(
        table.read().select("key", "value", "note").collect(),
        [(1, "a", None), (2, None, "new")],
    )
    assert original_files < set(table.read().inputFiles())


def test_insert_new_skips_existing_keys(spark, warehouse):
    table = warehouse.table("things")
    assert table.insert_new(values(spark, "(1, 'first', 1)"), ["key"]) == 1
    incoming_df = values(spark, "(1, 'second', 1)", "(2, 'second', 1)")
    assert [table.insert_new(incoming_df, ["key"]) for _ in range(2)] == [1, 0]
    assert_same_rows(table.read().collect(), [(1, "first", 1), (2, "second", 1)])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("things", partition_by="part")
    table.replace(values(spark, "(1, 'old', 1)", "(NULL, 'old', 1)", "(2, 'old', 2)"))
    unaffected_files = {path for path in table.read().inputFiles() if "part=2" in path}
    table.upsert(values(spark, "(NULL, 'new', 1)", "(3, 'new', 3)"), ["key"])
    assert_same_rows(
        table.read().collect(),
        [(1, "old", 1), (None, "new", 1), (2, "old", 2), (3, "new", 3)],
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_exchange_clears_partition_when_last_row_is_moved(spark, warehouse):
    table = warehouse.table("things", partition_by="part")
    table.replace(values(spark, "(1, 'old', 'x')", "(2, 'old', 'y')"))
    table.exchange(
        table.stage(table.read().filter("key = 1")),
        table.stage(values(spark, "(1, 'moved', 'y')")),
        ["key"],
    )
    assert_same_rows(table.read().collect(), [(1, "moved", "y"), (2, "old", "y")])


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("things", partition_by="part")
    table.replace(values(spark, "(1, 'old', 1)"))
    with pytest.raises(Exception, match="task failed on purpose"):
        table.overwrite_partitions(
            table.read().withColumn("value", F.raise_error("task failed on purpose")),
            ["1"],
        )
    assert table.read().collect() == [(1, "old", 1)]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_replace_preserves_rows_and_can_be_retried(
    spark, warehouse, partition_by
):
    table = warehouse.table("things", partition_by, gather=False)
    table.replace(values(spark, "(1, 'old', 1)"))
    failing_df = spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('task failed on purpose')) AS key", "2 AS part"
    )
    with pytest.raises(Exception, match="task failed on purpose"):
        table.replace(failing_df)
    assert table.read().collect() == [(1, "old", 1)]
    assert table.replace(table.read().withColumn("part", F.lit(2))) == 1
    assert table.read().collect() == [(1, "old", 2)]


def test_keyed_table_appends_changes_and_reads_latest_versions(spark, warehouse):
    table = warehouse.keyed_table("things", ["key"], private=["part"])
    table.replace(values(spark, "(1, 'old', 1)", "(NULL, 'old', 1)", "(2, 'old', 1)"))
    original_files = set(table.versions.read().inputFiles())
    changes_df = values(spark, "(NULL, 'new', 1)", "(2, 'gone', 1)")
    assert (
        table.put(
            changes_df.selectExpr(
                "*", "2 AS row_version", "value = 'gone' AS row_removed"
            )
        )
        == 2
    )
    assert original_files < set(table.versions.read().inputFiles())

    new_warehouse = Warehouse(spark, f"{warehouse.schema}_later", warehouse.location)
    new_warehouse.attach_stored_tables()
    assert_same_rows(
        new_warehouse.table("things").read().collect(), [(1, "old"), (None, "new")]
    )
    assert [keyed_table.compact() for keyed_table in new_warehouse.keyed_tables()] == [
        2
    ]
    assert_same_rows(
        new_warehouse.table("things").read().collect(), [(1, "old"), (None, "new")]
    )


def test_temporary_schema_is_dropped_at_exit(spark, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    warehouse = Warehouse.temporary(spark)
    warehouse.keyed_table("things", ["id"]).replace(spark.range(1))
    exit_handlers[0]()
    assert not spark.catalog.databaseExists(warehouse.schema)


def test_uncommitted_files_from_interrupted_write_are_excluded(spark, tmp_path):
    table = Warehouse(spark, "interrupted", str(tmp_path)).table("things")
    table.replace(spark.range(1))
    task_output_dir = (
        tmp_path / "things" / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    spark.range(1, 2).write.parquet(str(task_output_dir))
    table.insert_new(spark.range(1, 2), ["id"])
    assert sorted(row.id for row in table.read().collect()) == [0, 1]


def test_tables_from_previous_session_can_be_attached_updated_and_replaced(
    spark, tmp_path
):
    warehouse = Warehouse(spark, "earlier", str(tmp_path / "100% of the tables"))
    warehouse.table("things", partition_by="part").replace(
        values(spark, "(1, 'old', 1)")
    )
    new_warehouse = Warehouse(spark, f"{warehouse.schema}_later", warehouse.location)
    new_warehouse.attach_stored_tables()
    table = new_warehouse.table("things", partition_by="part")
    assert table.read().collect() == [(1, "old", 1)]
    table.upsert(values(spark, "(1, 'updated', 1)"), ["key"])
    assert table.read().collect() == [(1, "updated", 1)]
    table.replace(values(spark, "(2, 'new', 2)"))
    assert table.read().collect() == [(2, "new", 2)]


def test_empty_table_from_previous_session_accepts_inserts(spark, warehouse):
    df = values(spark, "(1, 'new', 1)")
    warehouse.table("things", partition_by="part").replace(df.limit(0))
    new_warehouse = Warehouse(spark, f"{warehouse.schema}_later", warehouse.location)
    new_warehouse.attach_stored_tables()
    table = new_warehouse.table("things", partition_by="part")
    assert table.insert_new(df, ["key"]) == 1
    assert table.read().collect() == [(1, "new", 1)]


def test_replace_does_not_overwrite_files_missing_from_catalog(spark, tmp_path):
    untracked_file = tmp_path / "things" / "notes.txt"
    untracked_file.parent.mkdir()
    untracked_file.write_text("keep me")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        Warehouse(spark, "occupied", str(tmp_path)).table("things").replace(
            spark.range(1)
        )
    assert untracked_file.read_text() == "keep me"


def test_materialize_writes_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).rpartition(":")[2].lstrip("/")
    assert all(folder in path for path in materialize(spark.range(1)).inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    [outer_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        [inner_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert exists(spark, inner_file)
    assert [exists(spark, path) for path in (outer_file, inner_file)] == [True, False]


@pytest.mark.parametrize(
    ("master", "own_heap", "executor_heap", "megabytes"),
    [
        ("local[2]", "1g", "64g", 32),
        ("local[2]", "32G", "1g", 128),
        ("yarn", "32g", "4096m", 64),
    ],
)
def test_broadcast_limit_scales_with_smallest_heap(
    master, own_heap, executor_heap, megabytes
):
    settings = {"spark.driver.memory": own_heap, "spark.executor.memory": executor_heap}
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(master=master)
    )
    assert get_broadcast_limit(session) == megabytes * 2**20


def test_cluster_requires_checkpoint_folder():
    def make_mock_session(master, checkpoint_folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_folder}, sparkContext=context
        )

    assert (
        get_checkpoint_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_mock_session("local[2]", None)).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_mock_session("yarn", None))


def test_size_is_measured_in_uncompressed_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    measured = measure(
        session.range(3).selectExpr(
            "id", "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS list"
        )
    )
    assert measured.count == 3
    assert [measured.select(name).small for name in ("id", "text", "list")] == [
        True,
        False,
        False,
    ]


def test_csv_round_trip_preserves_text_and_converts_empty_strings_to_null(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(' ,"\\\n\r\t#\0\U0001f600', repeat=length)
    ]
    records = [(text, None, text) for text in texts]
    columns = SOURCE_SCHEMAS["customers"].names
    df = make_feed_df(
        spark,
        [ingested_row(**dict(zip(columns, record))) for record in records],
        "customers",
    ).select(*columns)
    path = new_scratch_path(spark)
    write_csv(df, path)
    expected = [tuple(text or None for text in record) for record in records]
    assert_same_rows(
        read_csv(spark, path, SOURCE_SCHEMAS["customers"]).select(*columns).collect(),
        expected,
    )


def test_csv_round_trip_preserves_typed_values(spark_at_scale):
    records = [
        make_order_line(
            2**63 - 1, load=1, sales="-9999999999999.99999", profit="0.00001"
        ),
        make_order_line(None, line_no=1, quantity=None),
        make_order_line(3, ingestion_timestamp=datetime(2024, 1, 1)),
    ]
    source_df = make_feed_df(spark_at_scale, records)
    path = new_scratch_path(spark_at_scale)
    write_csv(source_df, path)
    actual_df = read_csv(spark_at_scale, path, FEED_SCHEMAS["order_items"]).select(
        *source_df.columns
    )
    assert actual_df.schema == FEED_SCHEMAS["order_items"]
    assert_same_rows(actual_df.collect(), source_df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_name(spark, tmp_path, line_end):
    path = tmp_path / "lines.csv"
    path.write_bytes(
        line_end.join(
            ["sales,channel,row_id", '1.5,"web",7', '2,shop,"8"', ""]
        ).encode()
    )
    df = read_csv(spark, str(path), ORDER_LINE).select(
        "row_id", "sales", "channel", "quantity"
    )
    assert df.collect() == [(7, 1.5, "web", None), (8, 2, "shop", None)]


def test_large_csv_with_quoted_newlines_is_split_across_partitions(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "300"})
    markets = [f'"{i}"' + "\n,\r\n" * (i % 90) for i in range(100)]
    escaped = (market.replace('"', '""') for market in markets)
    records = (f'{i},"{market}"' for i, market in enumerate(escaped))
    (tmp_path / "one file.csv").write_bytes(
        "\r\n".join(["region,market", *records]).encode()
    )
    assert (
        scan_text(session, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 50
    )
    rows = (
        read_csv(session, str(tmp_path), SOURCE_SCHEMAS["regions"])
        .orderBy("origin.position")
        .collect()
    )
    assert [(row.region, row.market) for row in rows] == [
        (str(i), text) for i, text in enumerate(markets)
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_only_lines_with_invalid_values_or_unbalanced_quotes_are_malformed(
    spark, tmp_path, multi_line
):
    path = tmp_path / "lines.csv"
    path.write_text('row_id,sales\n1,n/a\n"2,1\n3,1\n4,"1\n5,1\n6,1"\n7,1\n')
    rows = (
        read_csv(spark, str(path), ORDER_LINE, multi_line)
        .orderBy("origin.line")
        .collect()
    )
    actual = [row.line_text if row.malformed else row.row_id for row in rows]
    assert actual == ["1,n/a", '"2,1', 3, '4,"1', 5, '6,1"', 7]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    files = {
        "a.csv": [f"line {line_no}" * (line_no % 3) for line_no in range(1, 200)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(session, str(tmp_path)).collect(), expected)


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,sales\n", encoding="utf-8-sig")
    assert extract_file_headers(
        read_lines(spark, str(tmp_path))
    ).rows.first().header == ["row_id", "sales"]
