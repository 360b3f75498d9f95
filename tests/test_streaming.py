"""Test that streaming results match the batch jobs across restarts, batch boundaries and replayed batches."""

from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter

import pytest

from tests.comparison import assert_same_rows
from tests.feeds import (
    HEADER,
    csv_text,
    make_feed_df,
    write_landing_file,
    ingested_row,
    make_order_line,
    load_timestamp,
    make_edge_case_feeds,
    write_feeds,
)
from tillhouse.plans.csv_intake import CsvIngestor
from tillhouse.plans.daily import daily_merge
from tillhouse.plans.gold import gold_sales_daily
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changes import log_changes, start_change_log
from tillhouse.streaming.header_match import start_header_match
from tillhouse.streaming.layers import start_folder_ingest
from tillhouse.streaming.live_revenue import start_product_board
from tillhouse.streaming.reject_monitor import start_reject_monitor
from tillhouse.streaming.runner import read_feed_stream


@pytest.fixture
def odd_loads():
    load_key = itemgetter("ingestion_timestamp")
    return [
        list(rows)
        for _, rows in groupby(
            sorted(make_edge_case_feeds()["daily_items"], key=load_key), load_key
        )
    ]


def deliver(spark, landing_dir, loads, feed="daily_items"):
    """Write each load to a landing file and return a stream that reads one file per trigger."""
    for rows in loads:
        write_landing_file(landing_dir, feed, rows)
    return read_feed_stream(spark, str(landing_dir), feed, maxFilesPerTrigger=1)


def test_csv_files_are_ingested_into_bronze_exactly_once_across_restart(
    spark, warehouse, tmp_path
):
    (tmp_path / "b.csv").write_text(
        "\n".join(
            [
                HEADER,
                csv_text(make_order_line(1)),
                "",
                "not,a,line",
                csv_text(make_order_line(1)),
            ]
        )
    )
    start_folder_ingest(str(tmp_path), warehouse).awaitTermination()
    (tmp_path / "a.csv").write_text(HEADER)
    start_folder_ingest(str(tmp_path), warehouse).awaitTermination()
    ingestor = CsvIngestor(warehouse)
    assert_same_rows(
        ingestor.file_totals().collect(), [("a.csv", 0, 0, 0.0), ("b.csv", 2, 1, 20.0)]
    )
    assert ingestor.quarantine.read().select("line_no", "line_text").collect() == [
        (4, "not,a,line")
    ]


def test_leaderboard_retains_revenue_of_products_outside_top_n(
    spark, warehouse, tmp_path
):
    products = [
        ingested_row(0, index, product_id=name, product_name=name)
        for index, name in enumerate("ABCD")
    ]
    feeds = FeedFolder(spark, write_feeds(tmp_path, products=products))
    first_load = [
        make_order_line(index, 1, product_id=name, sales=9 - index)
        for index, name in enumerate("ABCD")
    ]
    second_load = [
        make_order_line(7, 2, product_id="D", sales=4),
        make_order_line(2, 2, product_id="C", sales=50),
    ]
    leaderboards = []
    for load in (first_load, second_load):
        start_product_board(
            deliver(spark, tmp_path / "landing", [load]), feeds, warehouse
        ).awaitTermination()
        leaderboard_df = (
            warehouse.table("gold_product_board").read().orderBy("position")
        )
        leaderboards.append(leaderboard_df.select("product_name", "revenue").collect())
    assert leaderboards == [
        [("A", 9), ("B", 8), ("C", 7)],
        [("D", 10), ("A", 9), ("B", 8)],
    ]
    assert (
        warehouse.table("gold_product_sales_live_versions").read().count()
        == len(first_load) + 1
    )


def test_change_log_skips_only_unchanged_resent_records(spark, warehouse, tmp_path):
    first_load = [
        make_order_line(1, 1, 1, sales=1),
        make_order_line(1, 1, 2, sales=1),
        make_order_line(1, 1, 3, sales=None),
        make_order_line(None, 1, 4),
    ]
    second_load = [
        make_order_line(1, 2, 1, sales=None),
        make_order_line(1, 2, 2, sales=1),
        make_order_line(1, 2, 2, sales=1),
    ]
    for load in (first_load, second_load):
        start_change_log(deliver(spark, tmp_path, [load]), warehouse).awaitTermination()
    table = warehouse.table("order_line_changes")
    log_changes(table, make_feed_df(spark, first_load + second_load))
    changes_df = (
        table.read()
        .select("version", "line_no", "sales", "previous_sales")
        .orderBy("version")
    )
    assert changes_df.collect() == [(1, 1, 1, None), (2, 3, None, 1), (3, 2, 1, None)]


def test_reject_windows_keep_counts_across_restart_and_use_ingestion_timestamp(
    spark_at_scale, tmp_path
):
    warehouse = Warehouse.temporary(spark_at_scale)
    noon = datetime(2024, 3, 10, 12)
    before_noon_rows = [
        make_order_line(key, ingestion_timestamp=noon - timedelta(microseconds=1))
        for key in range(9)
    ]
    for load in (
        before_noon_rows,
        [make_order_line(9, ingestion_timestamp=noon, quantity=0)],
    ):
        write_landing_file(tmp_path, "daily_items", load)
        start_reject_monitor(str(tmp_path), warehouse).awaitTermination()
    windows = warehouse.table("reject_windows").read().orderBy("window_start").collect()
    assert [row.window_start for row in windows] == [
        noon + timedelta(hours=hours) for hours in range(-24, 1, 6)
    ]
    assert [row[2:] for row in windows] == [
        (9, 0, False),
        *[(10, 1, False)] * 3,
        (1, 1, True),
    ]


@pytest.mark.parametrize("lines_first", [True, False])
def test_headers_match_regardless_of_feed_arrival_order(
    spark, warehouse, tmp_path, lines_first
):
    lines = [
        make_order_line(1, 5),
        make_order_line(1, 5),
        make_order_line(2, 5, order_id=None),
        make_order_line(3, 20),
    ]
    after_window_timestamp = load_timestamp(7) + timedelta(microseconds=1)
    headers = [ingested_row(load, order_id="O1") for load in (2, 3, 3, 7)]
    headers += [
        ingested_row(5, order_id=None),
        ingested_row(order_id="O1", ingestion_timestamp=after_window_timestamp),
    ]
    for is_lines_batch in (lines_first, not lines_first):
        line_stream = deliver(
            spark, tmp_path / "lines", [lines if is_lines_batch else []]
        )
        header_stream = deliver(
            spark,
            tmp_path / "headers",
            [[] if is_lines_batch else headers],
            "order_headers",
        )
        start_header_match(line_stream, header_stream, warehouse).awaitTermination()
    matches_df = (
        warehouse.table("order_header_matches")
        .read()
        .select("row_id", "matching_headers", "first_header_at")
    )
    assert_same_rows(
        matches_df.collect(), [(1, 2, load_timestamp(3)), (2, 0, None), (3, 0, None)]
    )
