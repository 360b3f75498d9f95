"""Test the silver layer's validation and merge rules, idempotency and failure recovery."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.feeds import (
    split_by_load,
    make_feed_df,
    ingested_row,
    make_order_line,
    load_timestamp,
    write_feeds,
)
from tillhouse.operators.validation import Rule
from tillhouse.plans.backfill import backfill, build_dated_snapshots
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED, LINE_RULES, clean_lines
from tillhouse.plans.compaction import compact_appended_partitions
from tillhouse.plans.corrections import (
    apply_corrections,
    replay_rejects,
    get_superseded_lines_table,
    roll_back_load,
)
from tillhouse.plans.daily import merge_with_quality_gate
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.silver import SilverTables
from tillhouse.plans.silver_view import build_merged_lines
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Table, Warehouse


@pytest.fixture
def silver(warehouse):
    return SilverTables(warehouse)


@pytest.fixture
def silver_by_month(warehouse):
    return SilverTables(warehouse, by_month=True)


@pytest.fixture(params=["silver", "silver_by_month"])
def either_silver(request):
    return request.getfixturevalue(request.param)


def sales_by_key(table):
    return sorted((row.row_id, int(row.sales)) for row in table.read().collect())


def assert_same_tables(left, right):
    for left_table, right_table in (
        (left.orders, right.orders),
        (left.rejects, right.rejects),
    ):
        assert_same_rows(
            left_table.read().collect(),
            right_table.read().select(*left_table.read().columns).collect(),
        )


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_order_line(1, sales=0, ship_date="15-01-2024"), None),
        (make_order_line(None, line_no=2, sales=None), "row_id is null"),
        (
            make_order_line(3, sales=None, quantity=None, order_date="bad"),
            "sales is null",
        ),
        (make_order_line(4, sales=-1, quantity=None), "quantity is null"),
        (make_order_line(5, sales="-0.00001", quantity=0), "sales < 0"),
        (make_order_line(6, quantity=0, ship_date="14-01-2024"), "quantity <= 0"),
        (make_order_line(7, ship_date="14-01-2024"), "ship_date < order_date"),
        (make_order_line(8, order_date=None), "unknown"),
        (make_order_line(9, ship_date="2024-01-17"), "unknown"),
    ]
    cleaned_rows = (
        clean_lines(make_feed_df(spark, [row for row, _ in cases]), DAILY_FEED)
        .orderBy("line_no")
        .collect()
    )
    assert [row.rejection_reason for row in cleaned_rows] == [
        reason for _, reason in cases
    ]


def test_clean_lines_applies_custom_rules(spark):
    rules = [*LINE_RULES, Rule("implausible", "sales > 1000")]
    assert (
        clean_lines(
            make_feed_df(spark, [make_order_line(1, sales=5000)]), DAILY_FEED, rules
        )
        .first()
        .rejection_reason
        == "implausible"
    )


def test_rebuild_uses_latest_history_record_per_key(spark, silver):
    history_rows = [
        *(
            make_order_line(1, load=0, sales=1),
            make_order_line(1, load=1, sales=2),
            make_order_line(1, load=1, line_no=9, sales=3),
        ),
        *(make_order_line(2, load=0, sales=4), make_order_line(2, load=1, sales=-5)),
        *(make_order_line(3, load=0, sales=-6), make_order_line(3, load=1, sales=7)),
        *[make_order_line(None, line_no=4, sales=8)] * 2,
    ]
    assert silver.rebuild(make_feed_df(spark, history_rows)) == (2, 3)
    assert sales_by_key(silver.orders) == [(1, 3), (3, 7)]
    assert_same_rows(
        silver.rejects.read().select("row_id", "sales").collect(),
        [(2, -5), (None, 8), (None, 8)],
    )


def test_merge_inserts_earliest_valid_daily_record_per_new_key(spark, silver):
    silver.rebuild(
        make_feed_df(spark, [make_order_line(1, sales=1), make_order_line(2, sales=-1)])
    )
    files_before = set(silver.orders.read().inputFiles())
    daily_rows = [
        *(
            make_order_line(1, 1, sales=2),
            make_order_line(2, 1, sales=3),
            make_order_line(3, 1, sales=-4),
        ),
        *(make_order_line(3, 2, sales=5), make_order_line(3, 2, 9, sales=6)),
    ]
    assert silver.merge(make_feed_df(spark, daily_rows)) == (2, 1)
    assert sales_by_key(silver.orders) == [(1, 1), (2, 3), (3, 5)]
    assert files_before < set(silver.orders.read().inputFiles())


deliveries = st.dictionaries(
    st.tuples(st.integers(0, 3), st.integers(0, 40)),
    st.tuples(st.none() | st.integers(0, 25), st.integers(-3, 9)),
    min_size=30,
    max_size=60,
)


@given(deliveries, deliveries)
def test_merged_lines_match_row_by_row_merge(spark, history, daily):
    latest_sales = {key: sales for _, (key, sales) in sorted(history.items())}
    expected = {
        key: sales
        for key, sales in latest_sales.items()
        if key is not None and sales >= 0
    }
    for _, (key, sales) in sorted(daily.items()):
        if key is not None and sales >= 0:
            expected.setdefault(key, sales)
    feeds = (
        [
            make_order_line(key, *arrival, sales=sales)
            for arrival, (key, sales) in rows.items()
        ]
        for rows in (history, daily)
    )
    merged_df = build_merged_lines(
        *(make_feed_df(spark, rows + rows[:5]) for rows in feeds)
    )
    assert sorted(merged_df.select("row_id", "sales").collect()) == sorted(
        expected.items()
    )


def test_enrich_preserves_row_count_with_duplicate_or_missing_dimension_keys(
    either_session, tmp_path
):
    customers = [
        ingested_row(0, 1, customer_id="C1", customer_name="Old", segment="trade"),
        *[
            ingested_row(
                1, 1, customer_id="C1", customer_name=" New ", segment=" HOME office "
            )
        ]
        * 2,
        ingested_row(1, 2, customer_id=None, customer_name="Nobody"),
    ]
    lines = [
        make_order_line(1),
        make_order_line(2, customer_id="c1"),
        make_order_line(3, customer_id=None),
    ]
    feeds = FeedFolder(
        either_session, write_feeds(tmp_path, order_items=lines, customers=customers)
    )
    enriched_df = (
        Snapshots.take(feeds)
        .enrich(feeds[HISTORY_FEED])
        .select("row_id", "customer_name", "segment")
    )
    assert_same_rows(
        enriched_df.collect(),
        [(1, " New ", "Home Office"), (2, None, None), (3, None, None)],
    )


def test_backlog_merge_matches_incremental_merges_and_is_idempotent(
    spark, silver, odd_dir
):
    daily_df = FeedFolder(spark, odd_dir)[DAILY_FEED]
    incremental_silver = SilverTables(Warehouse.temporary(spark))
    for load_df in split_by_load(daily_df):
        incremental_silver.merge(load_df)
    silver.merge(daily_df)
    assert silver.merge(daily_df) == (0, 0)
    assert_same_tables(silver, incremental_silver)


@pytest.mark.parametrize(
    "lost_write", ["silver_orders", "silver_rejected_orders", "silver_load_log"]
)
def test_next_run_completes_merge_after_failed_write(
    spark, silver, monkeypatch, lost_write
):
    silver.rebuild(make_feed_df(spark, [make_order_line(1)]))
    daily_df = make_feed_df(
        spark,
        [
            make_order_line(2, 1),
            make_order_line(3, 1, quantity=0),
            make_order_line(None, 1, 4),
        ],
    )
    original_append = Table.append

    def failing_append(table, df):
        if table.name.endswith(f".{lost_write}"):
            raise OSError("storage is unreachable")
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Table, "append", failing_append)
        silver.catch_up(daily_df)
    restarted_silver = SilverTables(silver.warehouse)
    restarted_silver.catch_up(daily_df)
    assert sales_by_key(restarted_silver.orders) == [(1, 10), (2, 10)]
    assert sorted(row.line_no for row in restarted_silver.rejects.read().collect()) == [
        3,
        4,
    ]
    assert restarted_silver.pending(daily_df).isEmpty()


def test_task_retries_do_not_change_rows_or_counts(spark, silver, odd_dir):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    feeds = FeedFolder(spark, odd_dir)
    history_df, daily_df = (
        feeds[name].mapInArrow(fail_on_first_attempt, feeds[name].schema)
        for name in (HISTORY_FEED, DAILY_FEED)
    )
    retried_silver = SilverTables(Warehouse.temporary(spark))
    assert retried_silver.rebuild(history_df) == silver.rebuild(feeds[HISTORY_FEED])
    assert retried_silver.merge(daily_df) == silver.merge(feeds[DAILY_FEED])
    assert_same_tables(silver, retried_silver)
    assert silver.warehouse.table("copy").replace(daily_df) == feeds[DAILY_FEED].count()


def test_quality_gate_quarantines_entire_bad_load_and_accepts_its_keys_later(
    spark, silver
):
    at_threshold_rows = [
        make_order_line(key, 1, quantity=0 if key == 0 else 1) for key in range(10)
    ]
    over_threshold_rows = [
        make_order_line(20, 2, sales=1),
        make_order_line(20, 2, sales=1),
        make_order_line(21, 2, quantity=0),
    ]
    daily_df = make_feed_df(
        spark,
        [*at_threshold_rows, *over_threshold_rows, make_order_line(20, 3, sales=2)],
    )
    for _ in range(2):
        load_status_df, _ = merge_with_quality_gate(silver, daily_df)
    assert [
        row.status for row in load_status_df.orderBy("ingestion_timestamp").collect()
    ] == ["merged", "held", "merged"]
    assert sales_by_key(silver.orders) == [
        *((key, 10) for key in range(1, 10)),
        (20, 2),
    ]
    assert sales_by_key(silver.warehouse.table("held_loads")) == [
        (20, 1),
        (20, 1),
        (21, 10),
    ]
    assert sales_by_key(silver.rejects) == [(0, 10)]


def test_correction_moves_line_across_partitions_and_stale_correction_is_ignored(
    spark, either_silver
):
    silver = either_silver
    silver.rebuild(
        make_feed_df(
            spark,
            [
                make_order_line(1, sales=1),
                make_order_line(2, sales=2, order_date="01-02-2024"),
            ],
        )
    )
    older = make_order_line(1, 1, sales=3)
    newer = make_order_line(1, 2, sales=4, order_date="01-03-2024")
    for batch in ([newer, make_order_line(2, 2, sales=-1)], [older, newer]):
        apply_corrections(silver, make_feed_df(spark, batch))
    expected = {
        "order_month": [("2024-02", 2), ("2024-03", 4)],
        "load_day": [("history", 2), ("loaded-2024-03-11", 4)],
    }
    partition_column = silver.orders.partition_by
    assert_same_rows(
        silver.orders.read().select(partition_column, "sales").collect(),
        expected[partition_column],
    )
    assert sales_by_key(get_superseded_lines_table(silver)) == [(1, 1)]
    assert sales_by_key(silver.rejects) == [(2, -1)]


def test_rolled_back_loads_are_not_merged_again(spark, either_silver):
    silver = either_silver
    silver.rebuild(make_feed_df(spark, [make_order_line(9, load=1, sales=9)]))
    first_load = [
        make_order_line(1, 1, sales=1),
        make_order_line(2, 1, order_date="01-02-2024"),
    ]
    daily_df = make_feed_df(
        spark,
        [*first_load, make_order_line(1, 2, sales=2), make_order_line(1, 3, sales=3)],
    )
    silver.catch_up(daily_df)
    rollback_df = roll_back_load(silver, daily_df, load_timestamp(1)).select(
        "row_id", "action"
    )
    assert sorted(rollback_df.collect()) == [(1, "replaced"), (2, "removed")]
    assert roll_back_load(silver, daily_df, load_timestamp(1)).isEmpty()
    roll_back_load(silver, daily_df, load_timestamp(2))
    silver.catch_up(daily_df)
    assert sales_by_key(silver.orders) == [(1, 3), (9, 9)]


def test_rollback_does_not_rewrite_other_day_partitions(spark, silver):
    silver.rebuild(make_feed_df(spark, [make_order_line(9)]))
    daily_df = make_feed_df(spark, [make_order_line(load, load) for load in (1, 2, 3)])
    silver.catch_up(daily_df)
    files_before = set(silver.orders.read().inputFiles())
    roll_back_load(silver, daily_df, load_timestamp(2))
    assert (
        set(silver.orders.read().inputFiles())
        == {path for path in files_before if "2024-03-11" not in path}
        != files_before
    )


def test_reopened_silver_keeps_monthly_partitioning(spark, silver_by_month):
    silver_by_month.rebuild(make_feed_df(spark, [make_order_line(1)]))
    reopened_silver = SilverTables(silver_by_month.warehouse)
    reopened_silver.merge(
        make_feed_df(spark, [make_order_line(2, 1, order_date="01-02-2024")])
    )
    partition_dirs = {
        path.split("/")[-2] for path in reopened_silver.orders.read().inputFiles()
    }
    assert partition_dirs == {"order_month=2024-01", "order_month=2024-02"}


def test_replay_is_idempotent_and_retains_rejected_records(spark, silver):
    malformed_dates = {"order_date": "2024-01-15", "ship_date": "17/01/2024"}
    silver.rebuild(
        make_feed_df(
            spark,
            [
                make_order_line(1, sales=1, **malformed_dates),
                make_order_line(2, sales=2),
                make_order_line(3, order_date="soon"),
            ],
        )
    )
    silver.merge(
        make_feed_df(
            spark,
            [
                make_order_line(1, 1, sales=5, **malformed_dates),
                make_order_line(2, 1, sales=6, **malformed_dates),
            ],
        )
    )
    files_before = set(silver.rejects.read().inputFiles())
    assert [replay_rejects(silver).count() for _ in range(2)] == [1, 0]
    assert set(silver.rejects.read().inputFiles()) == files_before
    assert sales_by_key(silver.orders) == [(1, 1), (2, 2)]
    resolved_by_sales = {
        int(row.sales): row.resolved for row in silver.rejects_with_status().collect()
    }
    assert resolved_by_sales == {1: True, 5: False, 6: False, 10: False}


def test_backfill_updates_only_lines_with_late_arriving_dimensions(
    spark, warehouse, tmp_path
):
    customers = [
        ingested_row(0, 1, customer_id="C1", customer_name="Early"),
        ingested_row(1, 1, customer_id="C2", customer_name="Late"),
    ]
    products = [ingested_row(product_id="P1", product_name="Lamp")]
    feeds = FeedFolder(
        spark, write_feeds(tmp_path, customers=customers, products=products)
    )
    silver = SilverTables(
        warehouse,
        Snapshots.take(
            {**feeds, "customers": make_feed_df(spark, customers[:1], "customers")}
        ),
    )
    silver.rebuild(
        make_feed_df(
            spark,
            [
                make_order_line(1),
                make_order_line(2, customer_id="C2"),
                make_order_line(3, customer_id="never"),
            ],
        )
    )
    fully_enriched_files = {
        path for path in silver.orders.read().inputFiles() if "=history/" in path
    }

    backfill_results = [
        backfill(silver, build_dated_snapshots(spark, feeds)).collect()
        for _ in range(2)
    ]
    assert backfill_results == [[(2, "customers", "C2", load_timestamp(1), "Late")], []]
    assert dict(silver.orders.read().select("row_id", "customer_name").collect()) == {
        1: "Early",
        2: "Late",
        3: None,
    }
    assert set() < fully_enriched_files < set(silver.orders.read().inputFiles())


def test_compaction_rewrites_only_appended_partitions(spark, silver_by_month):
    silver = silver_by_month
    silver.rebuild(
        make_feed_df(
            spark, [make_order_line(1), make_order_line(2, order_date="01-02-2024")]
        )
    )
    for key in (3, 4):
        silver.insert_valid(make_feed_df(spark, [make_order_line(key, load=key)]))
    rows_before = silver.orders.read().collect()
    files_before = set(silver.orders.read().inputFiles())
    stats_before_df = compact_appended_partitions(silver.orders)
    assert dict(stats_before_df.select("order_month", "files").collect()) == {
        "2024-01": 3,
        "2024-02": 1,
    }
    files_after = set(silver.orders.read().inputFiles())
    assert Counter(path.split("/")[-2] for path in files_after) == {
        "order_month=2024-01": 1,
        "order_month=2024-02": 1,
    }
    assert [path.split("/")[-2] for path in files_before & files_after] == [
        "order_month=2024-02"
    ]
    assert_same_rows(silver.orders.read().collect(), rows_before)
    compact_appended_partitions(silver.orders)
    assert set(silver.orders.read().inputFiles()) == files_after
