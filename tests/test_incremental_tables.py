"""Incrementally updated tables must match a full rebuild, and reprocessing a load must be idempotent."""

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.feeds import (
    split_by_load,
    make_feed_df,
    ingested_row,
    make_order_line,
    write_feeds,
)
from tillhouse.plans import csv_intake, dimension_tables, gold, gold_incremental
from tillhouse.plans.cleaning import DAILY_FEED, HISTORY_FEED
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.csv_lines import to_column_name
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import KeyedTable
from tillhouse.specs import get_spec_sql, with_layer_ctes


def test_each_load_performs_one_upsert_of_changed_rows_only(
    spark, warehouse, tmp_path, monkeypatch
):
    customers = [
        ingested_row(0, i, customer_id=f"C{i}", customer_name=f"N{i}")
        for i in range(100)
    ]
    history_rows = [make_order_line(i, customer_id=f"C{i}") for i in range(100)]
    daily_rows = [
        make_order_line(100 * load + n, load, customer_id=f"C{n}")
        for load in range(1, 41)
        for n in range(1 + load % 3)
    ]
    folder = write_feeds(
        tmp_path, customers=customers, order_items=history_rows, daily_items=daily_rows
    )
    upsert_counts, original_put = [], KeyedTable.put
    monkeypatch.setattr(
        KeyedTable,
        "put",
        lambda table, df: upsert_counts.append(original_put(table, df)),
    )
    gold_incremental.gold_customer_incremental(spark, folder, warehouse)
    assert upsert_counts == [1 + load % 3 for load in range(1, 41)]
    assert warehouse.table(
        "gold_customer_metrics_versions"
    ).read().count() == 100 + len(daily_rows)
    assert_matches_sql(
        warehouse.table("gold_customer_metrics").read(),
        folder,
        get_spec_sql(gold.gold_customer_metrics),
    )


def test_incremental_restatement_matches_full_rebuild(spark, warehouse, odd_dir):
    feeds = FeedFolder(spark, odd_dir)
    silver = SilverTables(warehouse)
    regions = gold_incremental.RegionMonthTotals(warehouse, feeds)
    silver.rebuild(feeds[HISTORY_FEED])
    regions.start(silver.orders.read())
    for load_df in split_by_load(feeds[DAILY_FEED]):
        corrections = apply_corrections(silver, load_df)
        regions.restate(corrections)
    regions.restate(corrections)
    expected_sql = """
        SELECT region, strftime(order_date, '%Y-%m') AS the_month, round(sum(sales), 2)::DOUBLE AS revenue
        FROM corrected_silver GROUP BY ALL
    """
    actual_df = regions.totals.table.read().select("region", "the_month", "revenue")
    assert_matches_sql(actual_df, odd_dir, with_layer_ctes(expected_sql))


DIMENSION_TABLES = {
    "dim_products": (dimension_tables.upsert_snapshot, PRODUCTS, ["product_id"]),
    "dim_customer_history": (
        dimension_tables.merge_history,
        CUSTOMERS,
        ["customer_id", "version"],
    ),
}


@pytest.mark.parametrize(
    ("job", "name"),
    list(
        zip(
            [
                dimension_tables.product_dimension_upsert,
                dimension_tables.customer_history_scd2,
            ],
            DIMENSION_TABLES,
        )
    ),
)
def test_reprocessing_all_loads_leaves_incremental_dimension_unchanged(
    spark, warehouse, odd_dir, job, name
):
    apply_load, dimension, keys = DIMENSION_TABLES[name]
    table = warehouse.keyed_table(name, keys)
    for load_df in split_by_load(FeedFolder(spark, odd_dir)[dimension.feed]):
        apply_load(table, dimension, load_df)
    files_before = set(table.versions.read().inputFiles())
    assert_matches_sql(job(spark, odd_dir, warehouse), odd_dir, get_spec_sql(job))
    assert set(table.versions.read().inputFiles()) == files_before


@pytest.mark.parametrize(
    ("name", "rows_per_change"), list(zip(DIMENSION_TABLES, [1, 2]))
)
def test_dimension_load_writes_only_changed_rows(
    spark, warehouse, name, rows_per_change
):
    apply_load, dimension, keys = DIMENSION_TABLES[name]

    def run_load(load_number, changed):
        key = dimension.key
        attribute = dimension.attributes[0]
        rows = [
            ingested_row(load_number, n, **{key: str(n), attribute: str(n < changed)})
            for n in range(50)
        ]
        return apply_load(
            warehouse.keyed_table(name, keys),
            dimension,
            make_feed_df(spark, rows, dimension.feed),
        )

    assert [run_load(0, changed=0), run_load(1, changed=3)] == [50, 3 * rows_per_change]


@pytest.mark.parametrize(
    "job", [csv_intake.daily_csv_to_silver, csv_intake.append_schema_evolution]
)
def test_file_ingestion_is_idempotent(spark, warehouse, odd_dir, job):
    def collect_tables():
        tables = spark.catalog.listTables(warehouse.schema)
        return {
            table.name: warehouse.table(table.name).read().collect() for table in tables
        }

    job(spark, odd_dir, warehouse)
    first_run_tables = collect_tables()
    job(spark, odd_dir, warehouse)
    for name, rows in collect_tables().items():
        assert_same_rows(rows, first_run_tables[name])


def test_headers_map_to_unique_column_names():
    headers = ["sales", "Sales", "sales ", "a b", "a.b", "a_b", "line_no", "é", "_"]
    column_names = [to_column_name(header) for header in headers]
    assert column_names[0] == "sales"
    assert len({*map(str.lower, column_names), "line_no"}) == len(headers) + 1
