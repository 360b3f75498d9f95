"""Daily ingestion of real CSV files: each is processed exactly once, and gold is updated incrementally."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_gold_matches_rebuild, assert_same_rows
from tests.feeds import HEADER, csv_text, make_order_line, write_sources
from tillhouse.audits.intake import delivery_report
from tillhouse.plans.full_run import (
    merge_deliveries,
    run_all_layers,
    run_daily,
    open_silver_tables,
)
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.warehouse import Table
from tillhouse.streaming.layers import start_folder_ingest


class WarehouseHarness:
    """A test warehouse seeded with one historical order line, plus a landing directory for daily files."""

    def __init__(self, warehouse, base_dir):
        self.warehouse = warehouse
        self.landing = base_dir / "landing (100%)"
        self.landing.mkdir()
        self.raw_dir = write_sources(
            base_dir,
            order_items=[csv_text(make_order_line(1))],
            customers=["C1,Vorla,", "C2,Vorla,"],
        )
        self.run()

    def deliver(self, path, *rows):
        file = self.landing / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "\n".join(
                [
                    HEADER,
                    *(row if isinstance(row, str) else csv_text(row) for row in rows),
                ]
            )
        )
        return file

    def run(self):
        return run_all_layers(
            self.warehouse.spark, self.raw_dir, str(self.landing), self.warehouse.schema
        )

    def daily(self, **options):
        return run_daily(self.warehouse, str(self.landing), **options)

    def stream(self):
        start_folder_ingest(str(self.landing), self.warehouse).awaitTermination()
        merge_deliveries(open_silver_tables(self.warehouse))

    def sales_by_key(self):
        return dict(
            self.warehouse.table("silver_orders")
            .read()
            .select("row_id", "sales")
            .collect()
        )

    def report(self):
        count_columns = ["malformed_rows", "invalid_rows", "inserted", "unmerged_rows"]
        report_df = delivery_report(self.warehouse).orderBy("ingestion_timestamp")
        return report_df.select("source_file_name", "status", *count_columns).collect()

    def stored_files(self):
        return set(Path(urlparse(self.warehouse.location).path).rglob("*.parquet"))


@pytest.fixture
def shop(warehouse, tmp_path):
    return WarehouseHarness(warehouse, tmp_path)


@pytest.mark.parametrize(
    "take_in", [WarehouseHarness.run, WarehouseHarness.daily, WarehouseHarness.stream]
)
def test_ingests_same_named_and_corrected_files_and_reconciles_row_counts(
    shop, take_in
):
    shop.deliver(
        "2025-01-01/orders.csv",
        make_order_line(2, sales=-5),
        make_order_line(3),
        "4,too,short",
    )
    shop.deliver("2025-01-02/orders.csv", make_order_line(5))
    take_in(shop)
    shop.deliver(
        "2025-01-01/orders.csv",
        make_order_line(2, sales=55),
        make_order_line(3),
        make_order_line(4, quantity=0),
    )
    shop.deliver("2025-01-02/orders.csv", make_order_line(5))
    shop.deliver(
        "2025-01-03/é +[1]/orders.csv",
        make_order_line(6),
        "",
        HEADER,
        make_order_line(1, sales=99),
    )
    take_in(shop)
    assert shop.sales_by_key() == {1: 10, 2: 55, 3: 10, 5: 10, 6: 10}
    assert shop.report() == [
        ("2025-01-01/orders.csv", "new", 1, 1, 1, 0),
        ("2025-01-02/orders.csv", "new", 0, 0, 1, 0),
        ("2025-01-01/orders.csv", "changed", 0, 1, 1, 1),
        ("2025-01-02/orders.csv", "repeat", 0, 0, 0, 0),
        ("2025-01-03/é +[1]/orders.csv", "new", 0, 0, 1, 1),
    ]


def test_quality_threshold_counts_malformed_lines_and_files_can_be_ordered_by_arrival(
    shop,
):
    shop.deliver("broken.csv", make_order_line(2), *["not,a,line"] * 9)
    shop.deliver("late.csv", make_order_line(3, sales=2))
    os.utime(shop.deliver("punctual.csv", make_order_line(3, sales=1)), (1000, 1000))
    shop.daily(invalid_percent_limit=10, by_arrival=True)
    assert shop.sales_by_key() == {1: 10, 3: 1}
    assert [
        row.row_id for row in shop.warehouse.table("held_loads").read().collect()
    ] == [2]


def test_inserts_update_gold_and_run_without_new_files_writes_nothing(shop):
    shop.deliver(
        "a.csv",
        make_order_line(2, customer_id="C2", sales="0.004"),
        make_order_line(3, customer_id=None, order_id="O2"),
    )
    shop.deliver(
        "b.csv",
        make_order_line(4, order_id="O2", sales="0.001", order_date="01-02-2024"),
        make_order_line(5, sales=None),
    )
    shop.deliver("only a header.csv")
    result = shop.daily()
    expected_counts = {
        "bronze_files": 3,
        "bronze_daily_items": 4,
        "silver_orders": 3,
        "silver_rejected_orders": 1,
    }
    assert expected_counts.items() <= result.row_counts.items()
    assert_same_rows(
        result.gold["gold_customer_metrics"].collect(),
        [("Vorla", 10.01, 2), (None, 10.0, 1)],
    )

    files_before = shop.stored_files()
    assert not any(shop.daily().row_counts.values())
    assert shop.stored_files() == files_before
    assert_gold_matches_rebuild(SilverTables(shop.warehouse))


def test_daily_run_reads_only_key_columns_of_existing_rows(shop):
    key_columns = {"row_id", "order_id", "customer_name", "feed", "ingestion_timestamp"}
    for file_uri in shop.warehouse.table("silver_orders").read().inputFiles():
        # Deliberately corrupt the non-key columns so that reading any of them fails.
        path = Path(unquote(urlparse(file_uri).path))
        original = pq.ParquetFile(path).read()
        corrupted_columns = {
            column: [True] * len(original)
            for column in original.column_names
            if column not in key_columns
        }
        pq.write_table(
            pa.table(
                {**{key: original[key] for key in key_columns}, **corrupted_columns}
            ),
            path,
        )
        path.with_name(f".{path.name}.crc").unlink()
    shop.warehouse.spark.catalog.refreshTable(f"{shop.warehouse.schema}.silver_orders")
    shop.deliver("a.csv", make_order_line(1, sales=99), make_order_line(2, sales=5))
    assert shop.daily().gold["gold_customer_metrics"].collect() == [("Vorla", 15.0, 1)]


def test_daily_run_recovers_from_successive_write_failures(shop, monkeypatch):
    shop.deliver(
        "a.csv",
        make_order_line(2, order_id="O2"),
        make_order_line(3, quantity=0),
        "not,a,line",
    )
    original_append = Table.append
    for failing_table in (
        "bronze_quarantine",
        "silver_rejected_orders",
        "gold_sales_region_versions",
    ):

        def failing_append(table, df, failing_table=failing_table):
            if table.name.endswith(f".{failing_table}"):
                raise OSError("storage is unreachable")
            return original_append(table, df)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="unreachable"
        ):
            patch.setattr(Table, "append", failing_append)
            shop.daily()
    assert shop.daily().gold["gold_customer_metrics"].collect() == [("Vorla", 20.0, 2)]
    assert shop.report() == [("a.csv", "new", 1, 1, 1, 0)]
    assert_gold_matches_rebuild(SilverTables(shop.warehouse))
