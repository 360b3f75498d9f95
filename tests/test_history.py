"""Tests for the initial load from a raw directory and for propagating dimension changes to silver and gold."""

import pytest

from tests.comparison import assert_gold_matches_rebuild, assert_same_rows
from tests.feeds import (
    HEADER,
    csv_text,
    make_feed_df,
    ingested_row,
    make_order_line,
    write_feeds,
)
from tillhouse.plans.bronze import get_raw_quarantine_table
from tillhouse.plans.cleaning import HISTORY_FEED
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.history import classify_history_records, reload_history_from_files
from tillhouse.plans.refresh import refresh_dimensions
from tillhouse.plans.silver import SilverTables
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Table


@pytest.mark.parametrize("larger", ["2024-01.csv", "2024-02.csv"])
def test_deduplication_keeps_record_from_later_file_regardless_of_file_size(
    warehouse, tmp_path, larger
):
    for sales, file_name in enumerate(["2024-01.csv", "2024-02.csv"], 1):
        padding = [make_order_line(key) for key in range(2, 50) if file_name == larger]
        (tmp_path / file_name).write_text(
            "\n".join(
                [HEADER, *map(csv_text, [*padding, make_order_line(1, sales=sales)])]
            )
        )
    silver = SilverTables(warehouse)
    reload_history_from_files(silver, str(tmp_path))
    latest_row = silver.orders.read().filter("row_id = 1").first()
    assert (latest_row.sales, latest_row.source_file_name) == (
        2,
        f"{tmp_path.name}/2024-02.csv",
    )


def test_history_load_tolerates_bad_cells_and_extra_columns_and_is_idempotent(
    warehouse, tmp_path
):
    malformed_line = csv_text(make_order_line(2)).replace("2", "n/a", 1)
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                HEADER,
                csv_text(make_order_line(1)),
                malformed_line,
                csv_text(make_order_line(3, quantity=0)),
            ]
        )
    )
    (tmp_path / "b.csv").write_text(
        f"region,{HEADER}\nnorth,{csv_text(make_order_line(1))}"
    )
    silver = SilverTables(warehouse)
    for _ in range(2):
        assert reload_history_from_files(silver, str(tmp_path)) == (1, 1)
    outcomes_df = classify_history_records(silver).selectExpr(
        "right(source_file_name, 5)", "file_line_no", "outcome"
    )
    first_file_outcomes = [
        ("a.csv", 2, "superseded"),
        ("a.csv", 3, "quarantined"),
        ("a.csv", 4, "rejected"),
    ]
    assert_same_rows(
        outcomes_df.collect(), [*first_file_outcomes, ("b.csv", 2, "silver")]
    )
    assert [
        row.line_text
        for row in get_raw_quarantine_table(warehouse, HISTORY_FEED).read().collect()
    ] == [malformed_line]


def test_dimension_refresh_regroups_rows_when_retried_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_silver_tables(**customer_names):
        customers = [
            ingested_row(0, int(key[1]), customer_id=key, customer_name=name)
            for key, name in customer_names.items()
        ]
        folder = tmp_path / "-".join(customer_names.values())
        folder.mkdir()
        feeds = FeedFolder(spark, write_feeds(folder, customers=customers))
        return SilverTables(warehouse, Snapshots.take(feeds), by_month=True)

    before = make_silver_tables(C1="Ann", C2="Bo", C3="Cy")
    after = make_silver_tables(C1="Ann", C2="Ann", C3="Cy", C4="Di")
    unaffected_line = make_order_line(3, customer_id="C3", order_date="01-02-2024")
    before.rebuild(
        make_feed_df(
            spark,
            [
                make_order_line(1),
                make_order_line(2, customer_id="C2"),
                unaffected_line,
                make_order_line(4, customer_id="C4"),
            ],
        )
    )
    GoldLayer(before).rebuild()
    february_files = {
        file_uri
        for file_uri in before.orders.read().inputFiles()
        if "2024-02" in file_uri
    }

    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Table, "exchange", raise_storage_error)
        refresh_dimensions(after)
    group_changes = refresh_dimensions(after).drop("gold_table").collect()
    assert_same_rows(
        group_changes,
        [
            ("Ann", 0, 1, 20.0, 1),
            ("Bo", 1, 0, None, None),
            ("Di", 0, 1, 10.0, 1),
            (None, 1, 0, None, None),
        ],
    )
    assert refresh_dimensions(after).isEmpty()
    names_by_row_id = dict(
        after.orders.read().select("row_id", "customer_name").collect()
    )
    assert names_by_row_id == {1: "Ann", 2: "Ann", 3: "Cy", 4: "Di"}
    assert february_files < set(after.orders.read().inputFiles())
    assert_gold_matches_rebuild(after)
