"""End-to-end tests from CSV files to gold tables and reports, through both the library API and the CLI."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.feeds import (
    HEADER,
    csv_text,
    write_landing_file,
    make_order_line,
    load_timestamp,
    write_sources,
)
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.plans.bronze import profile_bronze_columns, load_sources
from tillhouse.plans.full_run import run_all_layers


@pytest.fixture
def raw_dir(tmp_path):
    records = {
        "order_items": [
            csv_text(make_order_line(1, sales=5)),
            csv_text(make_order_line(1, sales="1.005")),
            csv_text(
                make_order_line(
                    2, sales=2, order_id="O2", customer_id="C2", product_id="P2"
                )
            ),
            csv_text(make_order_line(3, quantity=0)),
        ],
        "customers": ["C1,Vorla Tem,trade", "C2,Vorla Tem,trade"],
        "products": [
            'P1, Tools ,Saws,"Saw, 12"""',
            'P2,Lights,Lamps,"Lamp\non two lines"',
        ],
        "locations": ["L1,Town,,Land,M, FAR north"],
    }
    return write_sources(tmp_path, **records)


@pytest.fixture
def daily_dir(tmp_path):
    march_fields = {"order_date": "01-03-2024", "customer_id": "stranger"}
    lines_by_file = {
        "day_2.csv": [
            csv_text(make_order_line(4, sales=99, **march_fields)),
            csv_text(make_order_line(5, sales=-50)),
            "6,too,short",
        ],
        "day_1.csv": [
            csv_text(make_order_line(4, sales=4, **march_fields)),
            csv_text(make_order_line(1, sales=99)),
        ],
    }
    folder = tmp_path / "daily"
    folder.mkdir()
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_text("\n".join([HEADER, *lines]))
    return str(folder)


def test_full_run_builds_gold_and_is_idempotent(spark, raw_dir, daily_dir, tmp_path):
    def run_pipeline():
        result = run_all_layers(
            spark,
            raw_dir,
            daily_dir,
            "full_run",
            str(tmp_path / "tables"),
            load_timestamp(0),
        )
        table_names = [table.name for table in spark.catalog.listTables("full_run")]
        return result, {
            name: spark.table(f"full_run.{name}").collect() for name in table_names
        }

    result, tables = run_pipeline()
    expected_counts = {
        "bronze_order_items": 4,
        "bronze_regions": 0,
        "silver_orders": 3,
        "silver_rejected_orders": 2,
    }
    assert expected_counts.items() <= result.row_counts.items()
    assert [row.line_text for row in tables["bronze_quarantine"]] == ["6,too,short"]
    expected = {
        "gold_sales_daily": [(date(2024, 1, 15), 3.01), (date(2024, 3, 1), 4.0)],
        "gold_sales_region": [("Far North", 7.01)],
        "gold_sales_category": [("Tools", 5.01), ("Lights", 2.0)],
        "gold_customer_metrics": [("Vorla Tem", 3.01, 2), (None, 4.0, 1)],
        "report_top_products": [(1, 'Saw, 12"', 5.01), (2, "Lamp\non two lines", 2.0)],
        "report_top_region": [("Far North", 7.01)],
        "report_monthly_trend": [
            ("2024-01", 3.01, None, None, 3.01),
            ("2024-03", 4.0, 3.01, 1.0, 7.01),
        ],
        "report_top_product_per_region": [("Far North", 'Saw, 12"', 5.01)],
    }
    assert set(expected) == {*result.gold, *result.reports}
    for name, rows in expected.items():
        assert_same_rows(tables[name], rows)
    for name, rows in run_pipeline()[1].items():
        assert_same_rows(rows, tables[name])


def test_bronze_preserves_raw_values_and_records_lineage(warehouse, raw_dir):
    profile = {
        row[:2]: row[2:]
        for row in profile_bronze_columns(
            load_sources(warehouse, raw_dir, load_timestamp(0))
        ).collect()
    }
    assert profile["bronze_products", "category"] == (
        "products.csv",
        2,
        0,
        len(" Tools Lights"),
        load_timestamp(0),
    )
    assert profile["bronze_locations", "state"] == (
        "locations.csv",
        1,
        1,
        0,
        load_timestamp(0),
    )
    assert profile["bronze_order_items", "sales"] == (
        "order_items.csv",
        4,
        0,
        None,
        load_timestamp(0),
    )
    assert profile["bronze_regions", "market"][:4] == ("regions.csv", 0, 0, 0)


def test_order_headers_can_be_loaded_from_orders_csv(warehouse, raw_dir):
    Path(raw_dir, "order_headers.csv").rename(Path(raw_dir, "orders.csv")).write_text(
        "order_id,channel\nO1,web"
    )
    headers_df = load_sources(warehouse, raw_dir)["order_headers"]
    assert headers_df.select("order_id", "channel", "source_file_name").collect() == [
        ("O1", "web", "orders.csv")
    ]


def test_cli_runs_all_layers_without_daily_files(
    spark, warehouse, raw_dir, tmp_path, capsys
):
    (tmp_path / "none").mkdir()
    main(
        [
            "run",
            "--raw",
            raw_dir,
            "--daily",
            str(tmp_path / "none"),
            "--schema",
            warehouse.schema,
        ]
    )
    assert "silver_orders: 2 rows" in capsys.readouterr().out
    main(["deliveries", "--schema", warehouse.schema])
    main(["sql", "SELECT * FROM gold_sales_region", "--schema", warehouse.schema])
    spark.catalog.setCurrentDatabase("default")
    assert "Far North" in capsys.readouterr().out


def test_cli_daily_and_maintenance_commands_keep_warehouse_up_to_date(
    warehouse, raw_dir, daily_dir
):
    def run_and_get_revenue(*command):
        main([*command, "--schema", warehouse.schema])
        return warehouse.table("gold_sales_region").read().first().revenue

    def write_daily_file(file_name, *lines):
        Path(daily_dir, file_name).write_text(
            "\n".join([HEADER, *map(csv_text, lines)])
        )

    assert run_and_get_revenue("run", "--raw", raw_dir, "--daily", daily_dir) == 7.01

    write_daily_file(
        "day_3.csv",
        make_order_line(7, sales=100),
        make_order_line(8, sales=20, order_date="2024-01-15"),
    )
    write_daily_file(
        "day_4.csv",
        make_order_line(9, sales=3000),
        make_order_line(10, quantity=0),
        make_order_line(11, quantity=0),
    )
    assert (
        run_and_get_revenue("daily", "--daily", daily_dir, "--max-invalid", "50")
        == 107.01
    )
    assert run_and_get_revenue("daily", "--daily", daily_dir) == 107.01
    assert warehouse.table("held_loads").read().count() == 3

    assert run_and_get_revenue("replay") == 127.01

    first_load = (
        warehouse.table("bronze_files")
        .read()
        .filter("source_file_name = 'day_1.csv'")
        .first()
    )
    assert (
        run_and_get_revenue(
            "withdraw", "--load", first_load.ingestion_timestamp.isoformat()
        )
        == 127.01 - 4 + 99
    )

    run_and_get_revenue("compact")
    orders_df = warehouse.table("silver_orders").read()
    assert set(
        Counter(
            file_uri.split("/")[-2]
            for file_uri in orders_df.inputFiles()
            if "=loaded-" in file_uri
        ).values()
    ) == {1}
    assert warehouse.table("gold_sales_region_versions").read().count() == 1
    assert sorted(row.row_id for row in orders_df.collect()) == [1, 2, 4, 7, 8]

    assert run_and_get_revenue("run", "--raw", raw_dir, "--daily", daily_dir) == 202.01

    Path(raw_dir, "locations.csv").write_text("location_id,region\nL1,south")
    run_and_get_revenue("refresh", "--raw", raw_dir)
    assert warehouse.table("report_top_region").read().collect() == [("South", 202.01)]


def test_cli_lists_and_runs_jobs(spark, warehouse, sample_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    output_path = str(tmp_path / "out")
    main(
        [
            "job",
            "gold_sales_region",
            "--data",
            sample_dir,
            "--schema",
            warehouse.schema,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path).collect(),
        warehouse.table("gold_sales_region").read().collect(),
    )


def test_cli_stream_processes_available_data(warehouse, tmp_path):
    write_landing_file(tmp_path, "daily_items", [make_order_line(1)])
    main(
        [
            "stream",
            "reject_monitor",
            "--landing",
            str(tmp_path),
            "--schema",
            warehouse.schema,
        ]
    )
    assert warehouse.table("reject_windows").read().count() == 4
    with pytest.raises(SystemExit, match="--data"):
        main(
            [
                "stream",
                "daily_merge",
                "--landing",
                str(tmp_path),
                "--schema",
                warehouse.schema,
            ]
        )
