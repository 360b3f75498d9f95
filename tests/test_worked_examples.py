"""Test reports and audits against hand-calculated results, covering ties, nulls, bucket boundaries and empty feeds."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.comparison import assert_same_rows
from tests.feeds import (
    HEADER,
    make_csv_lines,
    ingested_row,
    make_order_line,
    load_timestamp,
    write_feeds,
)
from tillhouse.jobs import JOBS
from tillhouse.schemas import ORDER_LINE, TEXT


class Example(NamedTuple):
    """A job's input feeds and its expected output rows for the given ``columns``."""

    feeds: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def lines(*overrides: dict) -> list[dict]:
    return [
        make_order_line(row_id, **values) for row_id, values in enumerate(overrides, 1)
    ]


def members(key_column: str, value_column: str, **values: str | None) -> list[dict]:
    return [
        ingested_row(0, line_no, **{key_column: key, value_column: value})
        for line_no, (key, value) in enumerate(values.items())
    ]


def january(day: int) -> date:
    return date(2024, 1, day)


def format_feed_date(day: date) -> str:
    return f"{day:%d-%m-%Y}"


def days_before_load(days: int) -> date:
    return load_timestamp(0).date() - timedelta(days)


NORTH = members("location_id", "region", L1=" NORTH ")
TOOLS = members("product_id", "category", P1="Tools ")
LAG_DAYS = (-1, 0, 0, 7, 8, 31, 32, 92, 93)
SHIP_DATE_OVERRIDES = [
    {"ship_date": format_feed_date(january(15) + timedelta(days))} for days in range(20)
]
PRODUCT_SALES = {"a": 80, "b": 10, "c": 5, "d": 5, None: 9}
SAMPLE_FEEDS = {
    "order_items": [
        make_order_line(1, sales=1),
        make_order_line(1, 1, sales=2),
        make_order_line(2, sales=-3),
        *[make_order_line(None, 0, 9, sales=None)] * 2,
    ],
    "daily_items": [
        *(
            make_order_line(1, 2, sales=4),
            make_order_line(2, 2, sales=5),
            make_order_line(2, 2, sales=5),
            make_order_line(3, 2, sales=6, quantity=0),
        ),
        make_order_line(3, 3, sales=7, quantity=0, source_file_name="load_2.csv"),
    ],
}

EXAMPLES = {
    "daily_load_report": Example(
        SAMPLE_FEEDS,
        "ingestion_timestamp source_file_name incoming_valid incoming_invalid inserted silver_before silver_after",
        [
            (load_timestamp(2), "load_2.csv", 3, 1, 1, 1, 2),
            (load_timestamp(3), "load_2.csv", 0, 1, 0, 2, 2),
        ],
    ),
    "rejection_reason_counts": Example(
        SAMPLE_FEEDS,
        "source_file_name rejection_reason rejected_rows sales_total",
        [
            ("load_0.csv", "row_id is null", 2, None),
            ("load_0.csv", "sales < 0", 1, -3.0),
            ("load_2.csv", "quantity <= 0", 1, 6.0),
        ],
    ),
    "layer_reconciliation": Example(
        SAMPLE_FEEDS,
        "table_name source_file_name outcome row_count sales_total",
        [
            ("order_items", "load_0.csv", "superseded", 1, 1.0),
            ("order_items", "load_0.csv", "invalid", 3, -3.0),
            ("order_items", "load_1.csv", "silver", 1, 2.0),
            ("daily_items", "load_2.csv", "silver", 1, 5.0),
            ("daily_items", "load_2.csv", "resent", 2, 9.0),
            ("daily_items", "load_2.csv", "invalid", 2, 13.0),
        ],
    ),
    "late_arrival_profile": Example(
        {
            "order_items": lines(
                *(
                    {"order_date": format_feed_date(days_before_load(lag))}
                    for lag in LAG_DAYS
                )
            )
        },
        "lag_band line_count order_dates oldest_order_date max_lag_days revenue",
        [
            ("early", 1, 1, days_before_load(-1), -1, 10.0),
            ("0-7", 3, 2, days_before_load(7), 7, 30.0),
            ("8-31", 2, 2, days_before_load(31), 31, 20.0),
            ("32-92", 2, 2, days_before_load(92), 92, 20.0),
            ("93+", 1, 1, days_before_load(93), 93, 10.0),
        ],
    ),
    "resend_conflicts": Example(
        {
            "order_items": [make_order_line(1)],
            "daily_items": [
                *(
                    make_order_line(1, 1),
                    make_order_line(1, 1, 2, quantity=0),
                    make_order_line(2, 1, 3),
                ),
                *[make_order_line(1, 2, ship_mode="Road ", profit=None)] * 2,
                make_order_line(2, 2, sales="10.00001"),
            ],
        },
        "ingestion_timestamp line_no row_id silver_file changed_columns sales_difference",
        [
            (
                load_timestamp(2),
                1,
                1,
                "load_0.csv",
                "ship_mode,profit",
                Decimal("0.00000"),
            ),
            (load_timestamp(2), 2, 2, "load_1.csv", "sales", Decimal("0.00001")),
        ],
    ),
    "dimension_key_audit": Example(
        {
            "order_items": lines({}, {"quantity": 0}, {"customer_id": "c1"}),
            "customers": [
                *[ingested_row(0, 1, customer_id="C1", customer_name="A")] * 2,
                ingested_row(1, 1, customer_id="C1", customer_name="A "),
                *(ingested_row(1, 2), ingested_row(1, 3)),
            ],
            "products": [
                ingested_row(0, 1, product_id="P9"),
                ingested_row(0, 2, product_id="P9"),
                ingested_row(0, 3, product_id="P1"),
            ],
        },
        "dimension dimension_id row_count variants fact_rows extra_rows",
        [("customers", "C1", 3, 2, 2, 4), ("products", "P9", 2, 1, 0, 0)],
    ),
    "orphan_key_audit": Example(
        {
            "order_items": lines(
                {"customer_id": " c1", "sales": "0.004"},
                {"customer_id": " c1", "sales": "0.001", "order_date": "20-01-2024"},
                {"product_id": None},
            ),
            "customers": members("customer_id", "customer_name", c1="A", C1="B"),
            "products": TOOLS,
            "locations": NORTH,
        },
        "dimension dimension_id line_count first_order_date last_order_date revenue suggested_id",
        [
            ("customers", " c1", 2, january(15), january(20), 0.01, "C1"),
            ("products", None, 1, january(15), january(15), 10.0, None),
        ],
    ),
    "lookup_conformance": Example(
        {
            "order_items": lines(
                {"ship_mode": " Road"},
                {"ship_mode": "ROAD"},
                {"ship_mode": None, "product_id": "P2"},
            ),
            "products": [
                ingested_row(product_id="P1", category="Tools ", sub_category="Saws")
            ],
            "locations": [ingested_row(location_id="L1", region="north", market="M")],
            "categories": [*[{"category": " Tools", "sub_category": "Saws"}] * 2, {}],
            "regions": [{"region": "NORTH", "market": "m"}],
            "ship_modes": [{"ship_mode": "Road "}, {}],
        },
        "list_name first_value second_value line_count revenue",
        [
            ("categories", None, None, 1, 10.0),
            ("regions", "North", "M", 3, 30.0),
            ("ship_modes", "ROAD", None, 1, 10.0),
            ("ship_modes", None, None, 1, 10.0),
        ],
    ),
    "customer_name_collisions": Example(
        {
            "order_items": lines(
                {},
                {},
                *(
                    {"customer_id": key, "order_id": None, "sales": 1}
                    for key in ("C2", "C3", "C5", "C6")
                ),
            ),
            "customers": members(
                "customer_id",
                "customer_name",
                C1="",
                C2="",
                C3="A",
                C4="A",
                C5=None,
                C6=None,
            ),
        },
        "customer_id customer ids_with_name orders revenue name_revenue",
        [("C1", "", 2, 1, 20.0, 21.0), ("C2", "", 2, 0, 1.0, 21.0)],
    ),
    "double_booked_lines": Example(
        {
            "order_items": lines(
                *[{"sales": "1.0025"}] * 3, {"quantity": 2}, *[{"order_id": None}] * 2
            ),
            "daily_items": [make_order_line(4, 1, quantity=2)],
        },
        "first_row_id last_row_id order_id product_id order_date quantity sales copies excess_revenue",
        [(1, 3, "O1", "P1", january(15), 1, Decimal("1.00250"), 3, 2.01)],
    ),
    "order_header_reconciliation": Example(
        {
            "order_items": lines(
                {},
                {"order_id": "O2"},
                {"order_id": "O2", "customer_id": None},
                {"order_id": "O3"},
                {"order_id": None},
            ),
            "order_headers": [
                ingested_row(0, 1, order_id="O1"),
                ingested_row(
                    1,
                    1,
                    order_id="O1",
                    order_date="15-01-2024",
                    customer_id="C1",
                    location_id="L1",
                ),
                ingested_row(
                    1, 2, order_id="O2", order_date="15-01-2024", location_id="L1"
                ),
                *(ingested_row(1, 3, order_id="O4"), ingested_row(1, 4)),
            ],
        },
        "order_id status line_count disagreeing_lines revenue",
        [
            ("O1", "ok", 1, 0, 10.0),
            ("O2", "mismatch", 2, 1, 20.0),
            ("O3", "no_header", 1, 0, 10.0),
            ("O4", "no_lines", 0, 0, 0.0),
        ],
    ),
    "csv_schema_inference": Example(
        {
            "csv_lines": [
                *make_csv_lines(
                    "a.csv",
                    "a,b,c,d,e",
                    '2147483647,2147483648,9223372036854775808," 1",',
                    '"-2147483648",1,1.5,2,',
                    *("a,b,c,d,e", "", "too,short", '"open,x,x,x,x'),
                ),
                *make_csv_lines("b.csv", '"a', "1"),
            ]
        },
        "source_file_name position column_name filled_cells inferred_type",
        [
            ("a.csv", 1, "a", 2, "int"),
            ("a.csv", 2, "b", 2, "bigint"),
            ("a.csv", 3, "c", 2, "double"),
            ("a.csv", 4, "d", 2, "string"),
            ("a.csv", 5, "e", 0, "string"),
        ],
    ),
    "csv_schema_drift": Example(
        {
            "csv_lines": make_csv_lines(
                "a.csv",
                HEADER.replace("profit,shipping_cost", 'Sales,"profit",sales'),
                "x",
                "",
                "y",
            )
        },
        "column_name declared_position file_position status affected_lines",
        [
            *(
                (name, position, position, "same", 0)
                for position, name in enumerate(ORDER_LINE.names[:12], 1)
            ),
            ("Sales", None, 13, "added", 2),
            ("profit", 13, 14, "moved", 2),
            ("shipping_cost", 14, None, "missing", 2),
        ],
    ),
    "bronze_column_profile": Example(
        {
            "order_items": [
                ingested_row(0, 1, order_id="é ", sales=Decimal(-2)),
                ingested_row(0, 2, order_id=""),
                ingested_row(0, 3),
            ]
        },
        "table_name column_name row_count null_count distinct_count padded_count max_length min_value max_value",
        [
            ("order_items", "order_id", 3, 1, 2, 1, 2, None, None),
            ("order_items", "sales", 3, 2, 1, None, None, -2.0, -2.0),
            *(
                (
                    table,
                    field.name,
                    row_count,
                    row_count,
                    0,
                    0 if field.dataType == TEXT else None,
                    None,
                    None,
                    None,
                )
                for table, row_count in (("order_items", 3), ("daily_items", 0))
                for field in ORDER_LINE
                if not row_count or field.name not in ("order_id", "sales")
            ),
        ],
    ),
    "rule_failure_profile": Example(
        {
            "order_items": [
                *[make_order_line(1, sales=0, ship_date="15-01-2024")] * 2,
                make_order_line(
                    None, 0, 2, sales=None, quantity=0, order_date=None, ship_date=""
                ),
                make_order_line(3, sales=-1, quantity=None, ship_date="14-01-2024"),
            ]
        },
        "table_name failed_rules row_count share",
        [
            ("order_items", "none", 2, 0.5),
            (
                "order_items",
                "key_null,sales_null,quantity_not_positive,order_date_null,ship_date_bad",
                1,
                0.25,
            ),
            ("order_items", "quantity_null,sales_negative,ship_before_order", 1, 0.25),
        ],
    ),
    "approx_hot_keys": Example(
        {
            "order_items": lines(
                *(
                    {"customer_id": f"C{max(n, 2)}", "product_id": None}
                    for n in range(300)
                )
            )
        },
        "column_name key_value estimated_rows total_rows",
        [("customer_id", "C2", 3, 300), ("location_id", "L1", 300, 300)],
    ),
    "bronze_preview": Example(
        {
            "regions": [
                {"region": name, "market": "M"}
                for name in ("f", "b", "b", None, "e", "a")
            ]
        },
        "table_name position column_name value",
        [
            ("bronze_regions", position, *cell)
            for position, name in enumerate([None, "a", "b", "b", "e"], 1)
            for cell in (("region", name), ("market", "M"))
        ],
    ),
    "silver_preview": Example(
        {
            "order_items": [
                *lines(*[{"ship_mode": " Air "}] * 7),
                make_order_line(2, 1, quantity=0),
            ],
            "daily_items": [make_order_line(0, 2)],
            "locations": NORTH,
        },
        "row_id order_date ship_mode region customer_name",
        [(row_id, january(15), "Air", "North", None) for row_id in (1, 3, 4, 5, 6)],
    ),
    "unit_price_outliers": Example(
        {
            "order_items": lines(
                *[{"sales": 10, "quantity": 2, "discount": "0.5"}] * 5,
                *(
                    {"sales": 100},
                    {"sales": 1},
                    {"sales": 1000, "discount": None},
                    {"sales": 0, "discount": 1},
                ),
            )
        },
        "row_id unit_price median_price excess_sales",
        [(8, 1000.0, 10.0, 990.0), (9, 0.0, 10.0, -10.0)],
    ),
    "gold_revenue_ranking": Example(
        {
            "order_items": lines(
                {"sales": "1.004"},
                {"sales": 1, "customer_id": "C2"},
                {"sales": 1, "customer_id": None},
            ),
            "customers": members("customer_id", "customer_name", C1="a", C2="B"),
            "locations": NORTH,
        },
        "gold_table position group_key revenue",
        [
            *(
                ("gold_customer_metrics", position, name, 1.0)
                for position, name in enumerate([None, "B", "a"], 1)
            ),
            ("gold_sales_daily", 1, "2024-01-15", 3.0),
            ("gold_sales_region", 1, "North", 3.0),
            ("gold_sales_category", 1, None, 3.0),
        ],
    ),
    "region_market_join": Example(
        {
            "order_items": lines({}, {"location_id": None}),
            "locations": [ingested_row(location_id="L1", region="north", market="own")],
            "regions": [
                {"region": "NORTH", "market": "M"},
                {"region": " north", "market": "N"},
                {"market": "X"},
            ],
        },
        "row_id region market region_market",
        [(1, "North", "own", "M"), (1, "North", "own", "N"), (2, None, None, None)],
    ),
    "geography_revenue_rollup": Example(
        {
            "order_items": lines(
                {},
                {"location_id": "L2"},
                {"location_id": "L2", "order_id": "O2", "customer_id": None},
            ),
            "locations": [
                ingested_row(
                    0, 1, location_id="L1", market="M", region="north", country="A"
                ),
                ingested_row(0, 2, location_id="L2", market="M", region="NORTH"),
            ],
        },
        "level market region country line_count orders customers revenue",
        [
            ("country", "M", "North", "A", 1, 1, 1, 10.0),
            ("country", "M", "North", None, 2, 2, 1, 20.0),
            ("region", "M", "North", None, 3, 2, 1, 30.0),
            ("market", "M", None, None, 3, 2, 1, 30.0),
            ("total", None, None, None, 3, 2, 1, 30.0),
        ],
    ),
    "region_monthly_trend": Example(
        {
            "order_items": lines(
                {"order_date": "31-01-2023", "sales": "1.004"},
                {"order_date": "01-03-2023", "sales": "0.999"},
                {"sales": "2.003"},
                {"location_id": None},
            ),
            "locations": NORTH,
        },
        "region the_month revenue month_change running_total prior_year_revenue",
        [
            ("North", "2023-01", 1.0, None, 1.0, None),
            ("North", "2023-03", 1.0, -0.01, 2.0, None),
            ("North", "2024-01", 2.0, 1.0, 4.01, 1.0),
            (None, "2024-01", 10.0, None, 10.0, None),
        ],
    ),
    "shipping_delay_stats": Example(
        {"order_items": lines(*SHIP_DATE_OVERRIDES, {"ship_mode": None})},
        "ship_mode region line_count mean_days median_days p95_days max_days",
        [("Road", None, 20, 9.5, 9, 18, 19), (None, None, 1, 62.0, 62, 62, 62)],
    ),
    "open_order_backlog": Example(
        {
            "order_items": lines(
                {"ship_date": "17-01-2024", "sales": "0.004"},
                {
                    "order_date": "16-01-2024",
                    "ship_date": "18-01-2024",
                    "quantity": 5,
                    "sales": "1.001",
                },
                {"order_date": "19-01-2024", "ship_date": "19-01-2024"},
                {"order_date": "20-01-2024", "ship_date": "21-01-2024"},
            )
        },
        "region date open_lines open_units open_value",
        [
            (None, january(15), 1, 1, 0.0),
            (None, january(16), 2, 6, 1.01),
            (None, january(17), 1, 5, 1.0),
            (None, january(20), 1, 1, 10.0),
        ],
    ),
    "top_products_per_category_month": Example(
        {
            "order_items": lines(
                *({"product_id": key, "order_date": "01-12-2023"} for key in "ABCD"),
                {"product_id": "D"},
                {"product_id": "D", "order_date": "01-03-2024"},
            ),
            "products": members(
                "product_id", "product_name", A=None, B="Z", C="a", D=" b"
            ),
        },
        "the_month position product_name previous_position",
        [
            *(
                ("2023-12", position, name, None)
                for position, name in enumerate([None, "Z", "a"], 1)
            ),
            ("2024-01", 1, "b", 4),
            ("2024-03", 1, "b", None),
        ],
    ),
    "daily_revenue_moving_average": Example(
        {
            "order_items": lines(
                {"order_date": "01-01-2024", "sales": 840},
                {"order_date": "08-01-2024", "sales": 56, "product_id": None},
            ),
            "products": TOOLS,
        },
        "category date revenue average_7 average_28",
        [
            ("Tools", january(1), 840.0, 840.0, 840.0),
            *(
                ("Tools", january(day), 0.0, 840 / day, 840 / day)
                for day in range(2, 8)
            ),
            ("Tools", january(8), 0.0, 0.0, 105.0),
            *((None, january(day), 0.0, 0.0, 0.0) for day in range(1, 8)),
            (None, january(8), 56.0, 8.0, 7.0),
        ],
    ),
    "product_abc_classes": Example(
        {
            "order_items": lines(
                *(
                    {"product_id": key, "sales": sales}
                    for key, sales in PRODUCT_SALES.items()
                )
            )
        },
        "product_id position revenue running_total abc_class",
        [
            ("a", 1, 80.0, 80.0, "A"),
            ("b", 2, 10.0, 90.0, "B"),
            ("c", 3, 5.0, 95.0, "B"),
            ("d", 4, 5.0, 100.0, "C"),
        ],
    ),
    "discount_profitability": Example(
        {
            "order_items": lines(
                {"discount": "0.09999", "profit": -1},
                {"discount": 0, "profit": None},
                {"discount": "0.1", "profit": 0, "sales": 0},
                {"discount": "-0.01"},
                {"discount": None, "profit": None},
            )
        },
        "discount_band line_count loss_lines revenue profit margin",
        [
            (0, 2, 1, 20.0, -1.0, -0.1),
            (10, 1, 0, 0.0, 0.0, None),
            (-10, 1, 0, 10.0, 2.0, 0.2),
            (None, 1, 0, 10.0, None, None),
        ],
    ),
    "customer_order_history": Example(
        {
            "order_items": lines(
                {"order_id": "b", "sales": "0.004"},
                {"order_id": "a", "sales": "0.002", "order_date": "20-01-2024"},
                {"order_id": "a", "sales": "0.002"},
                {"order_id": "A", "order_date": "18-01-2024"},
                *({"order_id": None}, {"customer_id": None}),
            )
        },
        "order_id order_date line_count revenue order_no days_since_previous running_total",
        [
            ("a", january(15), 2, 0.0, 1, None, 0.0),
            ("b", january(15), 1, 0.0, 2, 0, 0.01),
            ("A", january(18), 1, 10.0, 3, 3, 10.01),
        ],
    ),
    "customer_rfm_scores": Example(
        {
            "order_items": lines(
                {"sales": "10.004"},
                {"customer_id": "C2"},
                {
                    "customer_id": "C3",
                    "order_id": None,
                    "order_date": "05-01-2024",
                    "sales": 99,
                },
                {"customer_id": None, "order_date": "17-01-2024"},
            )
        },
        "customer_id recency_days orders revenue recency_score frequency_score monetary_score",
        [
            ("C1", 2, 1, 10.0, 2, 2, 1),
            ("C2", 2, 1, 10.0, 2, 2, 1),
            ("C3", 12, 0, 99.0, 1, 1, 4),
        ],
    ),
    "customer_cohort_retention": Example(
        {
            "order_items": lines(
                {"order_date": "31-12-2023"},
                {"order_date": "01-12-2023", "customer_id": "C2"},
                *[{"order_date": "01-02-2024"}] * 2,
                *({"customer_id": "C3"}, {"customer_id": None}),
            )
        },
        "cohort_month month_offset cohort_size active_customers retention revenue",
        [
            ("2023-12", 0, 2, 2, 1.0, 20.0),
            ("2023-12", 2, 2, 1, 0.5, 20.0),
            ("2024-01", 0, 1, 1, 1.0, 10.0),
        ],
    ),
    "segment_revenue_as_of": Example(
        {
            "order_items": lines(
                *({"order_date": f"{day}-01-2024"} for day in (14, 15, 16)),
                {"customer_id": None},
            ),
            "customers": [
                ingested_row(
                    customer_id="C1",
                    segment="home OFFICE",
                    ingestion_timestamp=datetime(2024, 1, 15, 23, 59, 59),
                ),
                ingested_row(
                    customer_id="C1",
                    segment=" trade",
                    ingestion_timestamp=datetime(2024, 1, 16),
                ),
            ],
        },
        "order_year segment_then segment_now line_count revenue",
        [
            *(
                (2024, as_of_segment, "Trade", 1, 10.0)
                for as_of_segment in (None, "Home Office", "Trade")
            ),
            (2024, None, None, 1, 10.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by job name."""

    def run_example(name, data_dir):
        result_df = JOBS[name](spark, write_feeds(data_dir, **EXAMPLES[name].feeds))
        return result_df.select(*EXAMPLES[name].columns.split()).collect()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
