"""Tests that each delivery and price audit detects an injected anomaly with no false positives."""

from datetime import date, timedelta

from tests.comparison import assert_same_rows
from tests.feeds import ingested_row, make_order_line, load_timestamp, write_feeds
from tillhouse.audits.deliveries import redelivered_loads, silent_region_periods
from tillhouse.audits.orders import unit_price_outliers


def test_flags_load_as_redelivered_only_if_all_records_match(spark, tmp_path):
    def make_load(load_number, **second_row_values):
        return [
            ingested_row(load_number, 1, customer_id="C1"),
            ingested_row(load_number, 2, customer_id="C2", **second_row_values),
        ]

    customers = [
        *make_load(0, segment="x"),
        *make_load(1, segment="x") * 2,
        *make_load(2, customer_name="x"),
        make_load(3)[0],
    ]
    loads_df = redelivered_loads(
        spark, write_feeds(tmp_path, customers=customers)
    ).orderBy("ingestion_timestamp")
    actual = loads_df.select("records", "doubled_rows", "repeats_load").collect()
    assert actual == [
        (2, 0, None),
        (2, 2, load_timestamp(0)),
        (2, 0, None),
        (1, 0, None),
    ]


def test_flags_order_gaps_in_high_volume_regions_only(spark, tmp_path):
    start_date = date(2024, 1, 1)
    orders = [
        *(("busy", day) for day in (0, 1, 5, 6) for _ in range(25)),
        ("quiet", 0),
        ("quiet", 9),
    ]
    order_lines = [
        make_order_line(
            row_id,
            location_id=location_id,
            order_date=f"{start_date + timedelta(days=day):%d-%m-%Y}",
        )
        for row_id, (location_id, day) in enumerate(orders)
    ]
    locations = [
        ingested_row(0, i, location_id=name, region=name)
        for i, name in enumerate(["busy", "quiet"])
    ]
    gaps_df = silent_region_periods(
        spark, write_feeds(tmp_path, order_items=order_lines, locations=locations)
    )
    assert_same_rows(
        gaps_df.collect(),
        [
            ("Busy", date(2024, 1, 3), date(2024, 1, 5), 3, 30.0),
            ("Busy", date(2024, 1, 8), date(2024, 1, 10), 3, 30.0),
        ],
    )


def test_flags_misplaced_decimal_point_but_not_bulk_or_discounted_lines(
    spark, tmp_path
):
    normal_lines = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(3, sales=5000, quantity=500),
        make_order_line(4, sales="0.5", discount="0.95"),
    ]
    rare_product_lines = [
        make_order_line(5, product_id="rare"),
        make_order_line(6, product_id="rare", sales=1000),
    ]
    feed_dir = write_feeds(
        tmp_path,
        order_items=[
            *normal_lines,
            *rare_product_lines,
            make_order_line(7, sales=1000),
            make_order_line(8, sales=0),
        ],
    )
    outliers_df = unit_price_outliers(spark, feed_dir).select(
        "row_id", "median_price", "excess_sales"
    )
    assert_same_rows(outliers_df.collect(), [(7, 10.0, 990.0), (8, 10.0, -10.0)])
