"""Builders for small test feeds. All names, orders and corrupted lines in the tests are synthetic."""

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.plans.loads import LOAD_TIMESTAMP, filter_by_load
from tillhouse.schemas import FEED_SCHEMAS, ORDER_LINE, SOURCE_SCHEMAS

HEADER = ",".join(ORDER_LINE.names)
AMOUNT_COLUMNS = ("sales", "discount", "profit", "shipping_cost")


def load_timestamp(load: float) -> datetime:
    """Return the timestamp of a daily load. Load 1 falls in the North American daylight saving time gap."""
    return datetime(2024, 3, 9, 2, 30, 0, 123456) + timedelta(days=load)


def ingested_row(load: float = 0, line_no: int = 1, **values: object) -> dict:
    return {
        "ingestion_timestamp": load_timestamp(load),
        "source_file_name": f"load_{load}.csv",
        "line_no": line_no,
        **values,
    }


def make_order_line(
    row_id: int | None, load: float = 0, line_no: int | None = None, **overrides: object
) -> dict:
    """Build an order line from valid defaults and ``overrides``."""
    values = {
        "row_id": row_id,
        "order_id": "O1",
        "order_date": "15-01-2024",
        "ship_date": "17-03-2024",
        "customer_id": "C1",
        "product_id": "P1",
        "location_id": "L1",
        "ship_mode": "Road",
        "order_priority": "Normal",
        "sales": 10,
        "quantity": 1,
        "discount": 0,
        "profit": 2,
        "shipping_cost": 1,
        **overrides,
    }
    amounts = {
        name: Decimal(str(values[name]))
        for name in AMOUNT_COLUMNS
        if values[name] is not None
    }
    return ingested_row(
        load, row_id if line_no is None else line_no, **{**values, **amounts}
    )


def csv_text(row: dict, columns: list[str] = ORDER_LINE.names) -> str:
    return ",".join("" if row.get(name) is None else str(row[name]) for name in columns)


def make_csv_lines(file_name: str, *lines: str) -> list[dict]:
    numbered = enumerate(lines, 1)
    return [
        {"source_file_name": file_name, "line_no": 3 * number, "line_text": text}
        for number, text in numbered
    ]


def make_arrow_table(feed: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[feed]))


def make_feed_df(
    spark: SparkSession, rows: list[dict], feed: str = "order_items"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(feed, rows), FEED_SCHEMAS[feed])


def split_by_load(df: DataFrame) -> list[DataFrame]:
    """Split a feed into one DataFrame per load, oldest first."""
    return [
        filter_by_load(df, load)
        for (load,) in sorted(df.select(LOAD_TIMESTAMP).distinct().collect())
    ]


def write_feeds(output_dir: Path, **feeds: list[dict]) -> str:
    """Write all feeds to ``output_dir`` as Parquet. Omitted feeds are written as empty tables."""
    for name in FEED_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, feeds.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_sources(parent: Path, **records: list[str]) -> str:
    """Create a raw directory with one CSV file per source. Omitted sources get a header-only file."""
    raw_dir = parent / "raw"
    raw_dir.mkdir()
    for name, schema in SOURCE_SCHEMAS.items():
        (raw_dir / f"{name}.csv").write_text(
            "\n".join([",".join(schema.names), *records.get(name, [])])
        )
    return str(raw_dir)


def write_landing_file(landing_dir: Path, feed: str, rows: list[dict]) -> None:
    """Add a feed file to a landing directory, with a later modification time than the existing files."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    path = landing_dir / f"{file_index}.parquet"
    pq.write_table(make_arrow_table(feed, rows), path)
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


BAD_DATES = [
    "",
    "n/a",
    "1-1-2024",
    "31-02-2024",
    "01-01-0000",
    " 01-01-2024",
    "01-01-2024\n",
    "０1-01-2024",
    None,
]

_CUSTOMER_IDS = ["C0"] * 6 + [f"C{number}" for number in range(14)] + ["", None]
_PRODUCT_IDS = (
    ["P0", "P1", "P2"] * 5 + [f"P{number}" for number in range(12)] + ["", None]
)
_LOCATION_IDS = [f"L{number}" for number in range(8)] + ["", None]
_ORDER_IDS = [f"O{number}" for number in range(40)] + ["", None]
_CUSTOMER_NAMES = [
    *(
        "Vorla Tem",
        "vorla tem ",
        "Vorla Tam",
        "Vorla Ta",
        "Vorrla Ta",
        "Vorla\tTem",
        "Quen",
        "Quenn",
        "Quenne",
    ),
    *(
        "Zoé Ilk",
        "Zoé Ilk",
        "Zo\U0001f600 Ilk",
        "x" * 700,
        "x" * 699 + "y",
        "",
        " ",
        None,
    ),
]
_PRODUCT_NAMES = [
    "Lamp",
    " Lamp",
    "lamp",
    'Rule 12", steel',
    "Two\nlines\\",
    "￿",
    "\U0001f600",
    "Jar",
    "",
    " ",
    None,
]
_REGIONS = ["north", " NORTH ", "North\t", "far-east isles", "öst", "XYZ", "", None]
_CATEGORIES = ["Tools", "Tools ", "tools", "Lights", "", None]


def _edge_case_lines(
    rng: random.Random, keys: range, loads: list[tuple[float, str]], rows_per_load: int
) -> list[dict]:
    def maybe_edge_case(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    def format_noisy_date(day: date) -> object:
        return maybe_edge_case(
            f"{day:%d-%m-%Y}", *[f"{day:%Y-%m-%d}", f"{day:%d/%m/%Y}"] * 4, *BAD_DATES
        )

    rows = []
    for load, file_name in loads:
        for line_no in range(rows_per_load):
            row_id = maybe_edge_case(rng.choice(keys), None, None, 2**63 - 1, -1)
            row_rng = random.Random(f"{row_id} {rng.random() < 0.3}")
            order_date = date(2023, 1, 1) + timedelta(
                days=row_rng.choice([0, 30, 31, 120, 365, 400, 424, 433, 440])
            )
            values = {
                "order_id": row_rng.choice(_ORDER_IDS),
                "order_date": format_noisy_date(order_date),
                "ship_date": format_noisy_date(
                    order_date
                    + timedelta(days=maybe_edge_case(row_rng.choice([0, 1, 3, 45]), -1))
                ),
                "customer_id": maybe_edge_case(
                    row_rng.choice(_CUSTOMER_IDS), "c1", " C2", "C99"
                ),
                "product_id": maybe_edge_case(
                    row_rng.choice(_PRODUCT_IDS), "p1", "P99"
                ),
                "location_id": maybe_edge_case(row_rng.choice(_LOCATION_IDS), "l1 "),
                "ship_mode": rng.choice(["Road"] * 8 + [" Road", "AIR", "", None]),
                "order_priority": maybe_edge_case(
                    "Normal", 'a "note",\nof two lines', None
                ),
                "sales": maybe_edge_case(
                    row_rng.choice(
                        ["0", "1.005", "2.675", "10", "10", "99999999.99999"]
                    ),
                    None,
                    "-0.005",
                ),
                "quantity": maybe_edge_case(
                    row_rng.choice([1, 1, 2**31 - 1]), None, 0, -2
                ),
                "discount": row_rng.choice(["0", "0.1", "0.29999", "-0.05", "1", None]),
                "profit": row_rng.choice(["-1.005", "0", "3", None]),
                "shipping_cost": row_rng.choice(["0", "2.5", "-1", None]),
            }
            rows.append(
                make_order_line(
                    row_id,
                    load,
                    line_no,
                    source_file_name=maybe_edge_case(file_name, "extra.csv"),
                    **values,
                )
            )
    return rows


def _edge_case_dimension(
    rng: random.Random, num_rows: int, loads: list[float], **values: list
) -> list[dict]:
    return [
        ingested_row(
            rng.choice(loads),
            line_no,
            **{name: rng.choice(options) for name, options in values.items()},
        )
        for line_no in range(num_rows)
    ]


def _edge_case_csv_lines() -> list[dict]:
    def make_line(row_id: int, **overrides: object) -> str:
        return csv_text({**make_order_line(row_id), **overrides})

    drifted_columns = [
        *reversed(ORDER_LINE.names[:-1]),
        "Sales",
        "sales",
        "",
        "line_no",
        "a b.`c`",
    ]
    amounts = [
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "NaN",
        "1.000001",
        "1.1000000",
        "10000000000000",
        "0" * 30 + "7",
        "٣",
    ]
    return [
        *make_csv_lines(
            "a.csv",
            HEADER,
            make_line(1),
            make_line(1),
            "",
            " ",
            HEADER,
            make_line(
                2,
                order_priority='"with, comma and ""quotes"""',
                ship_mode='""',
                customer_id=" C1 ",
            ),
            make_line(3, order_priority='"unclosed'),
            make_line(4, order_priority='stray"quote'),
            make_line(5, order_priority='"text"after'),
            make_line(6) + ",extra",
            make_line(7).rpartition(",")[0],
            make_line(8, quantity="2.5"),
            make_line(9, quantity=2**31),
            make_line(2**63),
            make_line(10, sales="-5"),
            make_line(11, order_date="2024-01-15", order_priority="back\\"),
            make_line(12, order_priority='"' + 'long ""cell"", ' * 5000 + '"'),
            "," * 13,
            *(make_line(20 + i, sales=amount) for i, amount in enumerate(amounts)),
        ),
        *make_csv_lines(
            "b.csv",
            ",".join(drifted_columns),
            *(
                csv_text(
                    {**make_order_line(key, sales=7), "Sales": "x"}, drifted_columns
                )
                for key in (1, 10, 40)
            ),
        ),
        *make_csv_lines("c.csv", '"row_id,sales', "50,1", "51"),
        *make_csv_lines("d.csv", HEADER + ",channel"),
        *make_csv_lines("e.csv", "", "alone", "two,cells"),
        *make_csv_lines(
            "f.csv",
            '"row_id","wide","wider"',
            f'"60","{2**31}","{2**63}"',
            '"61","-1",""',
        ),
    ]


def make_edge_case_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate feeds from a small pool of edge-case values, so nulls, ties, duplicates and collisions are common.

    The two order-line feeds share a load timestamp and file name, and one daily file is redelivered with new content.
    """
    rng = random.Random(seed)
    history_loads = [(-400, "old.csv"), (-30, "month.csv"), (0, "day_1.csv")]
    daily_loads = [(0, "day_1.csv"), (1, "day_2.csv"), (1.5, "day_2.csv")]
    valid_load = [
        make_order_line(key, 3, order_id=f"O{key % 5}", order_date="05-03-2024")
        for key in range(380, 440)
    ]
    dimension_loads = [-500, -433, -68, -10, 0, 2]
    feeds = {
        "order_items": _edge_case_lines(rng, range(300), history_loads, 150),
        "daily_items": _edge_case_lines(rng, range(250, 400), daily_loads, 70)
        + valid_load,
        "order_headers": _edge_case_dimension(
            rng,
            70,
            [-30, -2, -1, 0, 2, 2.00001, 3.5, 5],
            order_id=[*_ORDER_IDS, "O98", "O99"],
            order_date=["01-01-2023", "05-03-2024", None],
            customer_id=["C0", "C1", None],
            location_id=["L1", None],
        ),
        "customers": _edge_case_dimension(
            rng,
            110,
            dimension_loads,
            customer_id=[*_CUSTOMER_IDS, *(f"C{number}" for number in range(20, 45))],
            customer_name=_CUSTOMER_NAMES,
            segment=["home office", "HOME OFFICE ", "home-office", " trade", "", None],
        ),
        "products": _edge_case_dimension(
            rng,
            24,
            dimension_loads,
            product_id=_PRODUCT_IDS,
            category=_CATEGORIES,
            sub_category=["Saws", "Saws ", None],
            product_name=_PRODUCT_NAMES,
        ),
        "locations": _edge_case_dimension(
            rng,
            20,
            dimension_loads,
            location_id=_LOCATION_IDS,
            country=["A", "B", None],
            market=["M", "m", None],
            region=_REGIONS,
        ),
        "categories": [
            {"category": name, "sub_category": "Saws"}
            for name in (" Tools", "Tools", "Lights", None)
        ],
        "regions": [
            {"region": name, "market": "M"}
            for name in ("NORTH", "north ", "xyz", "", None)
        ],
        "ship_modes": [{"ship_mode": name} for name in ("Road ", "Road", None)],
    }
    for name in (
        "order_items",
        "daily_items",
        "order_headers",
        "customers",
        "products",
        "locations",
    ):
        feeds[name] += rng.sample(feeds[name], len(feeds[name]) // 10)
    feeds["csv_lines"] = _edge_case_csv_lines()
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds
