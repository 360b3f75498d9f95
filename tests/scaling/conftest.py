import pytest

from tests.feeds import ingested_row, make_order_line, write_feeds
from tests.scaling.traffic import LINES


@pytest.fixture(scope="session")
def plain_dir(tmp_path_factory):
    """Return a directory of synthetic feeds with mostly unique keys and one renamed customer."""

    def make_sale(row_id, load_number=0, **overrides):
        return make_order_line(
            row_id,
            load_number,
            customer_id=f"C{row_id % 200}",
            product_id=f"P{row_id % 7}",
            **overrides,
        )

    customers = [
        ingested_row(0, i, customer_id=f"C{i}", customer_name=f"N{i}")
        for i in range(200)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("plain"),
        order_items=[*map(make_sale, range(LINES)), make_sale(5, 1, sales=7)],
        daily_items=[make_sale(0, 2, sales=3), make_sale(LINES, 2)],
        customers=[
            *customers,
            ingested_row(1, customer_id="C3", customer_name="Renamed"),
        ],
        products=[
            ingested_row(0, i, product_id=f"P{i}", product_name=f"Item {i}")
            for i in range(7)
        ],
        locations=[ingested_row(location_id="L1", region="North")],
    )
