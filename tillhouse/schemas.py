"""Explicit schemas for the raw feeds. Types are never inferred, so a malformed value cannot change them."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 5)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_text_schema(*names: str) -> StructType:
    return _build_schema(**dict.fromkeys(names, TEXT))


ORDER_LINE = _build_schema(
    row_id=LongType(),
    order_id=TEXT,
    order_date=TEXT,
    ship_date=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    location_id=TEXT,
    ship_mode=TEXT,
    order_priority=TEXT,
    sales=MONEY,
    quantity=IntegerType(),
    discount=MONEY,
    profit=MONEY,
    shipping_cost=MONEY,
)

# Non-key columns of an order line.
LINE_VALUE_COLUMNS = tuple(name for name in ORDER_LINE.names if name != "row_id")

# File schemas for the eight sources of the star schema.
SOURCE_SCHEMAS = {
    "order_items": ORDER_LINE,
    "order_headers": _build_text_schema(
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "location_id",
        "ship_mode",
        "order_priority",
    ),
    "customers": _build_text_schema("customer_id", "customer_name", "segment"),
    "products": _build_text_schema(
        "product_id", "category", "sub_category", "product_name"
    ),
    "locations": _build_text_schema(
        "location_id", "city", "state", "country", "market", "region"
    ),
    "categories": _build_text_schema("category", "sub_category"),
    "regions": _build_text_schema("region", "market"),
    "ship_modes": _build_text_schema("ship_mode_id", "ship_mode"),
}

# Metadata added to every record at ingestion. Rows with the same ingestion_timestamp belong to the same load.
LANDING_SCHEMA = _build_schema(
    ingestion_timestamp=TimestampNTZType(), source_file_name=TEXT, line_no=LongType()
)

# Sort key for ingestion order. Records that tie on it are duplicates.
ARRIVAL_ORDER = ("ingestion_timestamp", "line_no")

# A record's position in its source file, which is stable across redeliveries of the file.
FILE_POSITION = ("source_file_name", "line_no")


def with_landing_columns(source_schema: StructType) -> StructType:
    """Return the source schema with the landing metadata columns appended."""
    return StructType([*source_schema.fields, *LANDING_SCHEMA.fields])


FEED_SCHEMAS = {
    "order_items": with_landing_columns(ORDER_LINE),
    "daily_items": with_landing_columns(ORDER_LINE),
    "order_headers": with_landing_columns(SOURCE_SCHEMAS["order_headers"]),
    "customers": with_landing_columns(SOURCE_SCHEMAS["customers"]),
    "products": with_landing_columns(SOURCE_SCHEMAS["products"]),
    "locations": with_landing_columns(SOURCE_SCHEMAS["locations"]),
    "categories": SOURCE_SCHEMAS["categories"],
    "regions": SOURCE_SCHEMAS["regions"],
    "ship_modes": SOURCE_SCHEMAS["ship_modes"],
    "csv_lines": _build_schema(
        source_file_name=TEXT, line_no=LongType(), line_text=TEXT
    ),
}
