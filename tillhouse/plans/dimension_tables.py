"""Slowly changing dimension tables: a current snapshot (SCD Type 1) and a full version history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_latest_records
from tillhouse.operators.validation import require_unique
from tillhouse.operators.versions import detect_new_versions
from tillhouse.plans.cleaning import standardize
from tillhouse.plans.dimensions import CUSTOMERS, PRODUCTS, Dimension
from tillhouse.plans.loads import (
    LOAD_TIMESTAMP,
    load_time_literal,
    get_nth_load_time,
    filter_by_load,
)
from tillhouse.scratch import materialize, measure, measure_in_place
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import ROW_VERSION, KeyedTable, Warehouse


def _detect_changes(
    dimension: Dimension, rows: DataFrame, current: DataFrame | None
) -> DataFrame:
    """Return the new versions that any number of loads introduce relative to ``current``.

    Rows are deduplicated to the last row per key and load before they are compared.
    Loads no newer than a key's current version have already been applied and are skipped.
    """
    key = dimension.key
    incoming = standardize(
        get_latest_records(
            rows.filter(F.isnotnull(key)), [key, LOAD_TIMESTAMP], ["line_no"]
        )
    )
    if current is not None:
        high_water_marks = current.select(key, F.col(LOAD_TIMESTAMP).alias("since"))
        incoming = incoming.join(high_water_marks, key, "left").filter(
            f"since IS NULL OR {LOAD_TIMESTAMP} > since"
        )
    return detect_new_versions(
        incoming, current, key, [LOAD_TIMESTAMP], dimension.attributes, few_per_key=True
    ).drop("before")


def _read_existing_rows(
    table: KeyedTable, dimension: Dimension, rows: DataFrame
) -> DataFrame | None:
    """Read the existing rows for at least the keys in ``rows``, or return None if the table does not exist."""
    return (
        table.read(measure_in_place(rows.select(dimension.key)))
        if table.exists()
        else None
    )


def upsert_snapshot(table: KeyedTable, dimension: Dimension, rows: DataFrame) -> int:
    """Upsert new and changed records into an SCD Type 1 table keyed by id. Returns the number of rows written."""
    key = dimension.key
    existing = _read_existing_rows(table, dimension, rows)
    current = (
        None
        if existing is None
        else existing.selectExpr(
            "*", f"last_changed AS {LOAD_TIMESTAMP}", "updates + 1 AS version"
        )
    )
    version_struct = F.struct(
        F.col(LOAD_TIMESTAMP).alias("last_changed"),
        (F.col("version") - 1).alias("updates"),
        *dimension.attributes,
    )
    versions = _detect_changes(dimension, rows, current)
    changes = versions.groupBy(key).agg(
        F.max(version_struct).alias("newest"),
        F.min(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP),
    )
    first_loaded = F.col(LOAD_TIMESTAMP)
    if existing is not None:
        changes = changes.join(existing.select(key, "first_loaded"), key, "left")
        first_loaded = F.coalesce("first_loaded", LOAD_TIMESTAMP)
    changes = changes.select(key, "newest.*", first_loaded.alias("first_loaded"))
    return _upsert_if_nonempty(
        table, changes.withColumn(ROW_VERSION, F.col("updates") + 1)
    )


def merge_history(table: KeyedTable, dimension: Dimension, rows: DataFrame) -> int:
    """Merge loads into an SCD Type 2 table keyed by id and ``version``.

    Each change opens a new version and closes the previous one, so a version is written at most twice,
    once open and once closed. Returns the number of rows written.
    """
    key = dimension.key
    columns = [key, "version", *dimension.attributes, LOAD_TIMESTAMP]
    existing = _read_existing_rows(table, dimension, rows)
    current = (
        None
        if existing is None
        else existing.filter("is_current").withColumnRenamed(
            "valid_from", LOAD_TIMESTAMP
        )
    )
    versions = _detect_changes(dimension, rows, current).select(*columns)
    if current is not None:
        versions = materialize(versions)
        versions = versions.unionByName(
            current.join(versions, key, "left_semi").select(*columns)
        )
    valid_to = F.lead(LOAD_TIMESTAMP).over(
        Window.partitionBy(key).orderBy(LOAD_TIMESTAMP)
    )
    history_rows = versions.withColumns(
        {
            "version": F.col("version").cast("int"),
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
            ROW_VERSION: F.when(valid_to.isNull(), 1).otherwise(2),
        }
    )
    return _upsert_if_nonempty(
        table, history_rows.withColumnRenamed(LOAD_TIMESTAMP, "valid_from")
    )


def _upsert_if_nonempty(table: KeyedTable, rows: DataFrame) -> int:
    """Upsert ``rows``, creating the table if needed. Empty input leaves an existing table's files untouched."""
    if not table.exists():
        return table.replace(rows)
    changes = measure(rows)
    return table.put(changes.rows) if changes.count else 0


def _split_first_and_later_loads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    first_load_ts = get_nth_load_time(rows, 1)
    return filter_by_load(rows, first_load_ts), rows.filter(
        F.col(LOAD_TIMESTAMP) > load_time_literal(first_load_ts)
    )


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain one current row per product, with its first load time, last change time and update count."""
    table = (warehouse or Warehouse.temporary(spark)).keyed_table(
        "dim_products", ["product_id"]
    )
    for batch in _split_first_and_later_loads(FeedFolder(spark, data_dir)["products"]):
        upsert_snapshot(table, PRODUCTS, batch)
    require_unique(table.read(), "product_id", table.name)
    return table.read().select(
        "product_id", *PRODUCTS.attributes, "first_loaded", "last_changed", "updates"
    )


def customer_history_scd2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's name and segment, with non-overlapping validity periods."""
    table = (warehouse or Warehouse.temporary(spark)).keyed_table(
        "dim_customer_history", ["customer_id", "version"]
    )
    for batch in _split_first_and_later_loads(FeedFolder(spark, data_dir)["customers"]):
        merge_history(table, CUSTOMERS, batch)
    return table.read().select(
        "customer_id",
        "version",
        *CUSTOMERS.attributes,
        "valid_from",
        "valid_to",
        "is_current",
    )
