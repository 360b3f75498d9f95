"""Line-level ingestion of order-line CSV files, so malformed lines are quarantined without failing the load."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.plans.bronze import get_bronze_table, ingestion_time
from tillhouse.plans.cleaning import DAILY_FEED
from tillhouse.plans.dimensions import Snapshots
from tillhouse.plans.loads import (
    LOAD_TIMESTAMP,
    LOAD_DAY,
    load_day,
    filter_loaded_since,
)
from tillhouse.plans.silver import SilverTables
from tillhouse.schemas import (
    ARRIVAL_ORDER,
    FILE_POSITION,
    ORDER_LINE,
    with_landing_columns,
)
from tillhouse.scratch import Measured, materialize, measure
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_lines import (
    align_cells_by_name,
    extract_file_headers,
    get_first_file_by_column,
    read_landed_lines,
    number_lines,
    parse_lines,
    aggregate_by_file,
    scan_text,
    to_column_name,
)
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.folders import list_files
from tillhouse.sources.warehouse import Table, Warehouse

# File metadata from a directory listing. A file need not be reread while these values are unchanged.
_FILE_LISTING_COLUMNS = ("source_file_name", "file_size", "modified_at")


class IngestionCounts(NamedTuple):
    """Counts of deliveries registered, lines loaded and lines quarantined by an ingestion run."""

    files: int = 0
    loaded: int = 0
    quarantined: int = 0


def _content_fingerprint() -> Column:
    """Aggregate a file's lines into a 128-bit hash that is sensitive to each line's text and position."""
    hashes = (
        F.bit_xor(F.xxhash64(*columns))
        for columns in (("line_no", "line_text"), ("line_text", "line_no"))
    )
    return F.concat_ws("-", *map(F.hex, hashes))


class CsvIngestor:
    """Manages ``bronze_daily_items``, the quarantine for malformed lines, and the ``bronze_files`` manifest.

    A delivery is identified by its path and content, and is treated as a separate load. Its ``status`` is 'new' for
    an unseen path, 'repeat' if the path had the same content before, and 'changed' otherwise. Repeats store no lines.

    Each delivery is written to the manifest twice: before its lines are stored, which pins its load timestamp for
    retries, and again as ``complete``. The manifest is file-level, so no window over it exceeds a directory listing.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.bronze = get_bronze_table(warehouse, DAILY_FEED)
        self.quarantine = warehouse.table(
            "bronze_quarantine", partition_by=LOAD_DAY, gather=False
        )
        self.files = warehouse.table("bronze_files")

    def deliveries(self) -> DataFrame:
        """Return the manifest entries of fully ingested deliveries."""
        return self.files.read().filter("complete").drop("complete")

    def ingest_folder(
        self,
        folder: str,
        loaded_at: datetime | None = None,
        by_arrival: bool = False,
        reread: bool = False,
    ) -> IngestionCounts:
        """Ingest files under ``folder`` with a new path, size or modification time, or all files if ``reread`` is set.

        Loads are ordered by path, or by modification time if ``by_arrival`` is set.
        """
        file_listing = list_files(self.spark, folder).toDF(*_FILE_LISTING_COLUMNS)
        if self.files.exists() and not reread:
            file_listing = file_listing.join(
                self.deliveries(), list(_FILE_LISTING_COLUMNS), "left_anti"
            )
        files = measure(file_listing, oldest=F.min(F.unix_micros("modified_at")))
        if not files.count and self._is_set_up():
            return IngestionCounts()
        min_modified_at = F.timestamp_micros(F.lit(files.observed["oldest"] or 0))
        recent_text = scan_text(self.spark, folder).filter(
            F.col("_metadata.file_modification_time") >= min_modified_at
        )
        lines = number_lines(recent_text, folder)
        candidate_files = aggregate_by_file(lines, fingerprint=_content_fingerprint())
        candidate_files = join_lookup(
            candidate_files,
            files,
            ["source_file_name"],
            ["source_file_name"],
            how="inner",
        )
        return self._store(
            lines, self._as_loads(candidate_files, loaded_at, by_arrival)
        )

    def ingest(
        self, lines: DataFrame, loaded_at: datetime | None = None
    ) -> IngestionCounts:
        """Ingest complete files supplied as numbered lines, ordered by file name."""
        null_metadata = {
            "file_size": F.lit(None).cast("long"),
            "modified_at": F.lit(None).cast("timestamp"),
        }
        candidate_files = aggregate_by_file(
            lines, fingerprint=_content_fingerprint()
        ).withColumns(null_metadata)
        return self._store(
            lines, self._as_loads(candidate_files, loaded_at, by_arrival=False)
        )

    def _is_set_up(self) -> bool:
        return all(
            table.exists() for table in (self.files, self.bronze, self.quarantine)
        )

    def _as_loads(
        self, candidate_files: DataFrame, loaded_at: datetime | None, by_arrival: bool
    ) -> Measured:
        """Return the unregistered files, each with a status and a load timestamp later than all previous loads."""
        base_ts = ingestion_time(loaded_at)
        classified = candidate_files.withColumns(
            {"status": F.lit("new"), "begun": F.lit(None).cast("timestamp_ntz")}
        )
        if self.files.exists():
            classified = self._assessed(candidate_files)
            last_load_ts = self.files.read().select(F.max(LOAD_TIMESTAMP)).scalar()
            base_ts = F.greatest(
                base_ts, F.timestamp_add("microsecond", F.lit(1), last_load_ts)
            )
        window = Window.orderBy(
            *(["modified_at"] if by_arrival else []), "source_file_name"
        )
        load_ts = F.coalesce(
            "begun",
            F.timestamp_add("microsecond", F.row_number().over(window) - 1, base_ts),
        )
        return measure(
            classified.withColumn(LOAD_TIMESTAMP, load_ts),
            resumed=F.min("begun").cast("string"),
        )

    def _assessed(self, candidate_files: DataFrame) -> DataFrame:
        """Classify candidate files against the manifest and drop those already registered.

        ``begun`` is the load timestamp from a failed attempt at the same delivery, if no ingestion has succeeded since.
        """
        same_content = F.expr("known.fingerprint = file.fingerprint")
        is_complete = F.col("complete")
        same_metadata = F.expr(
            "known.file_size <=> file.file_size AND known.modified_at <=> file.modified_at"
        )
        is_superseded = (
            F.col(LOAD_TIMESTAMP)
            <= self.deliveries().select(F.max(LOAD_TIMESTAMP)).scalar()
        )
        status = F.when(F.bool_or(is_complete & same_content), "repeat").when(
            F.bool_or(is_complete), "changed"
        )
        return (
            candidate_files.alias("file")
            .join(self.files.read().alias("known"), "source_file_name", "left")
            .withColumn("resumable", same_content & ~is_superseded.eqNullSafe(True))
            .groupBy(*(f"file.{name}" for name in candidate_files.columns))
            .agg(
                status.otherwise("new").alias("status"),
                F.max(F.when(F.col("resumable"), F.col(LOAD_TIMESTAMP))).alias("begun"),
                F.count_if(is_complete & same_content & same_metadata).alias(
                    "registered"
                ),
            )
            .filter("registered = 0")
            .drop("registered")
        )

    def _store(self, lines: DataFrame, loads: Measured) -> IngestionCounts:
        if not loads.count and self._is_set_up():
            return IngestionCounts()
        manifest_entries = loads.rows.select(
            *_FILE_LISTING_COLUMNS,
            "fingerprint",
            "status",
            LOAD_TIMESTAMP,
            "header_text",
        )
        headers = loads.bounding(loads.rows.filter("status != 'repeat'"))
        records = parse_lines(
            lines,
            headers.select("source_file_name", "header_text", "header", LOAD_TIMESTAMP),
            ORDER_LINE,
        )
        derived_columns = {
            "line_text": F.when(F.col("malformed"), F.col("line_text")),
            LOAD_DAY: load_day(F.col(LOAD_TIMESTAMP)),
        }
        pending_entries = manifest_entries.withColumn("complete", F.lit(False))
        tasks = [
            lambda: materialize(records.withColumns(derived_columns)),
            lambda: self.files.append(pending_entries),
        ]
        parsed, _ = run_concurrently(self.spark, tasks)

        def append_new_rows(table: Table, df: DataFrame) -> int:
            if (resume_ts := loads.observed["resumed"]) and table.exists():
                df = df.join(
                    filter_loaded_since(
                        table.read(), datetime.fromisoformat(resume_ts)
                    ),
                    [*ARRIVAL_ORDER],
                    "left_anti",
                )
            return table.append(df)

        well_formed = parsed.filter("NOT malformed").select(
            *with_landing_columns(ORDER_LINE).names, LOAD_DAY
        )
        malformed = parsed.filter("malformed").select(
            *FILE_POSITION, LOAD_TIMESTAMP, "line_text", LOAD_DAY
        )
        tasks = [
            lambda: append_new_rows(self.bronze, well_formed),
            lambda: append_new_rows(self.quarantine, malformed),
        ]
        write_counts = run_concurrently(self.spark, tasks)
        return IngestionCounts(
            self.files.append(manifest_entries.withColumn("complete", F.lit(True))),
            *write_counts,
        )

    def stored_lines(self) -> DataFrame:
        """Return the union of loaded and quarantined lines. Schema columns are null where ``malformed`` is true."""
        loaded = self.bronze.read().withColumn("malformed", F.lit(False))
        quarantined = self.quarantine.read().withColumn("malformed", F.lit(True))
        all_lines = loaded.unionByName(quarantined, allowMissingColumns=True)
        return all_lines.select(*FILE_POSITION, "malformed", *ORDER_LINE.names)

    def file_totals(self) -> DataFrame:
        """Return loaded and quarantined row counts and total loaded sales per file, including files with no data."""
        totals = (
            self.stored_lines()
            .groupBy("source_file_name")
            .agg(
                F.count_if(~F.col("malformed")).alias("loaded_rows"),
                F.count_if("malformed").alias("quarantined_rows"),
                F.sum("sales").cast("double").alias("sales_total"),
            )
        )
        files = self.deliveries().select("source_file_name").distinct()
        return files.join(totals, "source_file_name", "left").fillna(0)


def append_as_text(table: Table, lines: DataFrame) -> dict[str, str]:
    """Append files with arbitrary headers to a table of string columns, evolving its schema as new columns appear.

    Files are written in name order, and each file that introduces a column starts a new write batch.
    Returns a mapping from each header name to the first file that contains it.
    """
    headers = extract_file_headers(lines)
    first_file_by_column = get_first_file_by_column(headers)
    new_lines = (
        materialize(table.missing(lines, FILE_POSITION)) if table.exists() else lines
    )
    records = align_cells_by_name(
        new_lines, headers, list(first_file_by_column)
    ).filter("cells IS NOT NULL")
    column_exprs = {
        name: F.get("cells", index).alias(to_column_name(name))
        for index, name in enumerate(first_file_by_column)
    }
    schema_change_files = sorted(set(first_file_by_column.values()))[1:]
    file_name = F.col("source_file_name")
    for start, end in zip(["", *schema_change_files], [*schema_change_files, None]):
        batch = records.filter(
            file_name >= start
            if end is None
            else (file_name >= start) & (file_name < end)
        )
        batch_columns = (
            column_exprs[name]
            for name, first_file in first_file_by_column.items()
            if end is None or first_file < end
        )
        table.append(batch.select(*FILE_POSITION, *batch_columns))
    return first_file_by_column


def bronze_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate CSV lines against the declared schema, load well-formed lines into bronze and quarantine the rest."""
    ingestor = CsvIngestor(warehouse or Warehouse.temporary(spark))
    ingestor.ingest(read_landed_lines(spark, data_dir))
    return ingestor.stored_lines()


def daily_csv_to_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load raw CSV files through bronze into silver, keeping the first valid line for each key."""
    feeds = FeedFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    ingestor = CsvIngestor(warehouse)
    tasks = [
        lambda: Snapshots.take(feeds),
        lambda: ingestor.ingest(read_landed_lines(spark, data_dir)),
    ]
    snapshots, _ = run_concurrently(spark, tasks)
    silver = SilverTables(warehouse, snapshots, reject_key=ARRIVAL_ORDER)
    silver.merge(ingestor.bronze.read())
    return silver.orders.read().select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "product_id",
        "location_id",
        "sales",
        "quantity",
        "shipping_cost",
        "source_file_name",
        "customer_name",
        "product_name",
        "region",
    )


def append_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append files with different schemas to one table and report each column's completeness."""
    table = (warehouse or Warehouse.temporary(spark)).table("bronze_order_text")
    first_file_by_column = append_as_text(table, read_landed_lines(spark, data_dir))
    column_stats = F.array(
        *(
            F.struct(
                F.lit(name),
                F.lit(first_file),
                F.count("*"),
                F.count(to_column_name(name)),
                F.coalesce(F.sum(F.length(to_column_name(name))), F.lit(0)),
            )
            for name, first_file in first_file_by_column.items()
        )
    )
    fields = "column_name: string, first_file: string, table_rows: bigint, filled_rows: bigint, char_count: bigint"
    return (
        table.read()
        .select(column_stats.cast(f"array<struct<{fields}>>").alias("columns"))
        .select(F.inline("columns"))
    )
