"""Parquet tables in one catalog schema, with the write operations used by the medallion layers.

Plain Parquet has no ``MERGE``. An insert-only merge is an anti join followed by an append. An update either rewrites
the affected partitions or, when changed keys are spread across the table, appends new row versions. Concurrent
writes to a table are not supported.
"""

import atexit
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.text import sql_text
from tillhouse.operators.joins import (
    flag_bloom_matches,
    filter_new_records,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillhouse.operators.ranking import get_latest_records
from tillhouse.scratch import COMPRESSION, Measured, measure, new_scratch_path
from tillhouse.sources.folders import (
    exists,
    has_files,
    move_contents,
    list_subfolders,
    temporary_folder,
)

# File name prefix for appends, used to detect where compaction is needed.
APPENDED_FILE = "appended"

ROW_VERSION = "row_version"
ROW_REMOVED = "row_removed"

_VERSIONS_SUFFIX = "_versions"


def _row_count() -> Column:
    return F.count("*").alias("rows")


@dataclass(frozen=True)
class Table:
    """A catalog table, created in ``folder`` if missing. Its partition column must be low-cardinality and non-null.

    With ``gather``, writes first rebalance rows by the partition column to produce large, evenly sized files.
    A table with only two or three partitions can skip that shuffle.
    """

    spark: SparkSession
    name: str
    folder: str
    partition_by: str | None = None
    gather: bool = True

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, with the partition column last."""
        return self.spark.table(self.name)

    def replace(
        self,
        rows: DataFrame,
        add_columns: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Create the table, or overwrite its data and schema. Return the number of rows written.

        New files are written to a staging folder and moved in once all are complete, so a failed write leaves the
        old rows readable, and ``rows`` may come from the table itself. ``add_columns`` is applied after the
        rebalance, which keeps the added columns out of the shuffle.
        """
        table_exists = self.exists()
        if (
            not table_exists
            and exists(self.spark, self.folder)
            and not has_files(self.spark, self.folder)
        ):
            return self._fill_empty_folder(add_columns(rows) if add_columns else rows)
        rows = (
            add_columns(self._gathered(rows)) if add_columns else self._gathered(rows)
        )
        metrics = Observation()
        writer = self._writer(rows.observe(metrics, _row_count()))
        if not table_exists:
            writer.saveAsTable(self.name)
            return metrics.get["rows"]
        with temporary_folder(
            self.spark, f"{self.location.rpartition('/')[0]}/_staged"
        ) as staging_path:
            writer.mode("append").save(staging_path)
            self._start_over(rows.schema)
            move_contents(self.spark, staging_path, self.location)
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
        return metrics.get["rows"]

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. Columns are matched by name, and new ones are added to the schema."""
        if not self.exists():
            return self.replace(rows)
        existing_columns = self.read().columns
        new_columns = StructType(
            [field for field in rows.schema if field.name not in existing_columns]
        ).toNullable()
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        metrics = Observation()
        partition_aggs = (
            [F.collect_set(self._partition_text()).alias("partitions")]
            if self.partition_by
            else []
        )
        writer = self._writer(
            self._gathered(self._conformed(rows)).observe(
                metrics, _row_count(), *partition_aggs
            )
        )
        # Writers share a temporary folder by default, so a commit would also publish files left by a killed writer.
        writer = writer.option(
            "mapreduce.job.application.attempt.id",
            self.spark.sparkContext.startTime % 2**31,
        )
        writer.option("mapreduce.output.basename", APPENDED_FILE).mode("append").save(
            self.location
        )
        self._add_partitions(metrics.get.get("partitions", []))
        self.spark.catalog.refreshTable(self.name)
        return metrics.get["rows"]

    def missing(
        self, rows: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key is not in the table. ``key_source`` is a cheaper DataFrame with all their keys."""
        return (
            filter_new_records(rows, self.read(), keys, key_source)
            if self.exists()
            else rows
        )

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
    ) -> int:
        """Append rows with new keys as an idempotent, insert-only merge."""
        return self.append(self.missing(rows, keys, key_source))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert rows by key and return them. A key must always map to the same partition."""
        if not self.exists():
            self.replace(rows)
            return rows
        staged = self.stage(rows)
        self.exchange(staged, staged, keys)
        return staged.rows

    def stage(self, rows: DataFrame) -> Measured:
        """Materialize rows for :meth:`exchange` and record their partition values."""
        return measure(rows, partitions=F.collect_set(self._partition_text()))

    def exchange(
        self, deletes: Measured, inserts: Measured, keys: Sequence[str]
    ) -> None:
        """Delete the keys in ``deletes`` and add the rows in ``inserts``, rewriting only the affected partitions."""
        rewrite_partitions = set(inserts.observed["partitions"])
        delete_only_partitions = (
            set(deletes.observed["partitions"]) - rewrite_partitions
        )
        delete_keys = deletes.select(*keys)

        def get_retained_rows(partitions: set[str]) -> DataFrame:
            rows = self.read().filter(self._partition_text().isin(partitions))
            if delete_keys.small:
                return null_safe_anti_join(rows, F.broadcast(delete_keys.rows), keys)
            flagged = flag_bloom_matches(rows, delete_keys, "_doubtful")
            false_positives = null_safe_anti_join(
                flagged.filter("_doubtful"), delete_keys.rows, keys
            )
            return (
                flagged.filter("NOT _doubtful")
                .unionByName(false_positives)
                .drop("_doubtful")
            )

        if delete_only_partitions:
            rewrite_partitions.update(
                get_retained_rows(delete_only_partitions)
                .select(F.collect_set(self._partition_text()))
                .first()[0]
            )
        if rewrite_partitions:
            merged_df = get_retained_rows(rewrite_partitions).unionByName(
                self._conformed(inserts.rows)
            )
            self.overwrite_partitions(self._gathered(merged_df), rewrite_partitions)
        for empty_partition in delete_only_partitions - rewrite_partitions:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {self._partition_clause(empty_partition)} SELECT * FROM {{nothing}}",
                nothing=self._conformed(self.spark.range(0).select()).drop(
                    self.partition_by
                ),
            )

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Dynamically overwrite the ``partitions`` present in ``rows``. Old files remain until the job commits."""
        self._add_partitions(partitions)
        self._writer(self._conformed(rows)).save(
            self.location, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        self.spark.catalog.refreshTable(self.name)

    @cached_property
    def location(self) -> str:
        """The table's storage location according to the catalog. The table must exist."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format("parquet").option("compression", COMPRESSION)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _start_over(self, schema: StructType) -> None:
        """Recreate the table with the given schema and no rows."""
        writer = self._writer(
            self.spark.range(0).select().to(schema.toNullable())
        ).mode("overwrite")
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            writer = writer.option("path", self.location)
        writer.option("partitionOverwriteMode", "static").saveAsTable(self.name)

    def _add_partitions(self, partitions: Collection[str]) -> None:
        if clauses := " ".join(map(self._partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _fill_empty_folder(self, rows: DataFrame) -> int:
        """Create the table in an empty folder left by an earlier session, which ``saveAsTable`` would reject."""
        columns_ddl = rows.schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        location_clause = f"LOCATION {sql_text(self.folder)}"
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_clause} {location_clause}"
        )
        return self.append(rows)

    def _partition_text(self) -> Column:
        return F.col(self.partition_by).cast("string")

    def _partition_clause(self, value: str) -> str:
        return f"PARTITION ({self.partition_by} = {sql_text(value)})"

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table's column order and types, filling missing columns with null."""
        exprs = {name: f"`{name}`" for name in rows.columns}
        return rows.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.read().dtypes
            )
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition column if enabled. Unlike a repartition, this splits large partitions across tasks."""
        return (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and self.gather
            else rows
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Updates append row versions, so only changed rows are written.

    The ``versions`` table stores the keys, ``row_version``, the public columns, ``row_removed`` and the ``private``
    columns, in that order. The table's name refers to a view of the public columns of each key's latest version.
    Null is a valid key value.
    """

    versions: Table
    keys: Sequence[str]
    private: Sequence[str] = ()

    @classmethod
    def over(cls, versions: Table) -> "KeyedTable":
        """Wrap an existing versions table, inferring the key and private columns from its column order."""
        columns = versions.read().columns
        return cls(
            versions,
            columns[: columns.index(ROW_VERSION)],
            columns[columns.index(ROW_REMOVED) + 1 :],
        )

    @property
    def name(self) -> str:
        """The name of the view."""
        return self.versions.name.removesuffix(_VERSIONS_SUFFIX)

    def exists(self) -> bool:
        """Return whether both the versions table and its view exist."""
        return self.versions.exists() and self.versions.spark.catalog.tableExists(
            self.name
        )

    def newest(self, key_filter: Measured | None = None) -> DataFrame:
        """Return the latest version of each key, including tombstones.

        ``key_filter`` has some or all of the key columns. If it is small, other keys are dropped before the shuffle.
        """
        rows = self.versions.read()
        if (
            key_filter
            and (
                keys := key_filter.select(
                    *(key for key in self.keys if key in key_filter.column_bytes)
                )
            ).small
        ):
            rows = null_safe_semi_join(rows, F.broadcast(keys.rows), keys.rows.columns)
        return get_latest_records(rows, self.keys, [ROW_VERSION])

    def read(self, key_filter: Measured | None = None) -> DataFrame:
        """Read current rows, including private columns. ``key_filter`` is best-effort, so other keys may remain."""
        return (
            self.newest(key_filter)
            .filter(~F.col(ROW_REMOVED))
            .drop(ROW_VERSION, ROW_REMOVED)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which must be unique by key. Return the row count."""
        row_count = self.versions.replace(self._laid_out(rows))
        self.declare_view()
        return row_count

    def put(self, rows: DataFrame) -> int:
        """Upsert rows, or soft-delete those with ``row_removed`` set. Each needs a higher ``row_version``."""
        return (
            self.versions.append(self._laid_out(rows))
            if self.exists()
            else self.replace(rows)
        )

    def compact(self) -> int:
        """Drop superseded versions and tombstones to speed up reads. Return the remaining row count."""
        return self.versions.replace(self.newest().filter(~F.col(ROW_REMOVED)))

    def declare_view(self) -> None:
        """Create or replace the view that exposes the current rows under the table's name."""
        public_columns = (
            name
            for name in self.versions.read().columns
            if name not in (ROW_VERSION, ROW_REMOVED, *self.private)
        )
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {ROW_VERSION} DESC)"
        self.versions.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(public_columns)} "
            f"FROM (SELECT *, {version_rank} AS row_age FROM {self.versions.name}) WHERE row_age = 1 AND NOT {ROW_REMOVED}"
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        public_columns = (
            name
            for name in rows.columns
            if name not in (*self.keys, ROW_VERSION, ROW_REMOVED, *self.private)
        )
        version = F.col(ROW_VERSION) if ROW_VERSION in rows.columns else F.lit(1)
        is_removed = F.col(ROW_REMOVED) if ROW_REMOVED in rows.columns else F.lit(False)
        return rows.select(
            *self.keys,
            version.cast("long").alias(ROW_VERSION),
            *public_columns,
            is_removed.alias(ROW_REMOVED),
            *self.private,
        )


class Warehouse:
    """The catalog schema that contains the medallion layers, created if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = schema
        location_clause = f" LOCATION {sql_text(location)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({sql_text(schema)}){location_clause}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty schema that is dropped, along with its files, when the process exits."""
        warehouse = cls(spark, f"tillhouse_{uuid.uuid4().hex}", new_scratch_path(spark))

        @atexit.register
        def drop_schema() -> None:
            if SparkContext._active_spark_context is spark.sparkContext:
                spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.schema} CASCADE")

        return warehouse

    @cached_property
    def location(self) -> str:
        """The folder under which the schema's tables are stored."""
        return unquote(self.spark.catalog.getDatabase(self.schema).locationUri)

    def table(
        self, name: str, partition_by: str | None = None, gather: bool = True
    ) -> Table:
        """Return a handle to the named table, which is created on first write."""
        return Table(
            self.spark,
            f"{self.schema}.{name}",
            f"{self.location}/{name}",
            partition_by,
            gather,
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], private: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a handle to the named keyed table, stored as ``<name>_versions``."""
        return KeyedTable(self.table(name + _VERSIONS_SUFFIX), keys, private)

    def keyed_tables(self) -> list[KeyedTable]:
        """List all keyed tables in this warehouse."""
        names = (
            name
            for name in list_subfolders(self.spark, self.location)
            if name.endswith(_VERSIONS_SUFFIX)
        )
        return [
            KeyedTable.over(versions)
            for versions in map(self.table, names)
            if versions.exists()
        ]

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Count the rows in each named table using a single query."""
        union_sql = " UNION ALL ".join(
            f"SELECT '{name}' AS name FROM {self.schema}.{name}" for name in names
        )
        return dict.fromkeys(names, 0) | dict(
            self.spark.sql(union_sql).groupBy("name").count().collect()
        )

    def use(self) -> None:
        """Set this as the session's current schema so that SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.schema)

    def attach_stored_tables(self) -> None:
        """Register tables written by earlier sessions, for use with a non-persistent catalog."""
        for name in list_subfolders(self.spark, self.location):
            table = self.table(name)
            folder = f"{self.location}/{name}"
            if table.exists() or not has_files(self.spark, folder):
                continue
            self.spark.catalog.createTable(
                table.name, folder, "parquet", mergeSchema="true"
            )
            if list_subfolders(self.spark, folder):
                self.spark.catalog.recoverPartitions(table.name)
        for keyed_table in self.keyed_tables():
            keyed_table.declare_view()
