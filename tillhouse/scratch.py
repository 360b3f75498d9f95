"""Helpers for materializing intermediate results to shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.session import get_broadcast_limit, is_local
from tillhouse.sources.folders import create_temp_folder, temporary_folder

# Compression codec for all Parquet files that the library writes.
COMPRESSION = "zstd"

_WORD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _get_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = create_temp_folder(
                spark, get_checkpoint_folder(spark)
            )
        return _run_folders[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` (or, if none, the application) ends."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate in a long-running stream."""
    with temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint ``rows`` to Parquet, truncating their lineage and isolating them from later writes to their inputs.

    To keep the result beyond the current scope, pass a ``path`` from :func:`new_scratch_path` in an outer scope.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with row count and size statistics, used to decide whether to broadcast it."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    observed: dict[str, Any]

    def select(self, *columns: str) -> "Measured":
        """Select ``columns`` and keep only their size statistics."""
        column_bytes = {name: self.column_bytes[name] for name in columns}
        return replace(self, rows=self.rows.select(*columns), column_bytes=column_bytes)

    def rename(self, **new_names: str) -> "Measured":
        """Rename columns, given as ``old_name="new_name"``."""
        column_bytes = {
            new_names.get(name, name): size for name, size in self.column_bytes.items()
        }
        return replace(
            self, rows=self.rows.toDF(*column_bytes), column_bytes=column_bytes
        )

    def with_column(self, name: str, value: Column, words: int = 1) -> "Measured":
        """Add a column. ``words`` is the maximum size of each value, in 8-byte words."""
        column_bytes = {**self.column_bytes, name: words * _WORD_BYTES * self.count}
        return replace(
            self, rows=self.rows.withColumn(name, value), column_bytes=column_bytes
        )

    def bounding(self, rows: DataFrame) -> "Measured":
        """Use these statistics as an upper bound for ``rows``, which must be no larger (e.g. a subset or aggregate)."""
        return replace(self, rows=rows)

    @property
    def size_bytes(self) -> int:
        """The uncompressed size of the rows."""
        return _WORD_BYTES * self.count + sum(self.column_bytes.values())

    @property
    def small(self) -> bool:
        """Whether the rows fit within the broadcast limit."""
        return self.size_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def broadcast_if_small(self) -> DataFrame:
        """The rows, with a broadcast hint if they fit the limit."""
        return F.broadcast(self.rows) if self.small else self.rows


def measure(rows: DataFrame, **aggregates: Column) -> Measured:
    """Materialize ``rows`` and collect row count and size statistics in the same pass.

    Extra ``aggregates`` with small results, such as a maximum, are computed in that pass and returned in ``observed``.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *_build_metric_columns(rows, aggregates))
    )
    return _build_measured(materialized, observation.get, aggregates)


def measure_in_place(rows: DataFrame, **aggregates: Column) -> Measured:
    """Collect the same statistics as :func:`measure` without materializing, for rows that are cheap to reread."""
    [metrics] = rows.select(*_build_metric_columns(rows, aggregates)).collect()
    return _build_measured(rows, metrics.asDict(), aggregates)


def _build_metric_columns(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> list[Column]:
    length_exprs = (
        f"sum(octet_length(string(`{field.name}`))) AS `bytes of {field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    size_metrics = map(F.expr, ["count(*) AS `all rows`", *length_exprs])
    return [
        *size_metrics,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ]


def _build_measured(
    rows: DataFrame, metrics: Mapping[str, Any], aggregates: Iterable[str]
) -> Measured:
    row_count = metrics["all rows"]
    column_bytes = {
        name: _WORD_BYTES * row_count + (metrics.get(f"bytes of {name}") or 0)
        for name in rows.columns
    }
    return Measured(
        rows, row_count, column_bytes, {name: metrics[name] for name in aggregates}
    )
