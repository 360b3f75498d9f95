"""Helpers for creating Spark sessions, sizing partitions and broadcasts, and running jobs concurrently."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings improve performance or reduce console noise; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastLimitBytes"

_MB = 2**20
_MEMORY_UNITS = {"b": 1, "k": 2**10, "m": _MB, "g": 2**30, "t": 2**40}
_ROWS_PER_TASK = 2_000_000
_TASK_SIZE_DIVISOR = 8

# With more shuffle partitions than this, a task buffers its output in memory to sort it.
_UNBUFFERED_PARTITIONS = 200


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` overridden, so one job can be configured without affecting others."""
    session = spark.newSession()
    inherited = session.conf.getAll
    changed = {
        name: value
        for name, value in spark.conf.getAll.items()
        if inherited.get(name) != value
    }
    for name, value in changed.items():
        # A micro-batch session also differs in application-level settings, which cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def clone_session_with_smaller_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session with file and shuffle partitions at one eighth of their configured size.

    Use it for high-cardinality aggregations where nearly every key is unique. Spark sizes tasks by compressed bytes,
    and the hash table for such an aggregation is over ten times that size.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        name: str(max(_parse_bytes(spark.conf.get(name), "b") // _TASK_SIZE_DIVISOR, 1))
        for name in size_keys
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    scaled_partitions = min(partitions * _TASK_SIZE_DIVISOR, _UNBUFFERED_PARTITIONS)
    return clone_session(
        spark,
        {**settings, initial_partitions_key: str(max(partitions, scaled_partitions))},
    )


def with_unsorted_writes(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session that uses concurrent output file writers for partitioned writes.

    By default a task sorts all its rows by partition first, spilling to disk, even if it writes only two partitions.
    """
    spark = df.sparkSession
    view_name = f"tillhouse_{uuid.uuid4().hex}"
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(max_writers_key)) >= int(
        RECOMMENDED_SETTINGS[max_writers_key]
    ):
        return df
    session = clone_session(
        spark, {max_writers_key: RECOMMENDED_SETTINGS[max_writers_key]}
    )
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _parse_bytes(size: str, default_unit: str) -> int:
    amount, unit = re.match(r"\s*(\d+)(\w?)", size.lower()).groups()
    return int(amount) * _MEMORY_UNITS[unit or default_unit]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes.

    Defaults to 1/64 of the smallest driver or executor heap that must hold the table, clamped to 32-128 MB.
    """
    if limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(limit)
    memory_keys = [
        "spark.driver.memory",
        *([] if is_local(spark) else ["spark.executor.memory"]),
    ]
    min_heap_bytes = min(
        _parse_bytes(spark.conf.get(key, "1g"), "m") for key in memory_keys
    )
    return min(max(min_heap_bytes // 64, 32 * _MB), 128 * _MB)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits partition size, for data Spark cannot size itself."""
    return max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use cores that large jobs leave idle.

    Results are returned in the order of ``actions``. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
