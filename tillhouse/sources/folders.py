"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_path(spark: SparkSession, folder: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _create_unique_folder(spark: SparkSession, parent: str):
    file_system, path = _resolve_path(spark, f"{parent}/tillhouse-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    return file_system, file_system.makeQualified(path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent``. Only the new folder is deleted when Spark exits."""
    file_system, temp_path = _create_unique_folder(spark, parent)
    file_system.deleteOnExit(temp_path)
    return temp_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent``. Only the new folder is deleted when the context exits."""
    file_system, temp_path = _create_unique_folder(spark, parent)
    try:
        yield temp_path.toString()
    finally:
        file_system.delete(temp_path, True)


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden files and folders directly under ``source`` into the folder ``target``."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    for entry in file_system.listStatus(source_path):
        path = entry.getPath()
        name = path.getName()
        if not name.startswith(("_", ".")) and not file_system.rename(
            path, target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {name} to {target}")


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a file or folder exists at this path."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.exists(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden folders directly under ``folder``, or an empty list if it is missing."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains any data files, searching recursively."""
    return bool(spark.read.text(folder, recursiveFileLookup=True).inputFiles())


def to_relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a scanned file's percent-encoded ``uri`` to a decoded path relative to ``folder``."""
    _, normalized = _resolve_path(spark, folder)
    # Resolving a final ".." leaves a trailing slash, which would add one to the path depth.
    file_system, path = _resolve_path(spark, normalized.toString())
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{file_system.makeQualified(path).depth()}}}/"
    )
    return F.url_decode(
        F.replace(F.regexp_replace(uri, prefix_pattern, ""), F.lit("+"), F.lit("%2B"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each data file's ``path`` relative to ``folder``, ``file_size`` and ``modified_at`` without opening it."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    metadata = files.select(
        to_relative_path(spark, folder, F.col("_metadata.file_path")),
        "length",
        "modificationTime",
    )
    return metadata.toDF("path", "file_size", "modified_at")
