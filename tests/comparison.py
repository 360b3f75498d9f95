"""Helpers for comparing a job's output with its SQL specification, run in DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.silver import SilverTables
from tillhouse.specs import with_layer_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _run_duckdb_query(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        dtypes = (
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        )
        return dict(zip(result.columns, dtypes)), result.fetchall()


def query_layers(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the feeds in ``data_dir`` and their layer CTEs, and return the rows."""
    return _run_duckdb_query(data_dir, with_layer_ctes(query))[1]


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_floats), [value for value in row if isinstance(value, float)]]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the result of ``sql``."""
    dtypes, expected = _run_duckdb_query(data_dir, sql)
    assert dict(result_df.dtypes) == dtypes
    assert_same_rows(result_df.select(*dtypes).collect(), expected)


def assert_gold_matches_rebuild(silver: SilverTables) -> None:
    """Assert that a full rebuild from silver leaves the gold tables and reports unchanged."""
    gold = GoldLayer(silver)

    def collect_tables() -> list[list[tuple]]:
        return [table.collect() for table in (gold.tables() | gold.reports()).values()]

    snapshot = collect_tables()
    gold.rebuild()
    for original_rows, rebuilt_rows in zip(snapshot, collect_tables()):
        assert_same_rows(original_rows, rebuilt_rows)
