"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and floating-point error."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]
