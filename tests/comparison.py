"""Assertions that compare query results with DuckDB output or hand-computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of running `sql` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual, expected.fetchall())


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point error."""
    expected_rows = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    actual_rows = collect_rows(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        rows_match = all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 4) for value in row if isinstance(value, float)
    ]
