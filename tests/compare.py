"""Compare Spark results against equivalent DuckDB queries."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting ``columns``. Timestamps are timezone-aware."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _normalise_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (3, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0, 0) if value is None else (2, value)


def _sort_rows(rows) -> list[tuple]:
    """Sort by exact-valued columns first, so floating-point error cannot misalign rows."""

    def row_key(row: tuple) -> tuple:
        exact_values = tuple(
            None if isinstance(value, (float, tuple)) else value for value in row
        )
        return _sort_key(exact_values), _sort_key(row), repr(row)

    return sorted(map(_normalise_value, rows), key=row_key)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert a DataFrame or list has the expected rows in any order (relative tolerance 1e-9)."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected_rows = connection.execute(sql).fetchall()
    assert (
        result.dtypes == expected_dtypes
    ), f"columns {result.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result, expected_rows)
