"""Helpers for comparing job results with expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barograph.plans.expected import with_shared_definitions


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the shared SQL definitions available and return its rows."""
    with open_tables(data_dir) as connection:
        return connection.sql(with_shared_definitions(sql)).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, with timestamps as naive UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match `expected`, ignoring order and floating-point rounding."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_same_value, got, wanted))
        assert rows_match, f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the columns and rows match the query's output, and return the row count."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
    return expected.num_rows


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort on non-numeric values first so that rounding errors cannot reorder distinct rows."""
    non_numeric_values = [
        (index, value.isoformat() if isinstance(value, datetime) else str(value))
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, int | float)
    ]
    numeric_values = [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, int | float) and not math.isnan(value)
    ]
    return non_numeric_values, numeric_values
