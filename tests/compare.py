"""Helpers for comparing Spark results against DuckDB and plain Python references."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tailback.schemas import TABLE_SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(table: DataFrame | pa.Table | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        actual = _to_arrow(result)
        expected = _to_arrow(connection.sql(sql))
    assert actual.schema.names == expected.schema.names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _to_arrow(table: DataFrame | pa.Table | duckdb.DuckDBPyRelation) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else pa.table(table)


def _type_name(dtype: pa.DataType) -> str:
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value)
        for value in map(_normalize_value, row)
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
