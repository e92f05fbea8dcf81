"""Compare Spark results with expected rows or with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from showlens.sources.schemas import SCHEMAS


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in result.toArrow().columns]
    return _sort_rows(
        tuple(_strip_timezone(value) for value in row) for row in zip(*columns)
    )


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = rows_of(result)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} != {expected.columns}"
        assert_rows_equal(result, expected.fetchall())


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(want) and got == want


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        # The offset moves short decimals off rounding boundaries, so near-equal floats round alike.
        rounded = (
            round(value + 1e-8 * math.pi, 6) if isinstance(value, float) else value
        )
        return value is None, rounded

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
