"""Helpers for comparing Spark results with reference SQL or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from vitalstar.jobs import build_reference_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's reference queries in DuckDB and return its columns and rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(build_reference_sql(query_name))
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_modification_times(folder: str) -> dict[Path, int]:
    """Return the modification time of every file and directory under a local folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two collections contain the same rows, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_rows(df: DataFrame, columns: str, *expected: Sequence) -> None:
    """Assert that selecting the space-separated ``columns`` returns the expected rows."""
    assert_same_rows(df.select(*columns.split()).collect(), expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a DataFrame matches a reference query on every column the query returns."""
    columns, expected = run_reference_sql(data_dir, query_name)
    assert [column for column in df.columns if column in columns] == columns
    assert_same_rows(df.select(*columns).collect(), expected)
