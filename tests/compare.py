"""Helpers for comparing a DataFrame with DuckDB query results or literal expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallystar.crosscheck import build_duckdb_sql
from tallystar.sources.feeds import FEED_TYPES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed in a landing directory."""
    connection = duckdb.connect()
    for feed_name in FEED_TYPES:
        path = Path(data_dir) / f"{feed_name}.parquet"
        connection.execute(
            f"CREATE VIEW {feed_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(query_name: str, data_dir: str | Path) -> list[tuple]:
    """Run a named DuckDB query against a landing directory and return its rows."""
    return connect(data_dir).sql(build_duckdb_sql(query_name)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text. After a ``collect``, it shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_stored_rows(df: DataFrame) -> list[dict]:
    """Read the rows of a DataFrame's input Parquet files with PyArrow, bypassing Spark."""
    return [row for file in df.inputFiles() for row in pq.read_table(file).to_pylist()]


def sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float columns and then their float columns, with nulls first."""
    tuples = [tuple(row) for row in unsorted_rows]
    float_indices = {
        index
        for row in tuples
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(tuples[0])), key=float_indices.__contains__) if tuples else []
    )
    return sorted(
        tuples,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame's columns, types and rows match a named DuckDB query on a landing directory."""
    expected = connect(data_dir).sql(build_duckdb_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())
