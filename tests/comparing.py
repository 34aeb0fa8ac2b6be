"""Helpers for comparing Spark results against DuckDB."""

from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedclean.plans.sql import render_sql

TABLES = (
    "raw_pins",
    "pin_requests",
    "pin_messages",
    "archive_objects",
    "served_pins",
    "scheduled_runs",
    "placeholder_rules",
    "pin_arrivals",
    "takedown_requests",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timezone-aware timestamps to naive UTC."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""
    return sorted(
        map(tuple, rows), key=lambda row: repr([x for x in row if type(x) is not float])
    )


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9, abs=0) if type(x) is float else x
                for x in expected_row
            )
    assert len(actual) == len(expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_sql(data_dir: str, statement: str, **views: str) -> list[tuple]:
    """Run SQL on a dataset and return the rows. ``views`` maps view names to library SQL files."""
    with connect(data_dir) as connection:
        for view_name, query_name in views.items():
            connection.sql(render_sql(query_name)).create_view(view_name)
        return connection.sql(statement).fetchall()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the reference query ``query_name``."""
    with connect(data_dir) as connection:
        expected = connection.sql(render_sql(query_name))
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output for a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
