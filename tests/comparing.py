"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("topic_messages", "raw_events", "event_history", "load_requests")


def run_sql(sql: str, data_dir: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run a query in DuckDB with the snapshot tables registered as views."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows in any row order, with a relative float tolerance of 1e-12."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), (left, right)
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
