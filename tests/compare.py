"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from watchmill.queries import specification

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def collect_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    column_values = [value for (value,) in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List the Parquet part files under a directory. Every write generates new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement and return its rows. It may depend on the queries' .sql files."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(specification.prepend_dependencies(sql)).fetchall()


def _sort_rows(rows: list) -> list[tuple]:
    utc_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    ]
    return sorted(
        utc_rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, in any row order; doubles within rel=1e-9."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        assert actual_df.dtypes == list(zip(result.columns, expected_types))
        expected_rows = _sort_rows(result.fetchall())
    actual_rows = _sort_rows(actual_df.collect())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
