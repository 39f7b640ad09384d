"""Assertion helpers for comparing a Spark result with expected rows or a DuckDB query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from motionfeed.sources.datasets import TABLES, dataset_path

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, column types and rows as the DuckDB query."""
    expected_schema = [
        (name, data_type)
        for name, data_type, *_ in run_sql(f"DESCRIBE\n{sql}", data_dir)
    ]
    assert [
        (name, _DUCKDB_TYPES[data_type]) for name, data_type in result.dtypes
    ] == expected_schema
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(result: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floating-point sums."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
