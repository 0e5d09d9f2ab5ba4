"""Assertions that compare tables as multisets of rows, with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert_rows_equal_ordered(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    )


def assert_rows_equal_ordered(
    actual: DataFrame | list[Sequence], expected: list[Sequence]
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, sf_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result over the tables in ``sf_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(sf_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(sql)
        types = [_DUCKDB_TYPES[str(column_type)] for column_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types)), actual.dtypes
        assert_rows_equal(actual, expected.fetchall())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    rounded_floats = [f"{value + 0.0:.4f}" for value in row if isinstance(value, float)]
    return [
        repr(value) for value in row if not isinstance(value, float)
    ], rounded_floats
