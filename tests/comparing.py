"""Assertion helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within floating-point tolerance."""
    actual_rows = [tuple(row) for row in actual.collect()]
    expected_rows = [
        tuple(row)
        for row in (expected.collect() if isinstance(expected, DataFrame) else expected)
    ]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, including row order if ``sql`` ends in ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(
            actual,
            expected.fetchall(),
            ordered=bool(re.search(r"ORDER BY[^()]*$", sql)),
        )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        round(value, 7)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]
