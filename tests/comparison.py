"""Assertion helpers that ignore row order and tolerate floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [str(v) for i, v in enumerate(row) if i not in float_indices],
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows after sorting by their non-float columns."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:9]}"
    float_indices = {
        i
        for row in actual_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for row, expected_row in zip(
        _sort_rows(actual_rows, float_indices),
        _sort_rows(expected_rows, float_indices),
        strict=True,
    ):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the result has the same columns and rows as the query run on ``data_dir``."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )
