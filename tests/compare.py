"""Helpers for comparing actual and expected results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert_rows_match(actual.to_pylist(), expected.to_pylist(), tolerance)


def assert_rows_match(
    actual: DataFrame | Sequence[dict],
    expected: Sequence[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match on every column present in ``expected``."""
    actual = actual.toArrow().to_pylist() if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    approx_columns = {
        name
        for name in columns
        if any(isinstance(row[name], float | list) for row in (*expected, *actual))
    }
    sort_columns = sorted(columns, key=lambda name: name in approx_columns)

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            name: actual_row[name]
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"got {mismatches} for the row {expected_row}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    is_numeric = isinstance(actual, float) and isinstance(expected, float | int)
    return is_numeric and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
