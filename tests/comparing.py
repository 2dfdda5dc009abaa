"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamlake.plans.statements import with_shared_views
from loamlake.sources.snapshot import SCHEMAS

TOLERANCE = 1e-9


def run_sql(snapshot_dir: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against a snapshot's tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_rows(snapshot_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement that may reference the library's shared views and return its rows."""
    return collect_rows(run_sql(snapshot_dir, with_shared_views(statement)))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that the rows match in any order, including duplicates. Floats are compared within `TOLERANCE`."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or _nearly_equal(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table):
    """Like `assert_same_rows`, but fast enough for full tables. Also checks column names and types."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual_table.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table = actual_table.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual_table.schema:
        actual_col = actual_table[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert_same_rows(actual_table, expected)


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _nearly_equal(row: tuple, other: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
            if both_floats
            else a == b
        )

    return len(row) == len(other) and all(map(values_match, row, other))
