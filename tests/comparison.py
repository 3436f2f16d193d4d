"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

import math
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from odograph.schemas import TABLES

# Two correct geodesic methods differ by less than a tenth of a millimetre per step.
METRE_TOLERANCE = 1e-4


@cache
def sql_result(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    return _sort_rows(
        zip(
            *(column.to_pylist() for column in _to_arrow_table(result).columns),
            strict=True,
        )
    )


def assert_dataframes_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = _to_arrow_table(actual)
    assert _get_column_types(table) == _get_column_types(expected)
    assert_rows_equal(table, collect_sorted_rows(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    names = actual.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = actual_row == expected_row or all(
            _is_close(*cell)
            for cell in zip(names, actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"{names}\n     got {actual_row}\nexpected {expected_row}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _is_close(column_name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        if column_name.endswith("_m"):
            return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=METRE_TOLERANCE)
        return math.isclose(
            actual,
            expected,
            rel_tol=0 if column_name.endswith(("lat", "lon")) else 1e-8,
            abs_tol=2e-9,
        )
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error does not change the order."""
    rows = [tuple(row) for row in rows]
    is_float_column = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]
