"""Helpers for comparing results regardless of row order, with a tolerance only for floats."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from varitide.sources.tables import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(non_float_values), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: Iterable[Sequence]
) -> None:
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = run_sql(query, data_dir)

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    sort_keys = [(name, "ascending") for name in actual.column_names]
    column_pairs = zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    )
    if not all(
        actual_col.equals(expected_col) for actual_col, expected_col in column_pairs
    ):
        assert_same_rows(actual, collect_rows(expected))
