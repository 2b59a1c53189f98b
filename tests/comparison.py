"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_rows(table: pa.Table) -> list[tuple[str, tuple]]:
    """Return a (repr of non-float values, float values) pair per row, sorted by the repr."""
    exact_columns, float_columns = [], []
    for column in table.columns:
        normalized = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        (float_columns if pa.types.is_floating(column.type) else exact_columns).append(
            normalized.to_pylist()
        )
    float_rows = zip(*float_columns) if float_columns else [()] * len(table)
    return sorted(
        zip(map(repr, zip(*exact_columns)), float_rows), key=lambda row: row[0]
    )


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_types, expected_types = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} instead of {expected_types}"

    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {[row[:400] for row in extra[:2]]}; "
            f"{len(missing)} missing rows, such as {[row[:400] for row in missing[:2]]}"
        )
    for (row, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        for a, b in zip(actual_floats, expected_floats):
            is_close = (
                a is b
                if None in (a, b)
                else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert is_close, f"{actual_floats} instead of {expected_floats} in {row}"
