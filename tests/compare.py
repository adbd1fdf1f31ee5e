"""Helpers for comparing Spark results with DuckDB SQL results and plain Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside import schemas
from kerbside.plans import sql


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return _to_python_rows(df.toArrow())


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(rows, key=_sort_key)


def _to_python_rows(table: pa.Table) -> list[dict]:
    return table.to_pylist(maps_as_pydicts="strict")


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in schemas.INPUTS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(sql.build_statement(query_name)).to_arrow_table()


def collect_sql_rows(query_name: str, data_dir: str) -> list[dict]:
    return _to_python_rows(run_sql(query_name, data_dir))


def _sort_key(values: Iterable) -> list[tuple]:
    def is_unorderable(value: object) -> bool:
        is_nan = isinstance(value, float) and math.isnan(value)
        return value is None or is_nan or isinstance(value, dict)

    return [(True, 0) if is_unorderable(value) else (False, value) for value in values]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order. Float columns are compared approximately, so they sort last."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_sort_key(row: dict) -> list:
        return _sort_key(
            row[name] for name in sorted(row, key=lambda n: (n in float_columns, n))
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key),
        sorted(expected, key=row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert `df` matches the SQL query's columns, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(_to_python_rows(actual), _to_python_rows(expected))
    return actual.num_rows
