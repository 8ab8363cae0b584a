"""Helpers for comparing a DataFrame with the result of its reference SQL statement."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flapboard.statements import load_statement


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the Parquet files in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_statement(result: DataFrame, data_dir: Path, name: str) -> None:
    """Assert that ``result`` has the same columns and rows as the named SQL statement."""
    columns, expected = run_sql(data_dir, load_statement(name))
    assert sorted(result.columns) == sorted(columns)
    assert_same_rows(result.select(*columns).collect(), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
