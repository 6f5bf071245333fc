"""Test helpers for comparing Spark results with expected rows and the jobs' reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tradegrain.plans.catalog import sql_definition
from tradegrain.sources.schemas import SCHEMAS


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_sql(data_dir, sql_definition(name))


def run_sql(data_dir: str, query: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(query))


def run_reference_sql_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def collect_as_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    assert_same_table(result, run_reference_sql(data_dir, name))


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    actual = result.toArrow()
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats match within ``tolerance``; NaN equals NaN."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            _close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return non_float_keys, float_keys


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=2 * tolerance
        )
    return actual == expected
