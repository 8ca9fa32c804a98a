"""Helpers for comparing a Spark result with DuckDB SQL or expected rows, as multisets."""

from __future__ import annotations

import importlib
import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citytide.schemas import TABLES


def get_reference_sql(job: Callable) -> str:
    """Return a job's reference SQL from the sibling module with the ``_sql`` suffix."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name, columns in TABLES.items():
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(rows_of(actual), rows_of(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_counts, expected_counts = (
        Counter(rows_of(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_order)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _order(row: tuple) -> tuple:
    non_float_key = [
        repr(None if isinstance(value, float) else (value,)) for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
