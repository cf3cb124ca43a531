"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sheetpanel.crosscheck import duckdb_sql


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the Parquet tables in `data_dir`."""
    return run_statement(duckdb_sql(job_name), data_dir)


def run_statement(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        # DuckDB 2.0's cache of small chunks fails with an internal error on some of the larger joins.
        connection.execute("SET enable_caching_operators = false")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as plain tuples, converting list values to tuples as well."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in result
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, counting duplicates. Floats are compared within `tolerance`."""
    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    extra, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"surplus {extra[:5]}, lacking {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the output of the job's reference SQL."""
    expected = run_reference_sql(job_name, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(result_df, expected)


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
