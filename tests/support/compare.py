"""Helpers for comparing Spark results with DuckDB and pure-Python reference results."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stayledger.expected import load_expected_queries, with_stage_ctes

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def column(df: DataFrame, expression: str, order_by: str = "row_id") -> list:
    return [value for (value,) in rows(df.orderBy(order_by), expression)]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference shared stage CTEs such as ``priced``."""
    with connect(data_dir) as connection:
        return connection.sql(with_stage_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a tolerance, as summation order can vary."""
    actual_rows, expected_rows = (
        _sort_rows(rows(side) if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_equal(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_job_sql(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match the job's reference SQL run on the tables in ``data_dir``."""
    assert_equals_sql(result, load_expected_queries()[job], data_dir)


def assert_equals_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} instead of {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def _sort_rows(table: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(table, key=sort_key)


def _rows_equal(left: Sequence, right: Sequence) -> bool:
    return all(
        (
            isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
