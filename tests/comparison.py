"""Helpers for comparing a job's output with its reference SQL definition."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.definitions import sql_definition
from forecourt.sources.schemas import SCHEMAS


def run_sql(input_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def assert_matches_definition(
    result_df: DataFrame, name: str, input_dir: str | Path
) -> int:
    """Assert that the schema and rows (in any order) match the SQL definition ``name``; return the row count."""
    return assert_matches_sql(result_df, sql_definition(name), input_dir, name)


def assert_matches_sql(
    result_df: DataFrame, query: str, input_dir: str | Path, name: str
) -> int:
    actual = result_df.toArrow()
    expected = run_sql(input_dir, query)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{name}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{name}: {len(actual_rows)} rows, not {len(expected_rows)}"
    return len(actual_rows)
