"""Helpers for building test inputs from Python values. Dates, timestamps and decimals may be passed as strings."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = {}
    for index, (name, type_name, precision, scale) in enumerate(
        re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", schema)
    ):
        string_values = pa.array(
            [None if row[index] is None else str(row[index]) for row in rows],
            pa.string(),
        )
        columns[name] = string_values.cast(
            pa.decimal128(int(precision), int(scale))
            if precision
            else _ARROW_TYPES[type_name]
        )
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, where ``schema`` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_parquet_file(input_dir: str | Path, table: str, rows: Sequence[tuple]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(input_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(input_dir: str | Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables, leaving any unspecified ones empty."""
    for table in SCHEMAS:
        add_parquet_file(input_dir, table, rows.get(table, []))
    return str(input_dir)


def make_sale(
    dealer, part_number, sale_date, amount, units=1, received_at="2000-01-01 00:00:00"
) -> tuple:
    return dealer, part_number, sale_date, amount, units, received_at


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows, optionally projected to ``columns``, as a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def run_concurrently(task: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``task`` for each case in a thread pool. Small jobs are dominated by query planning and use one core each."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(task, case) for case in cases}
