"""Detect a table's files that are missing a column, on the executors and without reading their rows.

Spark fills a missing column with nulls, so a renamed amount column would silently drop out of totals. If the schema
declares a default, Spark uses that instead. This module gives every column an extreme sentinel default and filters for
rows that contain one. A complete file's statistics let predicate pushdown skip its data, so only its footer is read.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

# For each type, a SQL literal larger than almost any real value.
_SENTINEL_VALUES = {
    "string": "'\U0010fffd'",
    "int": "2147483646",
    "bigint": "9223372036854775806L",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


def _get_sentinel_value(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return (
            f"{'9' * (data_type.precision - data_type.scale)}.{'8' * data_type.scale}BD"
        )
    return _SENTINEL_VALUES[data_type.simpleString()]


def find_defaulted_rows(
    read: Callable[[StructType], DataFrame], fields: Sequence[StructField]
) -> DataFrame:
    """Return the ``file`` of each row with a sentinel default. ``read`` loads Parquet or ORC with a given schema."""
    defaults = [
        StructField(
            f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel_value(f)}
        )
        for f in fields
    ]
    has_sentinel = reduce(
        or_, (col(field.name) == expr(_get_sentinel_value(field)) for field in fields)
    )
    return (
        read(StructType(defaults))
        .filter(has_sentinel)
        .select(col("_metadata.file_path").alias("file"))
    )


def find_files_missing_columns(
    read: Callable[[StructType], DataFrame], fields: Sequence[StructField]
) -> Iterator[str]:
    """Return the non-empty files missing any of the fields, plus any whose real data contains a sentinel value."""
    # Spark does not push down filters on TIMESTAMP_NTZ columns, so they are scanned separately.
    ntz_fields = [
        field for field in fields if isinstance(field.dataType, TimestampNTZType)
    ]
    field_groups = filter(
        None, (ntz_fields, [field for field in fields if field not in ntz_fields])
    )
    candidate_files = reduce(
        DataFrame.union, (find_defaulted_rows(read, group) for group in field_groups)
    ).distinct()
    return (unquote(row.file) for row in candidate_files.toLocalIterator())
