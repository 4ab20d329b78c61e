"""CSV output that round-trips exactly and is readable only once the write is complete.

A folder is *published* when it contains a manifest, a small file written last that records the data's location and
size. On a file system, the folder is staged under a hidden name and renamed. On an object store, a rename is not atomic
and copies every file, so the data is written once to a uniquely named subfolder and left in place.
"""

import json
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_replace, when
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from forecourt.sources import files

_logger = logging.getLogger(__name__)

# Quotes are escaped by doubling, as spreadsheets expect. A null is an empty field, and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MANIFEST_FILE = "_manifest.json"


class NotPublishedError(FileNotFoundError):
    """Raised when a folder has not been published, or some of its published data is missing."""


def csv_read_options() -> dict[str, str]:
    return {
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # The default null marker is the empty string, which would make Spark read "" as null too.
        "nullValue": uuid.uuid4().hex,
    }


def _format_without_exponent(field: StructField) -> Column:
    """Format a column without scientific notation. Spark's writer would output small numbers like ``3.0E-5``."""
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, DecimalType):
        return column.try_cast("string")
    if isinstance(field.dataType, DoubleType):
        # Use enough decimal places for the smallest double, then strip trailing zeros.
        fixed_point = regexp_replace(
            format_string("%.340f", column), r"(?<=[0-9])0+\z", ""
        )
        return when(column.cast("string").contains("E"), fixed_point).otherwise(
            column.cast("string")
        )
    return column


def is_published(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_MANIFEST_FILE}")


def write_csv(df: DataFrame, folder: str, split_by: str | None = None) -> None:
    """Publish a folder of CSV files with a header, ISO dates and no scientific notation.

    A published folder is never modified, and files left by an interrupted attempt are ignored. With ``split_by``, the
    output is partitioned by that column.
    """
    spark = df.sparkSession
    if is_published(spark, folder):
        raise FileExistsError(folder)
    in_place = files.is_on_object_store(spark, folder) or files.exists(spark, folder)
    attempt_folder = f"attempt-{uuid.uuid4().hex}" if in_place else ""
    data_path = (
        f"{folder}/{attempt_folder}" if in_place else files.make_staging_path(folder)
    )
    formatted_df = df.select(
        *[_format_without_exponent(field).alias(field.name) for field in df.schema]
    )
    formatted_df.write.save(
        data_path, format="csv", partitionBy=split_by, **_CSV_DIALECT
    )

    manifest = json.dumps(
        {"subfolder": attempt_folder, "bytes": files.get_total_bytes(spark, data_path)}
    )
    files.write_text(
        spark, f"{folder if in_place else data_path}/{_MANIFEST_FILE}", manifest
    )
    if not in_place:
        files.rename(spark, data_path, folder)
    _logger.info("Published %s", folder)


def get_verified_data_path(spark: SparkSession, folder: str) -> str:
    """Check a published folder's size against its manifest, and return the data path for use by any CSV reader."""
    if not is_published(spark, folder):
        raise NotPublishedError(f"{folder} has not been published")
    text = files.read_text(spark, f"{folder}/{_MANIFEST_FILE}")
    manifest = json.loads(text)
    data_path, manifest_bytes = (
        (f"{folder}/{manifest['subfolder']}", 0)
        if manifest["subfolder"]
        else (folder, len(text))
    )
    if files.get_total_bytes(spark, data_path) - manifest_bytes < manifest["bytes"]:
        raise NotPublishedError(f"{data_path} holds less than was published")
    return data_path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a published folder or one of its files. A header or field that doesn't match the schema is an error."""
    data_path = (
        path if files.is_file(spark, path) else get_verified_data_path(spark, path)
    )
    return (
        spark.read.schema(schema)
        .options(**csv_read_options(), recursiveFileLookup="true")
        .csv(data_path)
    )
