"""Readers and schema validation for a job's input tables."""

import re
from collections.abc import Collection, Iterable, Mapping
from copy import copy
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forecourt.functions.periods import Period, parse_month_year, parse_year_month
from forecourt.sources import files
from forecourt.sources.catalog import describe_table, get_table_properties
from forecourt.sources.columns import find_files_missing_columns
from forecourt.sources.csv_files import csv_read_options
from forecourt.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, conform_to_schema
from forecourt.sources.store import Months, Snapshot, Store, Table

CATALOG_PREFIX = "catalog:"
STORE_PREFIX = "store:"
# On a ``sales_ledger`` view, this property holds the version of the identically bucketed ledger and catalog tables.
BUCKETED_VERSION_PROPERTY = "forecourt.edition"
BUCKET_COLUMNS = ("part_number", "part_slice")

_FORMATS = ("parquet", "orc", "csv")
# Maps each input table to the store table that can override it.
_STORE_TABLE_NAMES = {
    "sales_ledger": "clustered_ledger",
    "dealer_entity": "merged_register",
    "dealer_objectives": "merged_objectives",
}


class SchemaMismatchError(ValueError):
    """An input table, or one of its files, is missing a declared column or stores it with a different type."""


class InputsChangedError(RuntimeError):
    """An output folder contains results computed from different inputs or settings."""


class _Files(NamedTuple):
    paths: list[str]
    file_format: str
    options: dict[str, str]
    # Partition columns, whose values come from the catalog.
    partitioned_by: tuple[str, ...] = ()

    def only(self, file_paths: Iterable[str]) -> "_Files":
        """Return a copy restricted to ``file_paths``, with glob characters escaped."""
        return self._replace(
            paths=[re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", file) for file in file_paths]
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        return spark.read.load(self.paths, self.file_format, schema, **self.options)

    def columns_of(self, spark: SparkSession, file: str) -> dict[str, None]:
        """Return a file's columns, plus the partition columns from its path or the catalog."""
        # Spark trusts the schema in Parquet key-value metadata, which other tools leave stale when they drop a column.
        is_parquet = self.file_format == "parquet"
        file_columns = (
            files.read_parquet_columns(spark, file)
            if is_parquet
            else self.only([file]).read(spark).columns
        )
        return dict.fromkeys(
            [
                *file_columns,
                *re.findall(r"/(\w+)=[^/]*(?=/)", file),
                *self.partitioned_by,
            ]
        )


class Inputs:
    """Reads the input tables at one location with their declared schemas.

    The location is either a folder with one file or subfolder per table, named like
    ``sales_ledger.parquet`` (or ``.orc``, or ``.csv``), or ``catalog:`` followed by a database name.

    It may be prefixed with one or more ``store:FOLDER,`` entries. Any clustered ledger, merged register or
    merged objectives stored in those folders then override the original tables.

    A ``period``, like ``2024-12`` or ``2024-10..2024-12``, filters the ledger, objectives and penetration tables to
    those months. If the ledger is stored or partitioned by month, files from other months are never opened.
    """

    def __init__(self, spark: SparkSession, location: str, period: Period | str = ""):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.period = Period.parse(period) if isinstance(period, str) else period
        self._stored: dict[str, Snapshot] = {}
        self._checked: set[tuple] = set()
        while self.location.startswith(STORE_PREFIX):
            folder, _, self.location = self.location.removeprefix(
                STORE_PREFIX
            ).partition(",")
            snapshot = Store(spark, folder).snapshot()
            overrides = {
                table: snapshot
                for table, name in _STORE_TABLE_NAMES.items()
                if name in snapshot.parts
            }
            if not overrides:
                raise FileNotFoundError(
                    f"No stored ledger, register or objectives in {folder}"
                )
            self._stored = overrides | self._stored
        in_catalog = self.location.startswith(CATALOG_PREFIX)
        self.database = (
            self.location.removeprefix(CATALOG_PREFIX) if in_catalog else None
        )

    @property
    def ledger(self) -> DataFrame:
        return self.read("sales_ledger")

    @property
    def catalog(self) -> DataFrame:
        return self.read("part_catalog")

    @property
    def register(self) -> DataFrame:
        return self.read("dealer_entity")

    @property
    def objectives(self) -> DataFrame:
        return self.read("dealer_objectives")

    @property
    def penetration(self) -> DataFrame:
        return self.read("dealer_penetration")

    def during(self, period: Period) -> "Inputs":
        """Return a copy that reads the same tables and snapshots for a different period."""
        other = copy(self)
        other.period = period
        return other

    def stored(self, table: str) -> Snapshot | None:
        """Return the store snapshot that a table is read from, if any."""
        return self._stored.get(table)

    def reads_from(self, store: Store, table: str) -> bool:
        folders = (
            [self._stored[table].folder, store.folder] if table in self._stored else []
        )
        return len({files.qualify_path(self.spark, folder) for folder in folders}) == 1

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Raise if any file is missing a required column."""
        self.check([table], types=False)
        if table in self._stored:
            df = self._stored[table].read(
                Table(_STORE_TABLE_NAMES[table], SCHEMAS[table]), self._months(table)
            )
            return self._in_period(df, table)
        if self.database:
            return _conform_to_declared_schema(
                self._in_period(self.spark.table(f"{self.database}.{table}"), table),
                table,
            )
        return self._in_period(
            self._files(table).read(self.spark, SCHEMAS[table]), table
        )

    def bucketed(self) -> tuple[DataFrame, DataFrame] | None:
        """Return the ledger and part catalog bucketed by :data:`BUCKET_COLUMNS`, if the database has them."""
        version = self.database and get_table_properties(
            self.spark, f"{self.database}.sales_ledger"
        ).get(BUCKETED_VERSION_PROPERTY)
        if not version or "sales_ledger" in self._stored:
            return None
        ledger = self.spark.table(f"{self.database}.sales_ledger_{version}")
        return self._in_period(ledger, "sales_ledger"), self.spark.table(
            f"{self.database}.part_catalog_{version}"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and future files as a stream. Validate them with :meth:`check_new_files`."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files that are a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.database:
            return _conform_to_declared_schema(
                reader.table(f"{self.database}.{table}"), table
            )
        _, file_format = self.find(table)
        # A streaming source path must be a folder or a glob. This glob also matches a single file.
        pattern = f"{self.location}/{{{table}.{file_format}}}"
        return reader.load(
            pattern, file_format, SCHEMAS[table], **read_options(file_format)
        )

    def has(self, table: str) -> bool:
        if table in self._stored:
            return True
        if self.database:
            return self.spark.catalog.tableExists(f"{self.database}.{table}")
        return any(
            files.exists(self.spark, f"{self.location}/{table}.{name}")
            for name in _FORMATS
        )

    def find(self, table: str) -> tuple[str, str]:
        """Return the path and file format of a table in the input folder."""
        if table in self._stored:
            raise ValueError(
                f"This job needs {table} as plain files, not as a stored table"
            )
        for file_format in _FORMATS:
            path = f"{self.location}/{table}.{file_format}"
            if files.exists(self.spark, path):
                return path, file_format
        raise FileNotFoundError(f"No table {table} in {self.location}")

    def signature(self, table: str) -> str:
        """Return a short fingerprint of a table's files, for change detection."""
        return files.signature(
            self.spark, [unquote(file) for file in self.read(table).inputFiles()]
        )

    def check(
        self,
        tables: Iterable[str],
        *,
        types: bool = True,
        every_file: bool = True,
        include_optional: bool = False,
    ) -> None:
        """Validate tables against their declared schemas, since Spark would fill a missing column with nulls.

        ``types`` checks the column types of one sample file. ``every_file`` checks for missing columns in the footer of
        each Parquet or ORC file to be read, on the executors. CSV headers are validated at read time.
        """
        errors = []
        for table in tables:
            optional = () if include_optional else OPTIONAL_COLUMNS.get(table, ())
            table_errors = (
                _find_schema_mismatches(table, self._stored_types(table), optional)
                if types
                else []
            )
            cache_key = (
                table,
                optional,
                *(self.period.spans if self.database else self._months(table) or ()),
            )
            if every_file and not table_errors and cache_key not in self._checked:
                table_errors = self._incomplete_file(table, optional)
                if not table_errors:
                    self._checked.add(cache_key)
            errors += table_errors
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def check_new_files(self, table: str, known_files: Collection[str]) -> list[str]:
        """Validate the columns of a table's new files and return their paths. ``known_files`` are not opened."""
        source = self._files(table)
        if not source or source.file_format == "csv":
            return []
        new_files = sorted(
            set(
                map(unquote, source.read(self.spark, SCHEMAS[table]).inputFiles())
            ).difference(known_files)
        )
        if new_files and (
            errors := self._lacking_in_a_file(
                table, source.only(new_files), OPTIONAL_COLUMNS.get(table, ())
            )
        ):
            raise SchemaMismatchError("; ".join(errors))
        return new_files

    def _stored_types(self, table: str) -> dict[str, str | None]:
        if self.database and table not in self._stored:
            return dict(self.spark.table(f"{self.database}.{table}").dtypes)
        if not (source := self._files(table)):
            return _get_declared_types(table)
        sample = source.read(self.spark)
        return (
            dict.fromkeys(sample.columns)
            if source.file_format == "csv"
            else dict(sample.dtypes)
        )

    def _incomplete_file(self, table: str, optional: Collection[str]) -> list[str]:
        """Return missing-column errors for the table as a whole, or else for the first invalid file found."""
        spark, source = self.spark, self._files(table)
        # A single-file table can be validated without running a Spark job.
        is_single_path = (
            source
            and source.file_format == "parquet"
            and len(source.paths) == 1
            and not self.database
        )
        columns = (
            files.read_parquet_columns(spark, *source.paths) if is_single_path else None
        )
        errors = _find_schema_mismatches(
            table, dict.fromkeys(columns or self._stored_types(table)), optional
        )
        if errors or columns or not source or source.file_format == "csv":
            return errors
        return self._lacking_in_a_file(table, source, optional)

    def _lacking_in_a_file(
        self, table: str, source: _Files, optional: Collection[str]
    ) -> list[str]:
        spark = self.spark
        excluded_columns = {*optional, *source.partitioned_by}
        required = [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.name not in excluded_columns
        ]
        try:
            for file in find_files_missing_columns(
                lambda schema: source.read(spark, schema), required
            ):
                if errors := _find_schema_mismatches(
                    table, source.columns_of(spark, file), optional
                ):
                    return [f"{message} in {file}" for message in errors]
        except (Py4JJavaError, PySparkException) as error:
            if mismatch := re.search(
                r"PARQUET_COLUMN_DATA_TYPE_MISMATCH\] (.*)", str(error)
            ):
                raise SchemaMismatchError(f"{table}: {mismatch[1]}") from error
            raise
        return []

    def _files(self, table: str) -> _Files | None:
        """Locate a table's files. Return None if it has none, or if it is a view or another kind of table."""
        if table in self._stored:
            snapshot = self._stored[table]
            store_table = Table(_STORE_TABLE_NAMES[table], SCHEMAS[table])
            paths = snapshot.paths(store_table, self._months(table))
            return (
                _Files(paths, "parquet", {"recursiveFileLookup": "true"})
                if paths
                else None
            )
        if self.database:
            return self._catalog_files(table)
        path, file_format = self.find(table)
        return _Files([path], file_format, read_options(file_format))

    def _catalog_files(self, table: str) -> _Files | None:
        name = f"{self.database}.{table}"
        metadata = describe_table(self.spark, name)
        if (file_format := metadata.get("Provider", "").lower()) not in (
            "parquet",
            "orc",
        ):
            return None
        if "# Partition Information" not in metadata:
            return _Files([unquote(metadata["Location"])], file_format, {})
        # Partitions can have custom locations, and the table's own folder may contain unrelated files.
        input_files = self._in_period(self.spark.table(name), table).inputFiles()
        partitioned_by = tuple(
            column.name
            for column in self.spark.catalog.listColumns(name)
            if column.isPartition
        )
        return (
            _Files([], file_format, {}, partitioned_by).only(map(unquote, input_files))
            if input_files
            else None
        )

    def _months(self, table: str) -> Months | None:
        """Return the month partitions to read from a store table, or None to read all of them."""
        prune_by_month = (
            table == "sales_ledger" and table in self._stored and self.period.spans
        )
        return (
            [month.isoformat() for month in self.period.months()]
            if prune_by_month
            else None
        )

    def _in_period(self, df: DataFrame, table: str) -> DataFrame:
        if not self.period.spans:
            return df
        if table == "sales_ledger":
            for date_column in {"calendardate", "month_start"}.intersection(df.columns):
                df = df.filter(self.period.holds(col(date_column)))
        elif parse := {
            "dealer_objectives": parse_year_month,
            "dealer_penetration": parse_month_year,
        }.get(table):
            df = df.filter(self.period.holds(parse("month")))
        return df


def _get_declared_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def _find_schema_mismatches(
    table: str, actual_types: Mapping[str, str | None], optional: Collection[str]
) -> list[str]:
    """Return an error for each missing or mistyped column. An actual type of None matches any declared type."""
    errors = []
    for name, declared_type in _get_declared_types(table).items():
        if name not in (*actual_types, *optional):
            errors.append(f"{table}.{name} is missing")
        elif actual_types.get(name) not in (
            declared_type,
            declared_type.removesuffix("_ntz"),
            None,
        ):
            errors.append(
                f"{table}.{name} is {actual_types[name]}, not {declared_type}"
            )
    return errors


def _conform_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    missing_columns = [
        name for name in OPTIONAL_COLUMNS.get(table, ()) if name not in df.columns
    ]
    return conform_to_schema(
        df.withColumns({name: lit(None) for name in missing_columns}), SCHEMAS[table]
    )


def read_options(file_format: str) -> dict[str, str]:
    return csv_read_options() if file_format == "csv" else {}
