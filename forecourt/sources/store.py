"""Parquet tables with atomic commits, so a job can be interrupted safely at any point.

Every write goes to a new folder. A small JSON commit file, written last, lists the folders that now make up
each table. Readers therefore see all of an update or none of it, and nothing is ever overwritten.

A job that updates a table repeatedly, such as a stream, deletes its own writes one commit after they become
unreferenced. It never deletes writes from another run.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from forecourt.sources import files
from forecourt.sources.schemas import conform_to_schema
from forecourt.sources.workspace import resolve_output_folder

_logger = logging.getLogger(__name__)

# Month start dates as ISO strings. None is the partition for undated rows.
Months = Sequence[str | None]
Position = int | str | list | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. With ``by_month``, the table is partitioned by ``month_start``."""

    name: str
    schema: str
    by_month: bool = False
    # Within a month, rows are range-partitioned into files and sorted by these columns.
    order_by: tuple[str, ...] = ()
    # Whether callers repartition by month before writing, which lets the store skip a shuffle.
    comes_arranged: bool = False


def collect_distinct_months(rows: DataFrame, column: str = "month_start") -> Months:
    """Collect the distinct months in ``rows``. The result is bounded by the calendar, not by data volume."""
    return [
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


class Snapshot:
    """A store's tables as of one commit, along with the job metadata (``notes``) committed with them."""

    def __init__(self, spark: SparkSession, folder: str, commit: dict):
        self.spark = spark
        self.folder = folder
        self.parts: dict[str, list[str]] = dict(commit["parts"])
        self.notes: dict = dict(commit.get("notes", {}))

    def has(self, table: Table) -> bool:
        return bool(self.parts.get(table.name))

    def months(self, table: Table) -> Months:
        """Return the months present in a month-partitioned table."""
        return list(
            dict.fromkeys(map(_parse_partition_month, self.parts.get(table.name, [])))
        )

    def paths(self, table: Table, months: Months | None = None) -> list[str]:
        """Return a table's data folders, optionally limited to ``months``."""
        parts = [
            part
            for part in self.parts.get(table.name, [])
            if months is None or _parse_partition_month(part) in months
        ]
        return [f"{self.folder}/{table.name}/{part}" for part in parts]

    def month_folders(self, table: Table) -> dict[str | None, list[str]]:
        return {month: self.paths(table, [month]) for month in self.months(table)}

    def read(self, table: Table, months: Months | None = None) -> DataFrame:
        """Read a table, optionally limited to ``months``. A table that was never written is empty."""
        paths = self.paths(table, months)
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.folder}/{table.name}"
        )
        return conform_to_schema(reader.parquet(*paths), table.schema)


class Transaction(Snapshot):
    """Pending changes, visible only within this transaction until it is committed."""

    def __init__(self, spark: SparkSession, folder: str, commit: dict):
        super().__init__(spark, folder, commit)
        self.writes: list[files.ManagedFolder] = []

    def append(self, table: Table, rows: DataFrame) -> None:
        self.parts[table.name] = self.parts.get(table.name, []) + self._write(
            table, rows
        )

    def replace(
        self, table: Table, rows: DataFrame, months: Months | None = None
    ) -> None:
        """Replace a table with ``rows``. If ``months`` is given, leave all other partitions untouched."""
        parts = self.parts.get(table.name, [])
        retained_parts = (
            []
            if months is None
            else [part for part in parts if _parse_partition_month(part) not in months]
        )
        self.parts[table.name] = retained_parts + self._write(table, rows)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_folder = files.ManagedFolder(
            self.spark, f"{self.folder}/{table.name}", prefix="write="
        )
        self.writes.append(write_folder)
        rows = conform_to_schema(rows, table.schema)
        if not table.by_month:
            rows.write.parquet(write_folder.path, "append")
            return [write_folder.name]
        partitioned_df = (
            rows
            if table.comes_arranged
            else _repartition_by_month(rows, table.order_by)
        )
        partitioned_df.write.parquet(
            write_folder.path, "append", partitionBy="month_start"
        )
        return [
            f"{write_folder.name}/{month}"
            for month in files.children(self.spark, write_folder.path)
        ]


class Store:
    """A set of tables under one folder (a new one by default). Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self._last_seen = 0
        self._own_writes: list[files.ManagedFolder] = []

    @property
    def position(self) -> Position:
        """The input offset processed so far, as recorded by the latest commit."""
        return self._last_commit()["position"]

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.folder, self._last_commit())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace one table and return it."""
        with self.update() as txn:
            txn.replace(table, rows)
        return txn.read(table)

    @contextmanager
    def update(self, position: Position = None) -> Iterator[Transaction]:
        """Open a transaction that atomically commits tables, notes and position, or nothing if the block fails."""
        last_commit = self._last_commit()
        txn = Transaction(self.spark, self.folder, last_commit)
        yield txn
        commit = {
            "number": last_commit["number"] + 1,
            "position": last_commit["position"] if position is None else position,
            "parts": txn.parts,
            "notes": txn.notes,
        }
        files.write_text(
            self.spark, self._commit_path(commit["number"]), json.dumps(commit)
        )
        _logger.info("Committed update %s to %s", commit["number"], self.folder)

        # Retain the folders referenced by the previous commit, since readers may still be using that snapshot.
        in_use = {
            part.partition("/")[0]
            for state in (last_commit, commit)
            for part in chain(*state["parts"].values())
        }
        writes = self._own_writes + txn.writes
        self._own_writes = [write for write in writes if write.name in in_use]
        for write in writes:
            if write.name not in in_use:
                write.close()

    def compact(self, table: Table) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        self.save(table, self.read(table).hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes. Delete them only while no job is running."""
        return [
            f"{self.folder}/{name}/{write}"
            for name, parts in self.snapshot().parts.items()
            for write in files.children(self.spark, f"{self.folder}/{name}")
            if not any(part.startswith(write) for part in parts)
        ]

    def _last_commit(self) -> dict:
        # Streams accumulate many commits, so list them only once and then probe for the next version.
        version = self._last_seen
        if not version:
            commit_files = files.children(self.spark, f"{self.folder}/_commits")
            version = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        self._last_seen = version
        if not version:
            return {"number": 0, "position": None, "parts": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010}.json"


def _parse_partition_month(part: str) -> str | None:
    month = part.rpartition("=")[2]
    return None if month == _NULL_PARTITION else month


def _repartition_by_month(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition so that each month is written as a few evenly sized files, even when months are skewed."""
    if not order_by:
        return rows.hint("rebalance", "month_start")
    sort_columns = ["month_start", *order_by]
    # Use the input partition ID as the last range key, so that a hot key is split across several files.
    partitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*sort_columns, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)
