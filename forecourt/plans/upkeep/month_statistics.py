"""Per-month statistics for the stored ledger, refreshed incrementally by scanning only the changed partitions.

Every change to a month partition moves it to a new folder, so its path shows whether it has already been analysed.
Spark's catalog keeps row counts and sizes per partition, but no column statistics. Those go to a stored table with an
HLL sketch per column, and the sketches for any set of months can be merged into a distinct count without another scan.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from forecourt.plans.upkeep.clustering import CLUSTERED_LEDGER
from forecourt.plans.upkeep.ledger import with_stored_ledger
from forecourt.sources import files
from forecourt.sources.catalog import create_database, get_table_properties
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Months, Snapshot, Store, Table

_logger = logging.getLogger(__name__)

MONTH_PROFILES = Table(
    "ledger_month_profiles",
    "month_start date, column_name string, row_count bigint, null_count bigint, sketch binary",
)

_PROFILED_MONTHS_KEY = "profiled_months"
_OWNERSHIP_PROPERTY = "forecourt.by_month"
_ANALYSED_PROPERTY_PREFIX = "forecourt.analysed."
_UNDATED_KEY = "undated"


def _find_changed_months(
    previous: dict[str, str], current: dict[str, str]
) -> list[str]:
    return sorted(
        month
        for month in previous.keys() | current.keys()
        if previous.get(month) != current.get(month)
    )


def _get_partition_paths(ledger: Snapshot) -> dict[str, str]:
    folders = ledger.month_folders(CLUSTERED_LEDGER).items()
    return {
        month or _UNDATED_KEY: files.qualify_path(ledger.spark, folder)
        for month, (folder,) in folders
    }


def _to_partition_values(months: list[str]) -> Months:
    return [None if month == _UNDATED_KEY else month for month in months]


def profile_months(lines: DataFrame) -> DataFrame:
    """Compute the :data:`MONTH_PROFILES` rows for the given ledger lines in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_agg(when(isnotnull(name), xxhash64(name))).alias("sketch"),
        )
        for name in lines.columns
        if name != "month_start"
    ]
    monthly_profiles = lines.groupBy("month_start").agg(
        array(*profiles).alias("profiles")
    )
    return monthly_profiles.select("month_start", inline("profiles"))


def refresh_profiles(store: Store, ledger: Snapshot) -> DataFrame:
    """Recompute the stored profiles for the ledger's changed months, and return all profiles."""
    paths = _get_partition_paths(ledger)
    if changed := _find_changed_months(
        store.snapshot().notes.get(_PROFILED_MONTHS_KEY, {}), paths
    ):
        with store.update() as update:
            month = coalesce(col("month_start").cast("string"), lit(_UNDATED_KEY))
            new_profiles = profile_months(
                ledger.read(CLUSTERED_LEDGER, _to_partition_values(changed))
            )
            update.replace(
                MONTH_PROFILES,
                update.read(MONTH_PROFILES)
                .filter(~month.isin(changed))
                .union(new_profiles),
            )
            update.notes[_PROFILED_MONTHS_KEY] = paths
    return store.read(MONTH_PROFILES)


def refresh_partitions(ledger: Snapshot, table: str) -> None:
    """Sync the partitions of the external ``table`` with the ledger's months, and analyse the new or changed ones."""
    spark = ledger.spark
    paths = _get_partition_paths(ledger)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({CLUSTERED_LEDGER.schema}) USING parquet PARTITIONED BY (month_start) "
        f"LOCATION {{home}} TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')",
        home=files.qualify_path(spark, f"{ledger.folder}/{CLUSTERED_LEDGER.name}"),
    )
    properties = get_table_properties(spark, table)
    if _OWNERSHIP_PROPERTY not in properties:
        raise ValueError(f"{table} was not made by this job; choose another database")
    analysed_paths = {
        key.removeprefix(_ANALYSED_PROPERTY_PREFIX): path
        for key, path in properties.items()
        if key.startswith(_ANALYSED_PROPERTY_PREFIX)
    }
    for month in _find_changed_months(analysed_paths, paths):
        partition = f"PARTITION (month_start = {'NULL' if month == _UNDATED_KEY else repr(month)})"
        if month not in paths:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
            spark.sql(
                f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{_ANALYSED_PROPERTY_PREFIX}{month}')"
            )
            continue
        _logger.info("Analysing the month %s of %s", month, table)
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {{at}}",
            at=paths[month],
        )
        spark.sql(
            f"ALTER TABLE {table} {partition} SET LOCATION {{at}}", at=paths[month]
        )
        # ANALYZE cannot target the null partition; the profiles cover it.
        if month != _UNDATED_KEY:
            spark.sql(f"ANALYZE TABLE {table} {partition} COMPUTE STATISTICS")
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_ANALYSED_PROPERTY_PREFIX}{month}' = {{at}})",
            at=paths[month],
        )


def refresh_month_statistics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "forecourt",
) -> DataFrame:
    """Refresh statistics for the ledger's changed months, and return them per month and for ``all_months``.

    Uses the stored ledger if the input refers to one, and otherwise maintains a copy in ``output_dir``. The ledger is
    registered as the partitioned table ``<database>.ledger_by_month``, with row counts and sizes per partition.
    Distinct counts are estimates.
    """
    store = Store(spark, output_dir)
    ledger = Inputs(spark, with_stored_ledger(store, input_dir)).stored("sales_ledger")
    create_database(spark, database)
    refresh_partitions(ledger, f"{database}.ledger_by_month")
    grouping_sets = [["column_name", "month_start"], ["column_name"]]
    return (
        refresh_profiles(store, ledger)
        .groupingSets(grouping_sets, "column_name", "month_start")
        .agg(
            (grouping("month_start") == 1).alias("all_months"),
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_count"),
        )
    )
