"""Bucketed copies of the inputs, so that sale lines join to the catalogue without a shuffle.

Once the catalogue is too large to broadcast, every incentive report shuffles the whole ledger by product. This job
shuffles once and buckets both tables on the join key. Adaptive execution cannot split a skewed bucket, so hot keys are
salted first: their lines are spread across buckets, and their catalogue rows are replicated for each salt value.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from forecourt.functions.periods import month_start
from forecourt.operators.joins import lookup_join
from forecourt.plans.base.sales import SPLIT_SCHEMA, split_sales_from_inputs
from forecourt.programme import STANDARD, Programme
from forecourt.sources.catalog import create_database, get_table_properties
from forecourt.sources.files import qualify_path
from forecourt.sources.inputs import (
    BUCKET_COLUMNS,
    BUCKETED_VERSION_PROPERTY,
    CATALOG_PREFIX,
    Inputs,
)
from forecourt.sources.schemas import PAYOUT_INPUTS, conform_to_schema
from forecourt.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

_LINES_PER_BUCKET = 20_000_000
_MAX_BUCKETS = 100_000
# Target maximum size of one salted key, as a fraction of a bucket.
_SLICE_SHARE = 0.25
_BASIS_PROPERTY = "forecourt.basis"


def salt_part_keys(
    ledger: DataFrame, catalog: DataFrame, lines_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``part_slice`` salt to the ledger and catalogue. Including it in the join key gives the same matches."""
    salt_counts = ledger.groupBy("part_number").agg(
        ceil(F.count("*") / lines_per_salt).cast("int").alias("slices")
    )
    hot_keys = materialize(salt_counts.filter("slices > 1"))
    num_salts = coalesce("slices", lit(1))

    # Derive the salt from the row's position, not its content, so that duplicate lines are spread too.
    hashed_ledger = ledger.withColumn(
        "part_slice", F.hash(monotonically_increasing_id())
    )
    ledger_df = lookup_join(
        hashed_ledger, hot_keys, ["part_number"], "left", nulls_match=True
    )
    catalog_df = lookup_join(catalog, hot_keys, ["part_number"], "left")
    return (
        ledger_df.withColumn("part_slice", pmod("part_slice", num_salts)).drop(
            "slices"
        ),
        catalog_df.withColumn(
            "part_slice", explode(sequence(lit(0), num_salts - 1))
        ).drop("slices"),
    )


def _write_bucketed_version(
    inputs: Inputs, database: str, folder: str, buckets: int
) -> str:
    """Copy the five inputs to new external tables and return the version suffix of their names."""
    version = uuid.uuid4().hex
    count = inputs.ledger.count()
    default_buckets = max(
        inputs.spark.sparkContext.defaultParallelism,
        math.ceil(count / _LINES_PER_BUCKET),
    )
    buckets = buckets or min(default_buckets, _MAX_BUCKETS)
    ledger, catalog = salt_part_keys(
        inputs.ledger, inputs.catalog, max(1, math.ceil(count / buckets * _SLICE_SHARE))
    )

    # Matches the bucket ID that Spark's writer computes, so each task writes whole buckets and avoids small files.
    bucket_id = pmod(F.hash(*BUCKET_COLUMNS), lit(buckets))
    by_month = (
        ledger.select("*", month_start())
        .repartition("month_start", bucket_id)
        .write.partitionBy("month_start")
    )
    writers = {table: inputs.read(table).write for table in PAYOUT_INPUTS} | {
        "sales_ledger": by_month.bucketBy(buckets, *BUCKET_COLUMNS),
        "part_catalog": catalog.repartition(bucket_id).write.bucketBy(
            buckets, *BUCKET_COLUMNS
        ),
    }
    for table, writer in writers.items():
        writer.saveAsTable(
            f"{database}.{table}_{version}",
            "parquet",
            path=f"{folder}/{table}_{version}",
        )
    return version


def bucket_sales_by_part(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    database: str = "forecourt_bucketed",
    buckets: int = 0,
) -> DataFrame:
    """Bucket the ledger and catalogue by product, and return the sales split computed from the bucketed tables.

    Reports run with ``catalog:<database>`` then look up categories without shuffling sale lines, and read only the
    month partitions in their period. By default, ``buckets`` scales with the ledger's size. A rerun writes only if an
    input has changed, in which case it creates new tables and repoints the database's five views. Old tables are kept.
    """
    inputs = Inputs(spark, input_dir)
    signature = "; ".join([f"{buckets} buckets", *map(inputs.signature, PAYOUT_INPUTS)])
    create_database(spark, database)
    if (
        get_table_properties(spark, f"{database}.sales_ledger").get(_BASIS_PROPERTY)
        != signature
    ):
        with scratch_scope():
            version = _write_bucketed_version(
                inputs,
                database,
                qualify_path(spark, resolve_output_folder(spark, output_dir)),
                buckets,
            )
        # The ledger view identifies both bucketed tables, so replace it last; an interrupted run is then redone.
        for table in reversed(PAYOUT_INPUTS):
            columns = (
                "* EXCEPT (part_slice)"
                if table in ("sales_ledger", "part_catalog")
                else "*"
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table} "
                f"TBLPROPERTIES ('{BUCKETED_VERSION_PROPERTY}' = '{version}', '{_BASIS_PROPERTY}' = '{signature}') "
                f"AS SELECT {columns} FROM {database}.{table}_{version}"
                + (" WHERE part_slice = 0" if table == "part_catalog" else "")
            )
    return conform_to_schema(
        split_sales_from_inputs(Inputs(spark, CATALOG_PREFIX + database), programme),
        SPLIT_SCHEMA,
    )
