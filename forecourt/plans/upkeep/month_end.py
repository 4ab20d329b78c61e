"""The month-end job: ingest new data and publish the payout from the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.functions.money import coalesce_zero
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    aggregate_monthly_totals,
    sum_columns,
)
from forecourt.plans.loading.extract import LOADED_SALES
from forecourt.plans.loading.merges import (
    MERGED_OBJECTIVES,
    MERGED_REGISTER,
    MergedTable,
)
from forecourt.plans.reports.incentives import TOTAL_INCENTIVE
from forecourt.plans.reports.publishing import edition_folder, publish_missing
from forecourt.plans.upkeep.ledger import open_and_catch_up, without_withdrawn
from forecourt.programme import STANDARD, Programme
from forecourt.sources.csv_files import read_csv
from forecourt.sources.inputs import STORE_PREFIX, Inputs
from forecourt.sources.schemas import SCHEMAS, conform_to_schema
from forecourt.sources.store import Store

OVERVIEW_SCHEMA = (
    "dealer string, month_start date, lines bigint, new_lines bigint, total_sales decimal(28,2), "
    "payout_rows bigint, dealer_region string, total_incentive decimal(38,17)"
)


def _merge_change_feed(
    target: MergedTable, table: str, feed: str, inputs: Inputs, store: Store
) -> None:
    # A table read from the store itself changes with every merge, so its signature cannot be used to detect new data.
    sources = [feed] if inputs.reads_from(store, table) else [table, feed]
    target.apply_batch(
        store,
        inputs.read(table),
        inputs.read(feed),
        "; ".join(map(inputs.signature, sources)),
    )


def refresh_stored_tables(inputs: Inputs, store: Store) -> None:
    """Update the ledger, merged register and merged objectives from the inputs, skipping any that are up to date.

    Each table is committed together with its rejected rows.
    """
    open_and_catch_up(store, inputs)
    _merge_change_feed(
        MERGED_REGISTER, "dealer_entity", "entity_changes", inputs, store
    )
    _merge_change_feed(
        MERGED_OBJECTIVES, "dealer_objectives", "objective_revisions", inputs, store
    )


def build_overview(
    ledger: DataFrame, new_lines: DataFrame, payout_report: DataFrame
) -> DataFrame:
    """Return the line count, new line count, sales and payout for each dealer-month in the ledger."""
    payout_exprs = [
        "dealer_number AS dealer",
        "from_period AS month_start",
        "dealer_region",
        "total_incentive",
    ]
    metric_dfs = [
        aggregate_monthly_totals(ledger),
        aggregate_monthly_totals(new_lines).select(
            *DEALER_MONTH_KEYS, col("lines").alias("new_lines")
        ),
        payout_report.selectExpr(*payout_exprs, "1 AS payout_rows"),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    totals = unioned_df.groupBy(*DEALER_MONTH_KEYS).agg(
        *sum_columns("lines", "total_sales", "total_incentive"),
        coalesce_zero(F.sum("new_lines")).alias("new_lines"),
        count("payout_rows").alias("payout_rows"),
        F.max("dealer_region").alias("dealer_region"),
    )
    return conform_to_schema(totals, OVERVIEW_SCHEMA)


def month_end_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Add new uploads to the clustered ledger, merge register and objective changes, and publish the payout.

    Run it on the same ``output_dir`` every month. It deduplicates resent records and rewrites only the month
    partitions that gain lines. The payout for each version of the tables goes to the next ``payouts/edition=<n>``.
    A rerun on the same inputs executes only the unfinished stages. Any report, and this job too, reads the stored
    tables when given ``store:<output_dir>,<input_dir>`` as its input.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    inputs.check(
        table for table in SCHEMAS if table != "sales_ledger" or inputs.has(table)
    )
    refresh_stored_tables(inputs, store)

    stored_inputs = Inputs(spark, f"{STORE_PREFIX}{store.folder},{input_dir}")
    folder = edition_folder(f"{store.folder}/payouts", stored_inputs, programme)
    publish_missing(stored_inputs, folder, programme, [TOTAL_INCENTIVE])
    payout = read_csv(spark, f"{folder}/{TOTAL_INCENTIVE.name}", TOTAL_INCENTIVE.schema)
    return build_overview(
        stored_inputs.ledger,
        without_withdrawn(store.snapshot(), store.read(LOADED_SALES)),
        payout,
    )
