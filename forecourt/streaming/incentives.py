"""Rankings and payouts, updated incrementally as sales arrive.

Each batch is merged into stored totals per dealer and month, so earlier batches are never reread. Any change
can reorder a month's ranking, so the months affected by a batch are then re-ranked from these totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.functions.periods import parse_year_month
from forecourt.operators.incremental import merge_totals
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.plans.base.eligibility import get_eligible_months
from forecourt.plans.base.payout import payout_rows
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    SPLIT_SCHEMA,
    split_sales_by_weights,
)
from forecourt.plans.reports.rankings import top_tire_sellers
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import (
    Months,
    Store,
    Table,
    Transaction,
    collect_distinct_months,
)
from forecourt.sources.workspace import materialize
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

RUNNING_SPLIT = Table("running_split", SPLIT_SCHEMA, by_month=True)
ACCRUALS = Table(
    "payout_accruals",
    "dealer_number string, month_start date, payout_rows bigint, accrued decimal(38,17)",
    by_month=True,
)
LEADERBOARD = Table(
    "tire_leaderboard",
    "month_start date, tires_rank int, dealer string, total_units_sold bigint",
    by_month=True,
)


def _update_running_split(
    txn: Transaction, lines: DataFrame, weights: DataFrame
) -> Months:
    """Merge a batch of sale lines into the running totals and return the affected months."""
    batch_totals = materialize(split_sales_by_weights(lines, weights), txn.spark)
    months = collect_distinct_months(batch_totals)
    merge_totals(txn, RUNNING_SPLIT, batch_totals, DEALER_MONTH_KEYS, months)
    return months


def compute_accruals(payout: DataFrame) -> DataFrame:
    """Aggregate payout rows into the amount owed per dealer and month."""
    by_dealer_month = payout.groupBy(
        col("dealer").alias("dealer_number"), "month_start"
    )
    return by_dealer_month.agg(
        count("*").alias("payout_rows"), F.sum("total_incentive").alias("accrued")
    )


def stream_payout_accrual(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each dealer's accrued payout, including rank bonuses, as sales stream in."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    weights = materialize(compute_part_weights(inputs.catalog, programme))
    eligibility = materialize(
        get_eligible_months(inputs.penetration, inputs.register, programme)
    )

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        months = _update_running_split(txn, lines, weights)
        # Filter to the affected months, or every batch would shuffle the full eligibility and objectives history.
        eligible = eligibility.filter(col("month_start").cast("string").isin(months))
        objectives = inputs.objectives.filter(
            parse_year_month("month").cast("string").isin(months)
        )
        payout = payout_rows(
            txn.read(RUNNING_SPLIT, months), eligible, objectives, programme
        )
        txn.replace(ACCRUALS, compute_accruals(payout), months)

    run_stream(
        inputs,
        "sales_ledger",
        store,
        process_batch,
        pace,
        lambda lines: lines.drop("received_at"),
    )
    return store.read(ACCRUALS)


def stream_tire_leaderboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each month's national top ten tire sellers. Product returns can drop a dealer from the list."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    tire_weights = materialize(
        compute_part_weights(inputs.catalog, programme).filter(
            col("tire_weight").isNotNull()
        )
    )

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        months = _update_running_split(txn, lines, tire_weights)
        txn.replace(
            LEADERBOARD,
            top_tire_sellers(txn.read(RUNNING_SPLIT, months), programme),
            months,
        )

    run_stream(
        inputs,
        "sales_ledger",
        store,
        process_batch,
        pace,
        lambda lines: lines.drop("received_at"),
    )
    return store.read(LEADERBOARD)
