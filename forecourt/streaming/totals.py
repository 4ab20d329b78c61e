"""Streaming sales totals by dealer and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    sequence,
    weekday,
)

from forecourt.operators.incremental import merge_totals, upsert
from forecourt.plans.base.dealers import get_primary_regions, with_region
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    line_total_aggregates,
    prepare_sale_lines,
    sum_columns,
)
from forecourt.plans.reports.totals import dealer_totals
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table, Transaction, collect_distinct_months
from forecourt.sources.workspace import materialize
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

DEALER_TOTALS = Table(
    "dealer_totals",
    "dealer string, month_start date, lines bigint, total_sales decimal(28,2), total_units_sold bigint",
    by_month=True,
)
REGION_PERIODS = Table(
    "region_periods",
    "region string, from_period date, to_period date, lines bigint, total_sales decimal(28,2)",
)


def compute_sliding_window_sales(
    ledger_df: DataFrame, regions_df: DataFrame, weeks: int = 4
) -> DataFrame:
    """Aggregate line counts and sales per region over sliding windows of ``weeks`` weeks, starting every Monday.

    Pre-aggregating by week processes each line once, rather than once for every window that contains it.
    """
    dated_lines_df = prepare_sale_lines(ledger_df).filter(
        col("calendardate").isNotNull()
    )
    week_start = date_sub("calendardate", weekday("calendardate")).alias("monday")
    weekly_df = (
        with_region(dated_lines_df, regions_df)
        .groupBy("region", week_start)
        .agg(*line_total_aggregates())
    )
    window_starts = sequence(
        date_sub("monday", 7 * (weeks - 1)), "monday", expr("INTERVAL 7 DAYS")
    )
    return (
        weekly_df.withColumn("from_period", explode(window_starts))
        .groupBy("region", "from_period")
        .agg(*sum_columns("lines", "total_sales"))
        .withColumn("to_period", date_add("from_period", 7 * weeks - 1))
    )


def stream_dealer_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each dealer's monthly sales and unit totals as sale lines stream in."""

    def process_batch(txn: Transaction, updates_df: DataFrame) -> None:
        upsert(
            txn,
            DEALER_TOTALS,
            updates_df,
            DEALER_MONTH_KEYS,
            collect_distinct_months(updates_df),
        )

    store = Store(spark, output_dir)
    run_stream(
        Inputs(spark, input_dir),
        "sales_ledger",
        store,
        process_batch,
        pace,
        dealer_totals,
        output_mode="update",
    )
    return store.read(DEALER_TOTALS)


def stream_region_sliding_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    weeks: int = 4
) -> DataFrame:
    """Incrementally update each region's sales over windows of ``weeks`` weeks that slide by one week."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    regions_df = materialize(get_primary_regions(inputs.register))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        window_totals_df = compute_sliding_window_sales(batch_df, regions_df, weeks)
        merge_totals(
            txn,
            REGION_PERIODS,
            window_totals_df,
            ["region", "from_period", "to_period"],
        )

    run_stream(
        inputs,
        "sales_ledger",
        store,
        process_batch,
        pace,
        lambda df: df.drop("part_number", "received_at"),
    )
    return store.read(REGION_PERIODS)
