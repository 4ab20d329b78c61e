"""Streaming ingestion: loading raw uploads and handling late-arriving sales at month close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from forecourt.functions.money import MONEY_TYPE, sum_value_where
from forecourt.functions.periods import arrived_on_time, month_start
from forecourt.operators.incremental import merge_totals
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    prepare_sale_lines,
    sum_columns,
)
from forecourt.plans.loading.extract import is_quarantined, load_new_records
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import Store, Table, Transaction, collect_distinct_months
from forecourt.sources.workspace import materialize
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Partitioned by month received, so a batch rewrites only its own months. A file spanning two months has a row in each.
RECEIPTS = Table(
    "file_receipts",
    "file_name string, records bigint, loaded bigint, skipped bigint, quarantined bigint, "
    "loaded_value decimal(28,2), month_start date",
    by_month=True,
)
CLOSED_MONTHS = Table(
    "month_close_totals",
    "dealer string, month_start date, on_time_lines bigint, on_time_sales decimal(28,2), "
    "late_lines bigint, late_sales decimal(28,2)",
    by_month=True,
)
LATE_LINES = Table("late_adjustments", SCHEMAS["sales_ledger"])
UNDATED_LINES = Table("undated_lines", SCHEMAS["sales_ledger"])


def build_file_receipts(records: DataFrame) -> DataFrame:
    """Count parsed records by status and sum the loaded value, per file and month received."""
    is_loaded = col("status") == "loaded"
    return records.groupBy(
        "file_name", month_start(col("received_at").cast("date"))
    ).agg(
        count("*").alias("records"),
        count_if(is_loaded).alias("loaded"),
        count_if(col("status") == "skipped").alias("skipped"),
        count_if(is_quarantined()).alias("quarantined"),
        sum_value_where(is_loaded).alias("loaded_value"),
    )


def compute_month_close_totals(
    ledger: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Aggregate on-time and late line counts and sales per dealer and month, excluding undated lines."""
    is_on_time = arrived_on_time(programme.closing_day)
    return (
        prepare_sale_lines(ledger.filter(col("calendardate").isNotNull()))
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            count_if(is_on_time).alias("on_time_lines"),
            sum_value_where(is_on_time).alias("on_time_sales"),
            count_if(~is_on_time).alias("late_lines"),
            sum_value_where(~is_on_time).alias("late_sales"),
        )
    )


def stream_load_sales_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load raw sales uploads exactly once as they arrive, quarantine bad lines and record load statistics per file."""

    def process_batch(txn: Transaction, extract: DataFrame) -> None:
        new_receipts = build_file_receipts(load_new_records(txn, extract))
        merge_totals(
            txn,
            RECEIPTS,
            new_receipts,
            ["file_name", "month_start"],
            collect_distinct_months(new_receipts),
        )

    store = Store(spark, output_dir)
    run_stream(Inputs(spark, input_dir), "sales_extract", store, process_batch, pace)
    aggregations = sum_columns(
        "records", "loaded", "skipped", "quarantined", "loaded_value"
    )
    file_totals = store.read(RECEIPTS).groupBy("file_name").agg(*aggregations)
    return file_totals.withColumn("loaded_value", col("loaded_value").cast(MONEY_TYPE))


def stream_month_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Close each sales month on the 11th of the following month and route late arrivals to an adjustments table.

    Lateness is based on each line's ``received_at``, not on processing time. Undated lines go to a separate table.
    """

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        batch_totals = materialize(compute_month_close_totals(lines, programme), spark)
        merge_totals(
            txn,
            CLOSED_MONTHS,
            batch_totals,
            DEALER_MONTH_KEYS,
            collect_distinct_months(batch_totals),
        )

        late_or_undated = materialize(
            lines.filter(~arrived_on_time(programme.closing_day).eqNullSafe(True)),
            spark,
        )
        txn.append(LATE_LINES, late_or_undated.filter(col("calendardate").isNotNull()))
        txn.append(UNDATED_LINES, late_or_undated.filter(col("calendardate").isNull()))

    store = Store(spark, output_dir)
    run_stream(Inputs(spark, input_dir), "sales_ledger", store, process_batch, pace)
    return store.read(CLOSED_MONTHS)
