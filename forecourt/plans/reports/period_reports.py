"""Payouts and reports for a single period, with compute cost that scales with the period, not the full history."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DecimalType, IntegralType

from forecourt.functions.money import PAYOUT_TYPE
from forecourt.functions.periods import Period
from forecourt.plans.reports.layout import Report
from forecourt.plans.reports.publishing import (
    ALL_REPORTS,
    edition_folder,
    publish_missing,
)
from forecourt.plans.upkeep.ledger import with_stored_ledger
from forecourt.programme import STANDARD, Programme
from forecourt.sources.csv_files import read_csv
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import PAYOUT_INPUTS, conform_to_schema
from forecourt.sources.store import Store

_METRICS_SCHEMA = f"report string, month_start date, dealer string, amount {PAYOUT_TYPE}, label string, rsd double"


def _read_report_metrics(spark: SparkSession, folder: str, report: Report) -> DataFrame:
    """Read a published report's last amount column, tier or eligibility label, and growth index (null if absent)."""
    df = read_csv(spark, f"{folder}/{report.name}", report.schema).drop(
        "compute_period"
    )
    amount_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType | IntegralType)
    ]
    renames = {
        "from_period": "month_start",
        "dealer_number": "dealer",
        "tier_level": "label",
        "eligibility": "label",
    }
    df = df.withColumnsRenamed(renames | dict.fromkeys(amount_columns[-1:], "amount"))
    missing_columns = {
        name: lit(None) for name in ("amount", "label", "rsd") if name not in df.columns
    }
    return conform_to_schema(
        df.withColumns({"report": lit(report.name), **missing_columns}), _METRICS_SCHEMA
    )


def summarise_reports(
    spark: SparkSession, folder: str, reports: Collection[Report] = ALL_REPORTS
) -> DataFrame:
    """Aggregate the published files in ``folder`` by report, month and dealer."""
    metrics = reduce(
        DataFrame.union,
        (_read_report_metrics(spark, folder, report) for report in reports),
    )
    return metrics.groupBy("report", "month_start", "dealer").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount"),
        F.max("label").alias("label"),
        F.max("rsd").alias("rsd"),
    )


def publish_period_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    first_month: str = "2024-12",
    last_month: str = "2024-12",
) -> DataFrame:
    """Publish all thirteen reports for one period, and summarise the output by report, month and dealer.

    Sales are read from a stored ledger, which is first created in ``output_dir`` if the input does not specify one.
    Only the period's months are scanned, plus the same months of the prior year for growth. Each report contains its
    full-format rows for those months, except that the regional and national totals cover only the period.

    Reports are written to ``period=<months>/edition=<n>``. An interrupted run resumes in the same edition. If the
    period's inputs or the programme terms have changed (e.g. late-arriving sales), the period is restated in a new
    edition; published output is never modified.
    """
    period = Period.parse(f"{first_month}..{last_month}")
    store = Store(spark, output_dir)
    Inputs(spark, input_dir).check(
        table for table in PAYOUT_INPUTS if table != "sales_ledger"
    )
    inputs = Inputs(spark, with_stored_ledger(store, input_dir), period)
    folder = edition_folder(period.folder_in(store.folder), inputs, programme)
    publish_missing(inputs, folder, programme, ALL_REPORTS)
    return summarise_reports(spark, folder)
