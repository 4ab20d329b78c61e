"""Monthly dealer scorecard, built only from published report files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from forecourt.functions.periods import parse_month_label
from forecourt.operators.timeline import with_prior_year
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, sum_columns
from forecourt.plans.reports.attainment import (
    PARTS_INCENTIVE,
    PARTS_TIER,
    TIRE_INCENTIVE,
)
from forecourt.plans.reports.eligibility import ELIGIBILITY
from forecourt.plans.reports.incentives import TOTAL_INCENTIVE
from forecourt.plans.reports.publishing import claim, publish_missing
from forecourt.plans.reports.totals import DEALER_SALES, DEALER_UNITS
from forecourt.programme import STANDARD, Programme
from forecourt.sources.csv_files import read_csv
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

SCORECARD = Table(
    "dealer_scorecard",
    "dealer string, month_start date, total_sales decimal(28,2), prior_year_sales decimal(28,2), "
    "total_units_sold bigint, tier_level string, parts_incentive decimal(38,17), tires_incentive bigint, "
    "eligibility string, total_incentive decimal(38,17)",
)

_PLAIN_REPORT_SCHEMAS = {
    DEALER_SALES: "dealernumber string, total_sales decimal(28,2), month_of_sale string",
    DEALER_UNITS: "dealernumber string, total_units_sold bigint, month_of_sale string",
    PARTS_TIER: "dealernumber string, month_of_sale string, tier_level string",
    PARTS_INCENTIVE: "dealernumber string, month_of_incentive string, parts_incentive decimal(38,17)",
    TIRE_INCENTIVE: "dealernumber string, month_of_incentive string, tires_incentive int",
    ELIGIBILITY: "dealer string, month_of_penetration string, eligibility string",
}
_REPORT_SCHEMAS = _PLAIN_REPORT_SCHEMAS | {TOTAL_INCENTIVE: TOTAL_INCENTIVE.schema}


def read_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the seven reports in ``folder`` into one row per dealer and month, dropping rows with null keys.

    The reports are unioned rather than joined, so duplicate keys in one cannot fan out the amounts in another.
    """
    report_dfs = []
    for report, schema in _REPORT_SCHEMAS.items():
        df = read_csv(spark, f"{folder}/{report.name}", schema)
        df = df.withColumnsRenamed(
            {"dealernumber": "dealer", "dealer_number": "dealer"}
        )
        dealer = trim("dealer") if report is ELIGIBILITY else col("dealer")
        report_dfs.append(
            df.withColumns(
                {"dealer": dealer, "month_start": parse_month_label(report.label)}
            )
        )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    dealer_months = (
        combined.dropna(subset=DEALER_MONTH_KEYS)
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            *sum_columns(
                "total_sales",
                "total_units_sold",
                "parts_incentive",
                "tires_incentive",
                "total_incentive",
            ),
            F.max("tier_level").alias("tier_level"),
            # ELIGIBLE sorts before NOT ELIGIBLE, so any eligible row makes the month eligible.
            F.min("eligibility").alias("eligibility"),
        )
    )
    return with_prior_year(dealer_months, ["dealer"], prior_year_sales="total_sales")


def dealer_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Publish seven reports, read their files back, and save each dealer's monthly results as a table."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    claim(store.folder, inputs, programme)
    publish_missing(
        inputs, store.folder, programme, _REPORT_SCHEMAS, plain=_PLAIN_REPORT_SCHEMAS
    )
    return store.save(SCORECARD, read_scorecard(spark, store.folder))
