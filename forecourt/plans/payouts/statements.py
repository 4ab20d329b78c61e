"""Itemised payout statements and corrected payouts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, translate, when

from forecourt.functions.periods import month_label, parse_month_label
from forecourt.functions.rules import attainment_tier
from forecourt.operators.ranking import with_dense_rank, with_row_number
from forecourt.plans.base.payout import (
    REGION_MONTH_KEYS,
    compute_payout_from_inputs,
    tire_ranking_order,
)
from forecourt.programme import STANDARD, Programme
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import conform_to_schema
from forecourt.sources.workspace import materialize, resolve_output_folder

STATEMENT_SCHEMA = (
    "dealer_number string, dealer_name string, dealer_region string, month_of_eligibility string, "
    "month_start date, non_tire_sales decimal(28,2), tire_units bigint, tier_level string, "
    "sales_rank int, tires_rank int, parts_incentive decimal(38,17), tires_incentive int, "
    "top_dealer_bonus int, top_tire_bonus bigint, total_incentive decimal(38,17)"
)
CORRECTED_SCHEMA = (
    "dealer_number string, dealer_region string, month_start date, non_tire_sales decimal(28,2), "
    "tire_units bigint, total_incentive decimal(38,17)"
)


def build_statements(payout: DataFrame, programme: Programme = STANDARD) -> DataFrame:
    """Return each payout row with its tier, its sales and tire ranks, and its four incentive components."""
    ranked = with_dense_rank(
        materialize(payout), REGION_MONTH_KEYS, "non_tire_sales", "sales_rank"
    )
    ranked = with_row_number(
        ranked, ["month_start"], tire_ranking_order(), "tires_rank"
    )
    derived_columns = {
        "dealer_number": col("dealer"),
        "month_of_eligibility": month_label("month_start"),
        "tier_level": attainment_tier(
            col("non_tire_sales"), col("objective"), programme
        ),
    }
    return conform_to_schema(ranked.withColumns(derived_columns), STATEMENT_SCHEMA)


def _safe_folder_name(region: Column) -> Column:
    """Return a unique, filesystem-safe folder name for the region, using a hash if its own name is unsafe."""
    is_safe = region.rlike(r"\A[A-Za-z0-9 ]{1,100}\z")
    return (
        when(region.isNull(), "no-region")
        .when(is_safe, translate(region, " ", "_"))
        .otherwise(concat(lit("other-"), sha2(region, 224)))
    )


def payout_statements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Export itemised payout statements as CSV, partitioned by region, and read them back."""
    statements = build_statements(
        compute_payout_from_inputs(Inputs(spark, input_dir), programme), programme
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/payout_statements"
    by_region = statements.withColumn("region", _safe_folder_name(col("dealer_region")))
    write_csv(by_region.hint("rebalance", "region"), folder, split_by="region")
    return read_csv(spark, folder, STATEMENT_SCHEMA).withColumn(
        "month_start", parse_month_label("month_of_eligibility")
    )


def corrected_payout(
    spark: SparkSession,
    input_dir: str,
    *,
    programme: Programme = STANDARD,
    count_parts_once: bool = True,
    missing_as_zero: bool = True,
) -> DataFrame:
    """Compute the payout with catalog entries deduplicated and null totals treated as zero.

    Under the standard programme, a product listed twice has its sales double-counted, and a dealer with no tire
    sales takes a top tire rank but receives no payout at all. Each correction can be enabled independently.
    """
    corrected_programme = replace(
        programme, count_parts_once=count_parts_once, missing_as_zero=missing_as_zero
    )
    payout = compute_payout_from_inputs(Inputs(spark, input_dir), corrected_programme)
    return conform_to_schema(
        payout.withColumnRenamed("dealer", "dealer_number"), CORRECTED_SCHEMA
    )
