"""Validate the raw monthly objectives and penetration feeds and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, when

from forecourt.functions.parsing import NUMBER_TYPE, is_malformed
from forecourt.functions.periods import parse_year_month
from forecourt.operators.joins import with_membership_flag, with_group_totals
from forecourt.plans.base.dealers import get_dealer_listings
from forecourt.plans.base.eligibility import parse_scores
from forecourt.plans.base.objectives import (
    ALL_OBJECTIVES,
    TIRE_OBJECTIVES,
    with_parsed_objectives,
)
from forecourt.plans.base.sales import DEALER_MONTH_KEYS
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import materialize

TYPED_OBJECTIVES = Table(
    "typed_objectives",
    "dealer string, month_start date, "
    + ", ".join(f"{name} {NUMBER_TYPE}" for name in ALL_OBJECTIVES.values()),
)
OBJECTIVES_QUARANTINE = Table(
    "objectives_quarantine",
    f"{SCHEMAS['dealer_objectives']}, copies bigint, status string",
)
TYPED_PENETRATION = Table(
    "typed_penetration", f"dealer string, month_start date, penetration {NUMBER_TYPE}"
)
PENETRATION_QUARANTINE = Table(
    "penetration_quarantine", f"{SCHEMAS['dealer_penetration']}, status string"
)


def validate_objectives(objectives: DataFrame, register: DataFrame) -> DataFrame:
    """Deduplicate objectives and add ``copies``, parsed values and ``status`` (the first failed check, or ``ok``)."""
    distinct_df = objectives.groupBy(*objectives.columns).agg(
        count("*").alias("copies")
    )
    df = with_group_totals(distinct_df, ["dealer", "month"], versions=count("*"))
    df = with_membership_flag(df, "known", get_dealer_listings(register), ["dealer"])
    df = with_parsed_objectives(df, ALL_OBJECTIVES).withColumn(
        "month_start", parse_year_month("month")
    )

    tier_1, tier_2, tier_3 = map(col, TIRE_OBJECTIVES)
    malformed_flags = [
        is_malformed(raw_col, parsed_col)
        for parsed_col, raw_col in ALL_OBJECTIVES.items()
    ]
    status = (
        when(~col("known"), "unknown_dealer")
        .when(col("month_start").isNull(), "bad_month")
        .when(greatest(*malformed_flags), "bad_number")
        .when(col("versions") > 1, "conflict")
        .when(greatest(*map(isnull, ALL_OBJECTIVES)), "incomplete")
        .when((tier_1 > tier_2) | (tier_2 > tier_3), "falling_tiers")
        .otherwise("ok")
    )
    return df.withColumn("status", status).drop("known", "versions")


def validate_penetration(penetration: DataFrame, register: DataFrame) -> DataFrame:
    """Return the rows of ``parse_scores`` with a ``status`` column (the first failed check, or ``ok``)."""
    df = with_group_totals(
        parse_scores(penetration),
        DEALER_MONTH_KEYS,
        disputed=F.min("score") < F.max("score"),
    )
    df = with_membership_flag(df, "known", get_dealer_listings(register), ["dealer"])
    status = (
        when(~col("known"), "unknown_dealer")
        .when(col("month_start").isNull(), "bad_month")
        .when(col("penetration").isNull(), "missing")
        .when(col("score").isNull(), "bad_number")
        .when(col("disputed"), "conflict")
        .otherwise("ok")
    )
    return df.withColumn("status", status).drop("known", "disputed")


def load_objectives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid objectives to a typed table, quarantine the rest, and return each distinct row's status.

    Rows are quarantined if a report would silently drop them, or if they would split a payout or make it fail.
    """
    inputs = Inputs(spark, input_dir)
    validated_df = materialize(validate_objectives(inputs.objectives, inputs.register))
    numeric_cols = [
        col(parsed_col).alias(raw_col) for parsed_col, raw_col in ALL_OBJECTIVES.items()
    ]
    typed_df = validated_df.select(
        "dealer", "month", "month_start", *numeric_cols, "copies", "status"
    )
    with Store(spark, output_dir).update() as update:
        update.replace(TYPED_OBJECTIVES, typed_df.filter(col("status") == "ok"))
        update.replace(
            OBJECTIVES_QUARANTINE, validated_df.filter(col("status") != "ok")
        )
    return typed_df


def load_penetration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one penetration score per dealer and month, quarantine invalid rows, and return each row's status."""
    inputs = Inputs(spark, input_dir)
    validated_df = materialize(
        validate_penetration(inputs.penetration, inputs.register)
    )
    typed_df = validated_df.selectExpr(
        "dealer", "month AS raw_month", "month_start", "score AS penetration", "status"
    )
    raw_df = validated_df.withColumn("dealer", col("raw_dealer"))
    with Store(spark, output_dir).update() as update:
        update.replace(
            TYPED_PENETRATION,
            typed_df.filter(col("status") == "ok").drop("raw_month").distinct(),
        )
        update.replace(PENETRATION_QUARANTINE, raw_df.filter(col("status") != "ok"))
    return typed_df
