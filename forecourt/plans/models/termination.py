"""Predict a dealer's risk of termination within a year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    quarter,
    sqrt,
    when,
)

from forecourt.operators.joins import lookup_join
from forecourt.plans.base.dealers import get_termination_dates
from forecourt.plans.base.eligibility import parse_scores
from forecourt.plans.base.sales import aggregate_monthly_totals
from forecourt.plans.models.classifier import (
    fit_classifier,
    with_probability,
    squash_share,
)
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

_SALES_FEATURES = ("size", "lines_trend", "sales_trend")
_PENETRATION_FEATURES = ("scored", "penetration", "penetration_trend")


def build_dealer_year_features(
    ledger: DataFrame, register: DataFrame, penetration: DataFrame
) -> DataFrame:
    """Build features for each dealer and ``year`` in which it had sales and was still active at year end.

    The ``terminated`` label marks termination in the following year. Trend features compare Q4 with the full year.
    """
    year = F.year("month_start").alias("year")
    in_last_quarter = quarter("month_start") == 4

    def compute_trend(amount: Column) -> Column:
        last_quarter_total = F.sum(when(in_last_quarter, amount).otherwise(0))
        return sqrt((last_quarter_total * 4 + 1) / (F.sum(amount) + 1))

    sales_features = (
        aggregate_monthly_totals(ledger)
        .dropna(subset=["month_start"])
        .groupBy("dealer", year)
        .agg(
            log(F.sum("lines")).alias("size"),
            compute_trend(col("lines")).alias("lines_trend"),
            compute_trend(greatest(col("total_sales").cast("double"), lit(0.0))).alias(
                "sales_trend"
            ),
        )
    )
    # Penetration is a proportion; squash it so that a single mistyped outlier cannot dominate feature scaling.
    score = squash_share(col("score").cast("double"))
    recent_score = coalesce(avg(when(in_last_quarter, score)), avg(score))
    score_features = (
        parse_scores(penetration)
        .dropna(subset=["month_start", "score"])
        .groupBy("dealer", year)
        .agg(
            lit(1.0).alias("scored"),
            recent_score.alias("penetration"),
            (recent_score - avg(score)).alias("penetration_trend"),
        )
    )
    termination_year = F.year("terminationdate")
    return (
        lookup_join(
            sales_features.join(score_features, ["dealer", "year"], "left"),
            get_termination_dates(register),
            ["dealer"],
        )
        .fillna(0.0, list(_PENETRATION_FEATURES))
        .filter(termination_year.isNull() | (termination_year > col("year")))
        .withColumn("terminated", termination_year.eqNullSafe(col("year") + 1))
    )


def predict_termination_risk(features: DataFrame, year: int) -> DataFrame:
    """Score the :func:`build_dealer_year_features` rows for ``year - 1``, training only on outcomes before ``year``."""
    training_data = features.filter(col("year") + 1 < year)
    model = fit_classifier(
        training_data, _SALES_FEATURES + _PENETRATION_FEATURES, "terminated"
    )
    predictions = with_probability(
        features.filter(col("year") + 1 == year), model, "risk"
    )
    return predictions.select("dealer", "risk", "terminated")


def termination_risk(
    spark: SparkSession, input_dir: str, *, year: int = 2024
) -> DataFrame:
    """Score each dealer's risk of termination in ``year`` from its historical sales and penetration."""
    inputs = Inputs(spark, input_dir)
    return predict_termination_risk(
        materialize(
            build_dealer_year_features(
                inputs.ledger, inputs.register, inputs.penetration
            )
        ),
        year,
    )
