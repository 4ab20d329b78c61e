"""Mid-month prediction of the probability that a dealer reaches its monthly objective."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, dayofmonth, lit, when

from forecourt.functions.money import PAYOUT_TYPE, coalesce_zero, ratio, sum_value
from forecourt.functions.periods import month_index
from forecourt.plans.base.objectives import get_sales_targets
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    get_non_tire_lines,
    sum_non_tire_value,
)
from forecourt.plans.models.classifier import (
    fit_classifier,
    with_probability,
    squash_share,
)
from forecourt.programme import STANDARD, Programme
from forecourt.sources import files
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize, resolve_output_folder

_CUTOFF_DAY = 15
_FEATURES = ("attained_so_far", "attained_last_month", "attained_usually")


def build_mid_month_features(
    ledger: DataFrame,
    catalog: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Build features as of the 15th, and the ``reached`` label, for each dealer-month with an objective."""
    weight_to_cutoff = when(
        dayofmonth("calendardate") <= _CUTOFF_DAY, col("non_tire_weight")
    )
    sales = (
        get_non_tire_lines(ledger, catalog, programme)
        .groupBy(*DEALER_MONTH_KEYS)
        .agg(
            sum_non_tire_value().alias("sales"),
            sum_value(weight_to_cutoff).alias("sales_so_far"),
        )
    )

    def attainment(sales_column: str) -> Column:
        """Return sales over objective, squashed to limit the influence of outlier months and tiny objectives."""
        return squash_share(ratio(coalesce_zero(sales_column), col("objective")))

    def trailing_attainment(lookback_months: int) -> Column:
        trailing_window = (
            Window.partitionBy("dealer")
            .orderBy(month_index("month_start"))
            .rangeBetween(-lookback_months, -1)
        )
        return coalesce(avg(attainment("sales")).over(trailing_window), lit(1.0))

    return (
        get_sales_targets(objectives)
        .join(sales, DEALER_MONTH_KEYS, "left")
        .select(
            *DEALER_MONTH_KEYS,
            attainment("sales_so_far").alias("attained_so_far"),
            trailing_attainment(1).alias("attained_last_month"),
            trailing_attainment(12).alias("attained_usually"),
            (coalesce_zero("sales").cast(PAYOUT_TYPE) >= col("objective")).alias(
                "reached"
            ),
        )
    )


def predict_objective_attainment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD,
    year: int = 2024,
    train_before: int = 2024,
) -> DataFrame:
    """Predict each dealer's mid-month probability of reaching its objective, so field staff can prioritise support.

    The model is trained on the years before ``train_before`` and saved under ``output_dir``. Later runs
    reuse the saved model to score any ``year`` from ``train_before`` onwards without retraining.
    """
    if year < train_before:
        raise ValueError(
            "The model would have seen the outcomes of that year; lower train_before"
        )
    inputs = Inputs(spark, input_dir)
    features = materialize(
        build_mid_month_features(
            inputs.ledger, inputs.catalog, inputs.objectives, programme
        )
    )
    model_path = (
        f"{resolve_output_folder(spark, output_dir)}/attainment_model_{train_before}"
    )
    if files.exists(spark, model_path):
        model = PipelineModel.load(model_path)
    else:
        model = fit_classifier(
            features.filter(F.year("month_start") < train_before), _FEATURES, "reached"
        )
        staging_path = files.make_staging_path(model_path)
        model.save(staging_path)
        files.rename(spark, staging_path, model_path)
    scored = with_probability(
        features.filter(F.year("month_start") == year), model, "probability"
    )
    return scored.select(*DEALER_MONTH_KEYS, "probability", "reached")
