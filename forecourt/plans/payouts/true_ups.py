"""True-up payments and clawbacks caused by changes to a payout's input data.

Rankings are fully recomputed for both the ``paid`` and ``due`` versions of the payout, so a dealer whose own
data did not change can still gain or lose a bonus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from forecourt.functions.money import coalesce_zero
from forecourt.functions.periods import arrived_on_time
from forecourt.operators.joins import with_membership_flag
from forecourt.plans.audits.double_counting import resent_uploads
from forecourt.plans.base.catalog import compute_part_weights
from forecourt.plans.base.eligibility import get_eligible_months
from forecourt.plans.base.payout import payout_rows
from forecourt.plans.base.sales import (
    DEALER_MONTH_KEYS,
    split_sales_by_weights,
    split_sales,
    sum_columns,
)
from forecourt.plans.loading.merges import ENTITY_CHANGES, OBJECTIVE_REVISIONS
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

_ADJUSTMENT_SCHEMA = (
    "dealer_number string, month_start date, paid decimal(38,17), due decimal(38,17), "
    "adjustment decimal(38,17)"
)
LATE_SALES_ADJUSTMENTS = Table("late_sales_adjustments", _ADJUSTMENT_SCHEMA)
RESENT_UPLOAD_ADJUSTMENTS = Table("resent_upload_adjustments", _ADJUSTMENT_SCHEMA)
REVISION_ADJUSTMENTS = Table("objective_revision_adjustments", _ADJUSTMENT_SCHEMA)
REGISTER_ADJUSTMENTS = Table("register_change_adjustments", _ADJUSTMENT_SCHEMA)


def compute_adjustments(
    sales_split: DataFrame,
    eligibility: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
) -> DataFrame:
    """Return the dealer-months whose payout differs between two versions of the input data.

    Takes the same inputs as ``payout_rows``. One of them must have a ``version`` column set to ``paid`` or ``due``.
    """
    amount = col("total_incentive")
    is_due = col("version") == "due"
    return (
        payout_rows(
            sales_split, eligibility, objectives, programme, variants=["version"]
        )
        .groupBy(col("dealer").alias("dealer_number"), "month_start")
        .agg(
            coalesce_zero(F.sum(when(~is_due, amount))).alias("paid"),
            coalesce_zero(F.sum(when(is_due, amount))).alias("due"),
            # A signed sum preserves the scale; subtracting two max-precision sums would lose a decimal place.
            F.sum(when(is_due, amount).otherwise(-amount)).alias("adjustment"),
        )
        .filter(col("paid") != col("due"))
    )


def _union_versions(paid: DataFrame, due: DataFrame) -> DataFrame:
    return paid.withColumn("version", lit("paid")).union(
        due.select(*paid.columns, lit("due"))
    )


def _split_sales_by_version(
    ledger: DataFrame,
    catalog: DataFrame,
    programme: Programme,
    paid: Column,
    due: Column,
) -> DataFrame:
    """Aggregate both sales versions in a single pass; the ``paid`` and ``due`` predicates select the lines for each."""
    versions = array_compact(array(when(col("paid"), "paid"), when(col("due"), "due")))
    return (
        split_sales_by_weights(
            ledger,
            compute_part_weights(catalog, programme),
            paid.alias("paid"),
            due.alias("due"),
        )
        .withColumn("version", explode(versions))
        .groupBy(*DEALER_MONTH_KEYS, "version")
        .agg(*sum_columns("non_tire_sales", "tire_units"))
    )


def late_sales_true_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Save the adjustments caused by sales that arrived after their month was closed and paid."""
    inputs = Inputs(spark, input_dir)
    is_on_time = arrived_on_time(programme.closing_day)
    sales_split = _split_sales_by_version(
        inputs.ledger, inputs.catalog, programme, paid=is_on_time, due=lit(True)
    )
    eligibility = get_eligible_months(inputs.penetration, inputs.register, programme)
    adjustments = compute_adjustments(
        sales_split, eligibility, inputs.objectives, programme
    )
    return Store(spark, output_dir).save(LATE_SALES_ADJUSTMENTS, adjustments)


def resent_upload_true_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Save the adjustments caused by deduplicating resent uploads."""
    inputs = Inputs(spark, input_dir)
    duplicate_uploads = resent_uploads(inputs.ledger).withColumnRenamed(
        "dealer", "dealernumber"
    )
    flagged_lines = with_membership_flag(
        inputs.ledger, "resent", duplicate_uploads, ["dealernumber", "received_at"]
    )
    sales_split = _split_sales_by_version(
        flagged_lines, inputs.catalog, programme, paid=lit(True), due=~col("resent")
    )
    eligibility = get_eligible_months(inputs.penetration, inputs.register, programme)
    adjustments = compute_adjustments(
        sales_split, eligibility, inputs.objectives, programme
    )
    return Store(spark, output_dir).save(RESENT_UPLOAD_ADJUSTMENTS, adjustments)


def objective_revision_true_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Save the adjustments caused by objectives that were updated, added or deleted."""
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    eligibility = get_eligible_months(inputs.penetration, inputs.register, programme)
    revised_objectives = OBJECTIVE_REVISIONS.merge(
        inputs.objectives, inputs.read("objective_revisions")
    )
    adjustments = compute_adjustments(
        sales_split,
        eligibility,
        _union_versions(paid=inputs.objectives, due=revised_objectives),
        programme,
    )
    return Store(spark, output_dir).save(REVISION_ADJUSTMENTS, adjustments)


def register_change_true_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    programme: Programme = STANDARD
) -> DataFrame:
    """Save the adjustments that merging the pending changes into the dealer register would cause.

    The payout uses the register's current state, so a region change or termination affects all months retroactively.
    """
    inputs = Inputs(spark, input_dir)
    sales_split = split_sales(inputs.ledger, inputs.catalog, programme)
    merged_register = ENTITY_CHANGES.merge(
        inputs.register, inputs.read("entity_changes")
    )
    eligibility = _union_versions(
        paid=get_eligible_months(inputs.penetration, inputs.register, programme),
        due=get_eligible_months(inputs.penetration, merged_register, programme),
    )
    adjustments = compute_adjustments(
        sales_split, eligibility, inputs.objectives, programme
    )
    return Store(spark, output_dir).save(REGISTER_ADJUSTMENTS, adjustments)
