"""Compute each eligible dealer's monthly payout: a commission, a tiered tire incentive and two ranking bonuses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
)

from forecourt.functions import rules
from forecourt.functions.money import MONEY_TYPE, coalesce_zero
from forecourt.operators.attrition import drop_unmatched, is_counting_drops
from forecourt.operators.joins import lookup_join, replicate_rows
from forecourt.operators.ranking import SortOrder, get_top_n_rows, get_top_n_values
from forecourt.plans.base.eligibility import get_eligible_months
from forecourt.plans.base.objectives import (
    ALL_OBJECTIVES,
    TIRE_OBJECTIVES,
    with_month_start,
    with_validated_objectives,
)
from forecourt.plans.base.sales import DEALER_MONTH_KEYS, split_sales_from_inputs
from forecourt.programme import STANDARD, Programme
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize

REGION_MONTH_KEYS = ["dealer_region", "month_start"]


def tire_ranking_order() -> SortOrder:
    """Return the sort order for ranking a month's payout rows by tire units, with all ties broken."""
    tie_breakers = [asc_nulls_last(raw_col) for raw_col in ALL_OBJECTIVES.values()]
    return [desc_nulls_first("tire_units"), "dealer", *tie_breakers, "row_id"]


def payout_rows(
    split: DataFrame,
    eligibility: DataFrame,
    objectives: DataFrame,
    programme: Programme = STANDARD,
    variants: Sequence[str] = (),
) -> DataFrame:
    """Compute one itemised payout per objectives row whose dealer-month is eligible and has catalogued sales.

    ``split`` comes from ``split_sales`` and ``eligibility`` from ``get_eligible_months``. Only these rows
    are ranked for the bonuses, so the winners can differ from those of the published rankings.

    ``variants`` names extra columns, from any of the three inputs, that identify payout variants.
    Each variant is ranked separately, and all are computed in a single pass over the data.
    """
    candidates = _materialize_payout_candidates(
        split, eligibility, objectives, programme
    )
    flagged_df = _with_winner_flags(candidates, programme, variants)

    sales = col("non_tire_sales")
    units = col("tire_units")
    components = {
        "parts_incentive": rules.commission(sales, col("objective"), programme),
        "tires_incentive": rules.tire_step_amount(
            units, [col(name) for name in TIRE_OBJECTIVES], programme
        ),
        "top_dealer_bonus": rules.top_dealer_bonus(col("wins_top_dealer"), programme),
        "top_tire_bonus": rules.top_tire_bonus(col("wins_top_tire"), units, programme),
    }
    return flagged_df.withColumns(components).withColumn(
        "total_incentive", rules.total_payout(*map(col, components))
    )


def compute_payout_from_inputs(
    inputs: Inputs, programme: Programme = STANDARD, split: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`payout_rows` from the five input tables. Pass ``split`` to reuse a precomputed sales split."""
    if split is None:
        split = split_sales_from_inputs(inputs, programme)
    eligibility = get_eligible_months(inputs.penetration, inputs.register, programme)
    return payout_rows(split, eligibility, inputs.objectives, programme)


def _join_objectives(dealer_months: DataFrame, objectives: DataFrame) -> DataFrame:
    """Left join objectives to dealer-months where ``qualifies`` is true. Unmatched rows have null ``copies``."""
    targets = with_month_start(objectives).withColumn("qualifies", lit(True))
    join_keys = [*DEALER_MONTH_KEYS, "qualifies"]
    if not is_counting_drops():
        return lookup_join(
            dealer_months, targets.withColumn("copies", lit(1)), join_keys, "left"
        )
    # Counting dropped rows keeps this an outer join, where Spark cannot split skewed partitions on the right side.
    # Deduplicate before the join and restore the duplicates afterwards.
    distinct_targets = targets.groupBy(*targets.columns).agg(count("*").alias("copies"))
    return replicate_rows(
        lookup_join(dealer_months, distinct_targets, join_keys, "left"), "copies"
    )


def _materialize_payout_candidates(
    split: DataFrame,
    eligibility: DataFrame,
    objectives: DataFrame,
    programme: Programme,
) -> DataFrame:
    """Build the payout candidates, materialized because both rankings and the payout calculation read them."""
    # Sales count once for every eligible pair of a score and a register row.
    weighted_totals = {
        "non_tire_sales": (col("non_tire_sales") * col("eligible_rows")).cast(
            MONEY_TYPE
        ),
        "tire_units": col("tire_units") * col("eligible_rows"),
    }
    if programme.missing_as_zero:
        weighted_totals = {
            name: coalesce_zero(amount) for name, amount in weighted_totals.items()
        }
    dealer_months = split.join(
        eligibility.filter(col("eligible_rows") > 0), DEALER_MONTH_KEYS, "left"
    )
    dealer_months = dealer_months.withColumns(
        {**weighted_totals, "qualifies": col("eligible_rows").isNotNull()}
    )
    drop_reasons = {
        "dealer-months with sales that are not eligible": col("eligible_rows").isNull(),
        "eligible dealer-months without an objective": col("copies").isNull(),
    }
    joined_df = _join_objectives(dealer_months, objectives)
    helper_cols = (
        "qualifies",
        "copies",
        "eligible_rows",
        "non_tire_matches",
        "tire_matches",
    )
    matched_df = with_validated_objectives(
        drop_unmatched(joined_df, drop_reasons).drop(*helper_cols), ALL_OBJECTIVES
    )
    # Duplicate objectives produce identical rows, of which only some may win a bonus, so each needs a unique ID.
    return materialize(matched_df.withColumn("row_id", monotonically_increasing_id()))


def _with_winner_flags(
    candidates: DataFrame, programme: Programme, variants: Sequence[str]
) -> DataFrame:
    """Flag the bonus winners. Selecting the top N and joining them back avoids ranking every row."""
    partition_cols = [*variants, *REGION_MONTH_KEYS]
    top_sales = get_top_n_values(
        candidates, partition_cols, "non_tire_sales", programme.top_dealer_places
    )
    # Materialize so that Spark knows this side of the join is small before it shuffles all the candidates.
    top_sales = materialize(top_sales).withColumn("wins_top_dealer", lit(True))
    top_tires = get_top_n_rows(
        candidates,
        [*variants, "month_start"],
        tire_ranking_order(),
        programme.top_tire_places,
    )
    top_tires = top_tires.select("row_id", lit(True).alias("wins_top_tire"))

    flagged_df = lookup_join(
        candidates,
        top_sales,
        [*partition_cols, "non_tire_sales"],
        "left",
        nulls_match=True,
    )
    # Safe to broadcast: the number of winners per calendar month is capped.
    flagged_df = flagged_df.join(broadcast(top_tires), "row_id", "left")
    return flagged_df.fillna(False, ["wins_top_dealer", "wins_top_tire"])
