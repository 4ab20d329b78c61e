"""Business rules of the incentive programme, each implemented as a column expression."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, element_at, lit, when

from forecourt.functions.money import MONEY_TYPE, PAYOUT_TYPE, ratio
from forecourt.functions.parsing import NUMBER_TYPE
from forecourt.programme import STANDARD, Programme

# One digit less precision than PAYOUT_TYPE, so adding two terms preserves all 17 decimal places.
_PAYOUT_TERM_TYPE = "decimal(37,17)"


def is_tire(category: Column, programme: Programme = STANDARD) -> Column:
    """Check whether the category contains the tire marker, ignoring case; null if the category is null."""
    return category.rlike("(?i)" + re.escape(programme.tire_marker))


def tier_number(
    sales: Column, objective: Column, programme: Programme = STANDARD
) -> Column:
    """Return the tier: 1 below the entry threshold, 2 below the objective, 3 up to the stretch threshold, else 4.

    Null sales or a null objective match none of the first three conditions and fall through to tier 4.
    """
    sales = sales.cast(PAYOUT_TYPE)
    objective = objective.cast(NUMBER_TYPE)
    return (
        when(sales < objective * lit(programme.entry_threshold), 1)
        .when(sales < objective, 2)
        .when(sales <= objective * lit(programme.stretch_threshold), 3)
        .otherwise(4)
    )


def tier_label(tier: Column) -> Column:
    return concat(lit("Tier "), tier.cast("string"))


def attainment_tier(
    sales: Column, objective: Column, programme: Programme = STANDARD
) -> Column:
    """Return the tier label used in reports, from ``Tier 1`` to ``Tier 4``."""
    return tier_label(tier_number(sales, objective, programme))


def commission(
    sales: Column, objective: Column, programme: Programme = STANDARD
) -> Column:
    """Compute the unrounded commission on non-tire sales; null if the sales or the objective is null.

    Tier 2 pays the base rate on all sales. Tier 3 adds a rate on sales above the objective, and tier 4 adds
    another on sales above the stretch threshold. Within a tier the commission is linear, so it is computed as
    ``a * sales - b * objective``, which avoids precision loss in intermediate results.
    """
    # One (additional rate, threshold) pair per tier. The rate applies to sales above threshold * objective.
    added_rates = [
        (Decimal(0), 0),
        (programme.base_rate, 0),
        (programme.over_objective_rate, 1),
        (programme.stretch_rate, programme.stretch_threshold),
    ]
    rates_by_tier = [added_rates[:tier] for tier in (1, 2, 3, 4)]
    sales_coefficients = [sum(rate for rate, _ in rates) for rates in rates_by_tier]
    objective_coefficients = [
        sum(rate * threshold for rate, threshold in rates) for rates in rates_by_tier
    ]

    tier = tier_number(sales, objective, programme)
    gross = sales.cast(MONEY_TYPE) * element_at(lit(sales_coefficients), tier)
    deduction = objective.cast(NUMBER_TYPE) * element_at(
        lit(objective_coefficients), tier
    )
    return (gross.cast(_PAYOUT_TERM_TYPE) - deduction.cast(_PAYOUT_TERM_TYPE)).cast(
        _PAYOUT_TERM_TYPE
    )


def tire_step_amount(
    units: Column, objectives: Sequence[Column], programme: Programme = STANDARD
) -> Column:
    """Return the step amount for the last of the three tire objectives that ``units`` meets; 0 if none is met."""
    amount = lit(0)
    for objective, step_amount in zip(objectives, programme.tire_steps, strict=True):
        amount = when(units >= objective, step_amount).otherwise(amount)
    return amount


def top_dealer_bonus(is_winner: Column, programme: Programme = STANDARD) -> Column:
    return when(is_winner, programme.top_dealer_bonus).otherwise(0)


def top_tire_bonus(
    is_winner: Column, units: Column, programme: Programme = STANDARD
) -> Column:
    """Return ``units`` times the per-tire rate for winners (null if ``units`` is null), and 0 otherwise."""
    return when(is_winner, units * programme.top_tire_rate).otherwise(0)


def total_payout(commission_due: Column, *whole_dollar_amounts: Column) -> Column:
    """Sum a commission and whole-dollar amounts exactly; null if any input is null."""
    return commission_due.cast(_PAYOUT_TERM_TYPE) + sum(
        amount.cast("bigint") for amount in whole_dollar_amounts
    )


def above_peers(
    score: Column, peer_total: Column, peer_count: Column, share: Decimal
) -> Column:
    """Check whether an integer score is strictly above ``share`` of the peer mean; false if the score is null.

    The comparison is cross-multiplied to avoid rounding the mean.
    """
    numerator, denominator = share.as_integer_ratio()
    return coalesce(
        score * peer_count * denominator > peer_total * numerator, lit(False)
    )


def growth(current: Column, prior: Column) -> Column:
    """Compute the growth rate over ``prior``: 0 if ``prior`` is null or zero, else null if ``current`` is null."""
    return when(prior != 0, ratio(current - prior, prior)).otherwise(0.0)


def relative_index(own_growth: Column, group_growth: Column) -> Column:
    """Divide a growth rate by its group's growth rate; 0 if the group's rate is null or zero."""
    return when(group_growth != 0, ratio(own_growth, group_growth)).otherwise(0.0)
