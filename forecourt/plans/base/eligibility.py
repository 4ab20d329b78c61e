"""Determine incentive eligibility by comparing active dealers' market penetration with their regional mean."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, when

from forecourt.functions.money import WHOLE_NUMBER_TYPE
from forecourt.functions.parsing import NUMBER_SCALE, parse_number, raise_if_malformed
from forecourt.functions.periods import parse_month_year
from forecourt.functions.rules import above_peers
from forecourt.operators.joins import lookup_join, with_group_totals
from forecourt.plans.base.dealers import aggregate_active_regions
from forecourt.plans.base.sales import DEALER_MONTH_KEYS
from forecourt.programme import STANDARD, Programme
from forecourt.sources.workspace import materialize

_SOURCE_COLUMNS = {"month_start": "month", "score": "penetration"}
_PEER_GROUP_KEYS = ["dealer_region", "month"]


def parse_scores(penetration: DataFrame) -> DataFrame:
    """Parse ``month_start`` and ``score`` (null if malformed) from the penetration feed and trim ``dealer``.

    The original dealer value is kept in ``raw_dealer``.
    """
    return penetration.withColumns(
        {
            "raw_dealer": col("dealer"),
            "dealer": trim("dealer"),
            "month_start": parse_month_year("month"),
            "score": parse_number("penetration"),
        }
    )


def join_scores_to_dealers(
    penetration: DataFrame, active_dealers: DataFrame
) -> DataFrame:
    """Join scores to ``active_dealers``, scaling each score to an integer to avoid rounding in sums."""
    scores = parse_scores(penetration).withColumn(
        "score", (col("score") * 10**NUMBER_SCALE).cast(WHOLE_NUMBER_TYPE)
    )
    return lookup_join(scores, active_dealers, ["dealer"])


def build_peer_scores(penetration: DataFrame, active_dealers: DataFrame) -> DataFrame:
    """Join scores to dealers and add peer totals.

    Unlike :func:`with_peer_totals`, this eagerly materializes the result of :func:`join_scores_to_dealers`,
    so the parsing and the join run only once.
    """
    dealer_scores = materialize(
        join_scores_to_dealers(penetration, active_dealers).drop("raw_dealer")
    )
    agg_exprs = [
        agg_expr.alias(name) for name, agg_expr in _peer_total_aggregates().items()
    ]
    # Materialize so that Spark knows this side of the join is small before it shuffles all the dealer scores.
    peer_totals = materialize(dealer_scores.groupBy(*_PEER_GROUP_KEYS).agg(*agg_exprs))
    return lookup_join(
        dealer_scores, peer_totals, _PEER_GROUP_KEYS, "left", nulls_match=True
    )


def with_peer_totals(dealer_scores: DataFrame) -> DataFrame:
    """Add ``peer_total`` and ``peer_count`` to the result of :func:`join_scores_to_dealers`, scanning it twice.

    Each row is weighted by ``listings``, its number of active register rows. Peers are grouped by region
    and the raw month string. Malformed values fail the job only on rows matched to an active dealer.
    """
    return with_group_totals(
        dealer_scores, _PEER_GROUP_KEYS, **_peer_total_aggregates()
    )


def _peer_total_aggregates() -> dict[str, Column]:
    # Validate inside the aggregate so that the check covers every joined row and cannot be pushed down
    # to unmatched rows by a later filter.
    validated_score = raise_if_malformed(col("score"), _SOURCE_COLUMNS)
    return {
        "peer_total": F.sum(validated_score * col("listings")),
        "peer_count": F.sum(when(col("score").isNotNull(), col("listings"))),
    }


def exceeds_peer_threshold(share: Decimal) -> Column:
    """Return whether a score from :func:`build_peer_scores` exceeds ``share`` of the peer group's mean."""
    return above_peers(col("score"), col("peer_total"), col("peer_count"), share)


def eligibility_label(is_eligible: Column) -> Column:
    return when(is_eligible, "ELIGIBLE").otherwise("NOT ELIGIBLE")


def count_eligible(
    scores: DataFrame, is_eligible: Column, *group_cols: str
) -> DataFrame:
    """Count ``eligible_rows`` per scored dealer-month and ``group_cols``, with their maximum name and region."""
    return (
        scores.filter(col("month_start").isNotNull())
        .withColumn("eligible", is_eligible)
        .groupBy(*DEALER_MONTH_KEYS, *group_cols)
        .agg(
            F.sum(when(col("eligible"), col("listings")).otherwise(0)).alias(
                "eligible_rows"
            ),
            F.max(when(col("eligible"), col("dealer_name"))).alias("dealer_name"),
            F.max(when(col("eligible"), col("dealer_region"))).alias("dealer_region"),
        )
    )


def compute_monthly_eligibility(
    penetration: DataFrame, register: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Return one row per active dealer and scored month. It is eligible if ``eligible_rows`` is positive."""
    scores = build_peer_scores(penetration, aggregate_active_regions(register))
    return count_eligible(scores, exceeds_peer_threshold(programme.eligibility_ratio))


def get_eligible_months(
    penetration: DataFrame, register: DataFrame, programme: Programme = STANDARD
) -> DataFrame:
    """Return the eligible rows of :func:`compute_monthly_eligibility`, filtering scores before the shuffle."""
    scores = build_peer_scores(penetration, aggregate_active_regions(register))
    return count_eligible(
        scores.filter(exceeds_peer_threshold(programme.eligibility_ratio)), lit(True)
    )
