"""Tests for shuffle volume when computing eligibility for many dealers."""

import pytest
from pyspark.sql.functions import count

from forecourt.plans.base.dealers import aggregate_active_regions
from forecourt.plans.base.eligibility import (
    get_eligible_months,
    compute_monthly_eligibility,
    build_peer_scores,
)
from forecourt.sources.workspace import materialize
from tests.traffic import shuffled

DEALERS, MONTHS = 2_000, 10


@pytest.fixture
def network(spark):
    """Return penetration scores and a dealer register for two regions; every tenth dealer scores far above the rest."""
    penetration_df = spark.range(DEALERS * MONTHS, numPartitions=4).selectExpr(
        f"string(id % {DEALERS}) AS dealer",
        f"concat(id DIV {DEALERS} + 1, ' 2023') AS month",
        "IF(id % 10 = 0, '0.9', '0.1') AS penetration",
    )
    register_df = spark.range(DEALERS).selectExpr(
        "string(id) AS dealernumber",
        "'Name' AS dealername",
        f"IF(id < {DEALERS // 2}, 'North', NULL) AS region",
        "CAST(NULL AS date) AS terminationdate",
    )
    return penetration_df, materialize(register_df)


def test_joining_peer_totals_does_not_shuffle_scores(spark, network, configure):
    penetration_df, register_df = network
    active_regions_df = materialize(aggregate_active_regions(register_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    with shuffled(spark) as shuffle_metrics:
        scores_df = build_peer_scores(penetration_df, active_regions_df)
        actual = (
            scores_df.groupBy("peer_total", "peer_count").agg(count("dealer")).collect()
        )
    assert actual == [(180 * 10**13, DEALERS // 2, DEALERS * MONTHS)]
    assert shuffle_metrics.rows < 1_000


def test_ineligible_scores_are_not_shuffled(spark, network, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    all_dealers_df = compute_monthly_eligibility(*network)
    eligible_df = get_eligible_months(*network)
    with shuffled(spark) as shuffle_metrics:
        actual = eligible_df.collect()
    assert len(actual) == DEALERS * MONTHS // 10
    assert set(actual) == set(all_dealers_df.filter("eligible_rows > 0").collect())
    assert shuffle_metrics.rows <= len(actual)
