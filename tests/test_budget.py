"""Tests for capping a large number of payouts to a budget."""

import pytest
from pyspark.sql import functions as F

from forecourt.plans.payouts.planning import cap_earnings_to_budget
from tests.traffic import shuffled


def test_joining_monthly_cap_does_not_shuffle_earnings(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    column_exprs = (
        "string(id) AS dealer",
        "DATE'2023-01-01' AS month_start",
        "CAST(id + 1 AS decimal(38,17)) AS total_incentive",
    )
    capped_df = cap_earnings_to_budget(
        spark.range(20_000).selectExpr(*column_exprs), 0.5
    )
    with shuffled(spark) as shuffle_metrics:
        assert capped_df.agg(F.sum("capped")).first()[0] == pytest.approx(
            0.5 * sum(range(20_001))
        )
    # The running totals require one shuffle.
    assert shuffle_metrics.rows < 21_000
