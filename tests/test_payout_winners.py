"""Test flagging a few bonus winners among many candidates."""

from pyspark.sql.functions import count, count_if

from forecourt.plans.base.payout import payout_rows
from tests.traffic import shuffled


def test_winner_join_does_not_shuffle_candidates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    dealers_df = spark.range(30_000).selectExpr(
        "id", "string(id) AS dealer", "DATE'2023-01-01' AS month_start"
    )
    join_keys = "dealer", "month_start"
    split_sales_df = dealers_df.selectExpr(
        *join_keys, "CAST(id AS decimal(28,2)) AS non_tire_sales", "id AS tire_units"
    )
    eligibility_df = dealers_df.selectExpr(
        *join_keys, "1L AS eligible_rows", "'North' AS dealer_region"
    )
    tier_exprs = [f"'{tier}0' AS tires_tier_{tier}_obj" for tier in (1, 2, 3)]
    objectives_df = dealers_df.selectExpr(
        "dealer", "'202301' AS month", "'100' AS sales_obj", *tier_exprs
    )
    payout_df = payout_rows(split_sales_df, eligibility_df, objectives_df)
    with shuffled(spark) as shuffle_metrics:
        assert payout_df.agg(count("*"), count_if("wins_top_dealer")).first() == (
            30_000,
            5,
        )
    assert shuffle_metrics.rows < 1_000
