"""Tests for proportional allocation in groups that fit in one task and groups that do not."""

from pyspark.sql.functions import col

from forecourt.operators import apportion as operator
from forecourt.operators.apportion import apportion
from tests.builders import bag, make_df
from tests.traffic import shuffled


def apportioned_shares(spark):
    weights_df = spark.range(6_000, numPartitions=2).selectExpr(
        "id", "int(sqrt(id)) % 20 AS team", "1 + id % 17 AS weight"
    )
    amounts_df = make_df(
        spark, [(team, 1_000 + team) for team in range(19)], "team int, amount bigint"
    )
    return apportion(weights_df, amounts_df, ["team"], col("weight"), ["id"])


def test_small_groups_are_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    with shuffled(spark) as shuffle_metrics:
        assert sum(row.share for row in apportioned_shares(spark).collect()) == sum(
            range(1_000, 1_019)
        )
    assert shuffle_metrics.rows < 1.5 * 6_000


def test_large_group_shares_match_single_task_shares(
    spark, monkeypatch, many_partitions
):
    single_task_shares = bag(apportioned_shares(spark))
    monkeypatch.setattr(operator, "_TASK_ROWS", 300)
    assert bag(apportioned_shares(spark)) == single_task_shares
