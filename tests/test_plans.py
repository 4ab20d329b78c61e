"""Test the physical plan properties that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt import Inputs
from forecourt.operators.joins import lookup_join, with_group_totals
from forecourt.plans.base.sales import split_sales, split_tire_sales
from tests.builders import bag


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_ledger_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each ledger scan in the plan."""
    scans = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    return [columns for columns in scans if "calendardate" in columns]


@pytest.fixture
def inputs(spark, data_dir) -> Inputs:
    return Inputs(spark, data_dir / "sf0.001")


@pytest.fixture
def as_if_large(configure):
    """Simulate large data by disabling broadcast joins and lowering the AQE size thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "left_semi", "left_anti", "group totals"]
)
@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, how, key_type
):
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id", f"CAST(IF(id % 3 = 0, 0, id % 5000) AS {key_type}) AS key"
    )
    lookup_df = ids_df.groupBy((col("id") % 4000).cast(key_type).alias("key")).count()
    if how == "group totals":
        joined_df = with_group_totals(skewed_df, ["key"], size=count("*"))
    else:
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.agg(*map(F.max, joined_df.columns))
    )


def test_catalog_is_broadcast_only_below_threshold(inputs, configure):
    assert "BroadcastHashJoin" in get_executed_plan(
        split_sales(inputs.ledger, inputs.catalog)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_executed_plan(
        split_sales(inputs.ledger, inputs.catalog)
    )


def test_non_tire_rows_are_filtered_before_any_shuffle(inputs, configure):
    broadcast_result = set(split_tire_sales(inputs.ledger, inputs.catalog).collect())
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    tire_sales_df = split_tire_sales(inputs.ledger, inputs.catalog)
    plan_above_scan = re.split(
        r"FileScan parquet \[dealernumber", get_executed_plan(tire_sales_df)
    )[0]
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )
    assert set(tire_sales_df.collect()) == broadcast_result


def test_ledger_is_scanned_once_when_catalog_is_too_large_to_broadcast(
    spark, inputs, configure
):
    broadcast_result = bag(split_sales(inputs.ledger, inputs.catalog))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    last_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    split_sales_df = split_sales(inputs.ledger, inputs.catalog)
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == last_job_id
    assert (
        len(get_ledger_scan_columns(get_executed_plan(split_sales_df))) == 1
        and bag(split_sales_df) == broadcast_result
    )
