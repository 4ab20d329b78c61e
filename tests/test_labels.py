"""Tests for joins that avoid shuffling the ledger when the catalog is too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from forecourt.operators import labels
from forecourt.operators.labels import join_labels
from forecourt.plans.base.sales import split_sales
from forecourt.plans.models.attainment import build_mid_month_features
from forecourt.sources.inputs import Inputs
from forecourt.sources.workspace import materialize
from tests.builders import bag, make_df
from tests.traffic import shuffled


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(labels, "_MANY_BYTES", 0)


@pytest.mark.parametrize(
    ("how", "shortage"),
    [
        ("inner", {}),
        ("left", {}),
        ("inner", {"_MAX_PAGES": 3, "_MAX_LABELS": 2}),
        ("left", {"_mark": lambda key: pmod(F.hash(key), lit(40))}),
    ],
)
def test_join_labels_matches_regular_join_despite_size_limits_or_hash_collisions(
    spark, as_if_large, monkeypatch, how, shortage
):
    for name, value in shortage.items():
        monkeypatch.setattr(labels, name, value)
    keys = [None, "", "k1 ", *(f"k{i % 300}" for i in range(700))]
    fact_df = make_df(spark, list(enumerate(keys)), "line int, key string")
    lookup_rows = [(f"k{i}", i % 3 or None, i % 2 or None) for i in range(250)]
    lookup_df = make_df(
        spark, [*lookup_rows, (None, 9, 9)], "key string, a bigint, b bigint"
    )
    actual_df = join_labels(fact_df, lookup_df, "key", how)
    expected_df = fact_df.join(lookup_df, "key", how).select("line", "key", "a", "b")
    assert actual_df.dtypes == expected_df.dtypes and bag(actual_df) == bag(expected_df)


def test_join_labels_handles_empty_input(spark, as_if_large):
    lookup_df = make_df(spark, [("k", 1)], "key string, a bigint")
    assert (
        join_labels(make_df(spark, [], "key string"), lookup_df, "key").collect() == []
    )


def test_large_ledger_is_not_shuffled(spark, as_if_large):
    column_exprs = (
        "string(id % 7) AS dealernumber",
        "string(id % 500) AS part_number",
        "DATE'2024-01-05' AS calendardate",
    )
    sales_df = spark.range(100_000, numPartitions=4).selectExpr(
        *column_exprs, "CAST(1 AS decimal(18,2)) AS value", "1 AS units"
    )
    catalog_df = spark.range(400).selectExpr(
        "string(id) AS part_number", "'Brakes' AS part_category_2"
    )
    ledger_df = materialize(sales_df)
    with shuffled(spark) as shuffle_metrics:
        assert (
            split_sales(ledger_df, catalog_df).agg(F.sum("non_tire_sales")).first()[0]
            == 80_000
        )
    assert shuffle_metrics.rows < 10_000


def test_shuffle_volume_does_not_grow_with_input_partition_count(spark, as_if_large):
    lookup_df = spark.range(500).selectExpr("string(id) AS key", "id % 2 AS a")
    num_tasks = max(spark.sparkContext.defaultParallelism, labels._MIN_TASKS)
    shuffle_row_counts = []
    for num_partitions in (num_tasks, 5 * num_tasks):
        fact_df = spark.range(
            500 * num_partitions, numPartitions=num_partitions
        ).selectExpr("string(id % 500) AS key")
        with shuffled(spark) as shuffle_metrics:
            assert (
                join_labels(fact_df, lookup_df, "key").agg(F.sum("a")).first()[0]
                == 250 * num_partitions
            )
        shuffle_row_counts.append(shuffle_metrics.rows)
    assert shuffle_row_counts[1] < 1.2 * shuffle_row_counts[0]


def test_mid_month_features_match_with_and_without_catalog_broadcast(
    spark, data_dir, configure, monkeypatch
):
    inputs = Inputs(spark, data_dir / "sf0.001")
    input_dfs = inputs.ledger, inputs.catalog, inputs.objectives
    broadcast_result = bag(build_mid_month_features(*input_dfs))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(labels, "_MANY_BYTES", 0)
    features_df = build_mid_month_features(*input_dfs)
    assert bag(features_df) == broadcast_result and not any(
        "part_catalog" in file for file in features_df.inputFiles()
    )
