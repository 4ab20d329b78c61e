"""Test top-N values for groups that span many partitions."""

from collections import Counter

from forecourt.operators.ranking import get_top_n_values
from tests.builders import bag
from tests.traffic import shuffled


def test_values_outside_partition_top_n_are_not_shuffled(spark):
    column_exprs = "nullif(id % 2, 0) AS key", "IF(id = 7, NULL, id DIV 4) AS value"
    df = spark.range(40_000, numPartitions=4).selectExpr(*column_exprs)
    with shuffled(spark) as shuffle_metrics:
        top_values = bag(get_top_n_values(df, ["key"], "value", 3))
    assert top_values == Counter(
        [(None, 9999), (None, 9998), (None, 9997), (1, None), (1, 9999), (1, 9998)]
    )
    assert shuffle_metrics.rows < 200
