"""k-means clustering of sparse points, given as rows (id, dimension, value).

Centroids are also stored as rows, so any number of dimensions is supported. Initial centroids are sampled by hashing
the ids, and distances are rounded before comparison, so the result doesn't depend on how the rows are partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    expr,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize

_CENTROID_KEY = ["attempt", "cluster"]
# An attempt has converged once no more than this fraction of the points would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.001
# Number of iterations after initialization before all but the lowest-cost attempt are dropped.
_TRIAL_PASSES = 2


def _with_nearest_cluster(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the squared distance (``square``) and the ``nearest`` cluster to each assignment (id, attempt, cluster).

    Every point has a sentinel row with a null dimension and value 1. It is used to count each cluster's members, and
    ensures that every point joins to every centroid.
    """
    is_feature = col("dimension").isNotNull()
    value = col("value")
    total = col("total")
    assigned = lookup_join(points, assignments, ["id"])
    totals = materialize(
        assigned.groupBy(*_CENTROID_KEY, "dimension").agg(F.sum(value).alias("total"))
    )
    centroids = totals.groupBy(*_CENTROID_KEY).agg(
        F.sum(when(~is_feature, total)).alias("size"),
        F.sum(when(is_feature, total * total)).alias("reach"),
    )
    dot_products = (
        lookup_join(points, totals, ["dimension"], nulls_match=True)
        .groupBy("id", *_CENTROID_KEY)
        .agg(
            F.max("norm").alias("norm"),
            F.sum(when(is_feature, value * total).otherwise(0)).alias("product"),
        )
    )
    squared_distance = expr(
        "greatest(round(norm - 2 * product / size + reach / (size * size), 13), 0D)"
    )
    candidates = (
        lookup_join(dot_products, centroids, _CENTROID_KEY)
        .withColumn("square", squared_distance)
        .withColumnRenamed("cluster", "option")
    )
    is_current = col("option") == col("cluster")
    return (
        candidates.join(assignments, ["id", "attempt"])
        .groupBy("id", *_CENTROID_KEY)
        .agg(
            F.max(when(is_current, col("square"))).alias("square"),
            F.round(F.min("square"), 11).alias("nearest_square"),
            min_by(
                "option", struct(F.round("square", 11), ~is_current, "option")
            ).alias("nearest"),
        )
    )


def k_means(
    points: DataFrame,
    k: int,
    seed: int = 0,
    attempts: int = 3,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each ``id`` with its zero-based ``cluster`` and its ``distance`` from that cluster's centroid.

    All points start in one cluster. While any cluster is empty, each iteration seeds one with a point sampled with
    probability proportional to its squared distance, as in k-means++. All ``k`` are populated if there are at least
    ``k`` distinct points. Several attempts share the first iterations, and the lowest-cost one then runs to convergence.
    """
    sentinels = points.groupBy("id").agg(
        lit(1.0).alias("value"), F.sum(col("value") ** 2).alias("norm")
    )
    points = materialize(points.unionByName(sentinels, allowMissingColumns=True))
    assignments = points.filter(col("dimension").isNull()).select(
        "id",
        explode(lit(list(range(attempts)))).alias("attempt"),
        lit(0).alias("cluster"),
    )
    for iteration in range(max_iterations):
        distances = materialize(_with_nearest_cluster(points, assignments))
        exponential_draw = -log(
            (
                shiftrightunsigned(
                    xxhash64("id", "attempt", lit(iteration), lit(seed)), 12
                )
                + 1
            )
            / 2.0**52
        )
        states = distances.groupBy("attempt").agg(
            collect_set("nearest").alias("filled"),
            F.round(F.sum("square"), 8).alias("cost"),
            avg((col("nearest") != col("cluster")).cast("int")).alias("restless"),
            min_by("id", try_divide(exponential_draw, "nearest_square")).alias("drawn"),
        )
        states = sorted(
            states.collect(),
            key=lambda state: (-len(state.filled), state.cost, state.attempt),
        )
        if iteration >= k - 1 + _TRIAL_PASSES:
            states = states[:1]
        states_to_seed = [
            state
            for state in states
            if len(state.filled) < k and state.drawn is not None
        ]
        if not states_to_seed and all(
            state.restless <= _REASSIGNMENT_TOLERANCE for state in states
        ):
            best = distances.filter(
                col("attempt").isin([state.attempt for state in states[:1]])
            )
            return best.select("id", "cluster", sqrt("square").alias("distance"))

        next_cluster = col("nearest")
        for state in states_to_seed:
            is_sampled = (col("attempt") == state.attempt) & (col("id") == state.drawn)
            next_cluster = when(
                is_sampled, min(set(range(k)) - set(state.filled))
            ).otherwise(next_cluster)
        active = distances.filter(
            col("attempt").isin([state.attempt for state in states])
        )
        assignments = active.select("id", "attempt", next_cluster.alias("cluster"))
    raise RuntimeError(f"k-means has not settled after {max_iterations} passes")
