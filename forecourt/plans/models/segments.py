"""Dealer segmentation by k-means clustering on product category mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from forecourt.operators.joins import lookup_join, with_group_totals
from forecourt.operators.kmeans import k_means
from forecourt.plans.base.catalog import with_category
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table
from forecourt.sources.workspace import materialize

SEGMENT_PROFILES = Table(
    "segment_profiles", "segment int, dealers bigint, category string, share double"
)


def compute_category_mix(
    ledger: DataFrame, catalog: DataFrame, min_lines: int
) -> DataFrame:
    """Compute each category's ``share`` of a dealer's sale ``lines``, for dealers with at least ``min_lines`` lines."""
    sale_lines = with_category(ledger.filter(col("dealernumber").isNotNull()), catalog)
    line_counts = materialize(
        sale_lines.groupBy(col("dealernumber").alias("dealer"), "category").count()
    )
    return (
        with_group_totals(line_counts, ["dealer"], lines=F.sum("count"))
        .filter(col("lines") >= min_lines)
        .select(
            "dealer", "lines", "category", (col("count") / col("lines")).alias("share")
        )
    )


def cluster_by_category_mix(
    category_mix: DataFrame, segments: int = 5, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of :func:`compute_category_mix`. Return dealer assignments and mean segment profiles."""
    points = category_mix.selectExpr(
        "dealer AS id", "category AS dimension", "share AS value"
    )
    assignments = k_means(points, segments, seed).toDF("dealer", "segment", "distance")
    dealer_segments = (
        category_mix.select("dealer", "lines").distinct().join(assignments, "dealer")
    )

    share_totals = (
        lookup_join(category_mix, assignments, ["dealer"])
        .groupBy("segment", "category")
        .agg(F.sum("share").alias("total"))
    )
    profile_grid = (
        category_mix.select("category")
        .distinct()
        .withColumn("segment", explode(lit(list(range(segments)))))
    )
    profile_grid = lookup_join(
        profile_grid,
        assignments.groupBy("segment").agg(count("*").alias("dealers")),
        ["segment"],
    )
    mean_share = coalesce(col("total") / col("dealers"), lit(0.0))
    return dealer_segments, profile_grid.join(
        share_totals, ["segment", "category"], "left"
    ).withColumn("share", mean_share)


def segment_dealers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 5,
    min_lines: int = 50,
    seed: int = 1,
) -> DataFrame:
    """Segment dealers by category mix so that their objectives are comparable, and save the segment profiles."""
    inputs = Inputs(spark, input_dir)
    category_mix = materialize(
        compute_category_mix(inputs.ledger, inputs.catalog, min_lines)
    )
    dealer_segments, profiles = cluster_by_category_mix(category_mix, segments, seed)
    Store(spark, output_dir).save(SEGMENT_PROFILES, profiles)
    return dealer_segments
