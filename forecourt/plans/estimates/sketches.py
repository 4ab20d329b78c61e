"""Estimate distinct counts, quantiles and frequent products with fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
    year,
)

from forecourt.functions.money import from_cents, line_value_cents
from forecourt.functions.periods import month_start
from forecourt.plans.base.catalog import with_category
from forecourt.plans.base.dealers import get_primary_regions, with_region
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

PART_SKETCHES = Table(
    "part_sketches", "region string, month_start date, lines bigint, sketch binary"
)

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
_HLL_PRECISION = 15
# Rank error within 0.04% at 99% confidence, using about 200 KB per sketch.
_KLL_CAPACITY = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch overcounts by at most this factor * number of lines / number of counters.
_OVERCOUNT_FACTOR = 3.5
_MERGE_BUCKETS = 512


def _build_group_sketches(
    sale_lines: DataFrame,
    group_cols: Sequence[str],
    sketch_agg: Column,
    merge_agg: Column,
) -> DataFrame:
    """Return ``lines`` and a ``sketch`` per group, built with ``sketch_agg`` and merged with ``merge_agg``.

    Every input partition yields a sketch per group. A large ledger produces too many for a single task to
    merge, so the aggregation runs in two stages, salted by partition ID.
    """
    salted_groups = sale_lines.withColumn(
        "lane", spark_partition_id() % _MERGE_BUCKETS
    ).groupBy(*group_cols, "lane")
    partial_sketches = salted_groups.agg(
        count("*").alias("lines"), sketch_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("lines").alias("lines"), merge_agg.alias("sketch")
    )


def _get_regional_product_lines(ledger: DataFrame, register: DataFrame) -> DataFrame:
    sale_lines = ledger.dropna(subset=["part_number", "calendardate"])
    return with_region(sale_lines, get_primary_regions(register), "dealernumber")


def build_part_sketches(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the products sold per region and month."""
    # Hash first, because the sketch would ignore an empty part number.
    sketch_agg = hll_sketch_agg(xxhash64("part_number"), _HLL_PRECISION)
    sale_lines = _get_regional_product_lines(ledger, register).select(
        "*", month_start()
    )
    return _build_group_sketches(
        sale_lines, ["region", "month_start"], sketch_agg, hll_union_agg("sketch")
    )


def estimate_distinct_parts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct parts per ``period`` (month, year, ``all``), by region and nationally (null region)."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupingSets([["region", "period"], ["period"]], "region", "period")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_parts"),
        )
    )


def estimate_line_value_quantiles(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate percentiles of line values per category and month using KLL sketches.

    The sketches store integer cents, so every estimate exactly matches a value in the data.
    """
    sketches = _build_group_sketches(
        with_category(ledger.dropna(subset=["value", "calendardate"]), catalog).select(
            "*", month_start()
        ),
        ["category", "month_start"],
        kll_sketch_agg_bigint(line_value_cents(), _KLL_CAPACITY),
        kll_merge_agg_bigint("sketch", _KLL_CAPACITY),
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", lit(list(_QUANTILES.values())))
    quantile_cols = [
        from_cents(col("cents")[i]).cast("decimal(18,2)").alias(name)
        for i, name in enumerate(_QUANTILES)
    ]
    return sketches.withColumn("cents", quantiles).select(
        "category", "month_start", "lines", *quantile_cols
    )


def find_frequent_parts(
    ledger: DataFrame,
    register: DataFrame,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the products with at least ``min_share`` of the sale lines per region and year.

    There are no false negatives. Products up to ``tolerance`` below that share may also appear, and the
    error in each count is at most ``tolerance`` times the number of lines.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("The shares must satisfy 0 < tolerance < min_share <= 1")
    max_frequent_parts = math.ceil(1 / (min_share - tolerance))
    num_counters = max(
        max_frequent_parts, math.ceil(_OVERCOUNT_FACTOR / (tolerance / 2))
    )
    sketches = _build_group_sketches(
        _get_regional_product_lines(ledger, register).withColumn(
            "sales_year", year("calendardate")
        ),
        ["region", "sales_year"],
        expr(f"approx_top_k_accumulate(part_number, {num_counters})"),
        expr(f"approx_top_k_combine(sketch, {num_counters})"),
    )
    top_parts = inline(expr(f"approx_top_k_estimate(sketch, {max_frequent_parts})"))
    return (
        sketches.select(
            "region",
            "sales_year",
            top_parts.alias("part_number", "estimated_lines"),
            "lines",
        )
        .withColumnRenamed("lines", "region_lines")
        .filter(
            col("estimated_lines") >= col("region_lines") * (min_share - tolerance / 2)
        )
    )


def approx_distinct_parts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products each region sells per month, per year and overall.

    Writes one small sketch per region and month, and merges these to produce all estimates.
    """
    inputs = Inputs(spark, input_dir)
    sketches = Store(spark, output_dir).save(
        PART_SKETCHES, build_part_sketches(inputs.ledger, inputs.register)
    )
    return estimate_distinct_parts(sketches)


def approx_line_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of sale line values per category and month."""
    inputs = Inputs(spark, input_dir)
    return estimate_line_value_quantiles(inputs.ledger, inputs.catalog)


def approx_frequent_parts(
    spark: SparkSession,
    input_dir: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find each region's most frequently sold products per year, without keeping a count for every product."""
    inputs = Inputs(spark, input_dir)
    return find_frequent_parts(inputs.ledger, inputs.register, min_share, tolerance)
