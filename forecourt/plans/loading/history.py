"""Track dealer regions over time as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, lit, struct, when

from forecourt.plans.base.dealers import get_primary_regions
from forecourt.plans.loading.merges import ENTITY_CHANGES
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

REGION_HISTORY = Table(
    "dealer_region_history",
    "dealernumber string, region string, valid_from date, valid_to date",
)


def build_region_history(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a dealer is listed in the same region.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; a null bound is open-ended. The register
    provides the state before the first change. After a delete, a dealer has no period until its next upsert.
    """
    initial_state = get_primary_regions(register).select(
        col("dealer").alias("dealernumber"), "region", lit(True).alias("listed")
    )
    is_upsert = col("change_type") == "upsert"
    daily_changes = ENTITY_CHANGES.latest(changes, per=["effective_date"]).select(
        "dealernumber",
        when(is_upsert, col("region")).alias("region"),
        is_upsert.alias("listed"),
        col("effective_date").alias("valid_from"),
    )
    # There is at most one row per dealer and day, and the initial state sorts first.
    dealer_window = Window.partitionBy("dealernumber").orderBy(
        asc_nulls_first("valid_from")
    )
    state = struct("listed", "region")
    return (
        initial_state.unionByName(daily_changes, allowMissingColumns=True)
        .withColumn("unchanged", state.eqNullSafe(lag(state).over(dealer_window)))
        .filter(~col("unchanged"))
        .withColumn("valid_to", lead("valid_from").over(dealer_window))
        .filter("listed")
        .select("dealernumber", "region", "valid_from", "valid_to")
    )


def dealer_region_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each dealer's region history, so that sales can be attributed to the region as of the sale date."""
    inputs = Inputs(spark, input_dir)
    history_df = build_region_history(inputs.register, inputs.read("entity_changes"))
    return Store(spark, output_dir).save(REGION_HISTORY, history_df)
