"""Stratified sampling of sale lines for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from forecourt.functions.periods import month_start
from forecourt.operators.sampling import sample_stratified
from forecourt.sources.inputs import Inputs


def sample_lines(ledger: DataFrame, lines: int = 5, seed: int = 1) -> DataFrame:
    """Draw a random sample stratified by dealer and month. ``weight`` is the number of lines each row represents."""
    sample_df = sample_stratified(
        ledger.select("*", month_start()), ["dealernumber", "month_start"], lines, seed
    )
    stratum_size = col("stratum_lines")
    weight = stratum_size / least(stratum_size, lit(lines))
    return sample_df.withColumnRenamed("stratum_rows", "stratum_lines").withColumn(
        "weight", weight
    )


def audit_sample(
    spark: SparkSession, input_dir: str, *, lines: int = 5, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of sale lines (five by default) per dealer and month, weighted to estimate totals."""
    return sample_lines(Inputs(spark, input_dir).ledger, lines, seed)
