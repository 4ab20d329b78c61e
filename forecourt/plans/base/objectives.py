"""Parse and validate monthly objectives, which arrive as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.parsing import parse_number, raise_if_malformed
from forecourt.functions.periods import parse_year_month

# Map each parsed objective column to its source string column.
SALES_OBJECTIVE = {"objective": "sales_obj"}
TIRE_OBJECTIVES = {
    f"tire_objective_{tier}": f"tires_tier_{tier}_obj" for tier in (1, 2, 3)
}
ALL_OBJECTIVES = SALES_OBJECTIVE | TIRE_OBJECTIVES


def with_month_start(objectives: DataFrame) -> DataFrame:
    """Replace ``month`` with ``month_start``. A malformed month becomes null and so matches no sales."""
    return objectives.withColumn("month_start", parse_year_month("month")).drop("month")


def with_parsed_objectives(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Add the objectives in ``column_map`` as numeric columns, null where the source is missing or malformed."""
    return df.withColumns(
        {
            parsed_col: parse_number(raw_col)
            for parsed_col, raw_col in column_map.items()
        }
    )


def with_validated_objectives(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Add the objectives in ``column_map`` as numeric columns that raise on evaluation if any is malformed.

    Apply this after joining objectives to sales, so that rows that affect no payout cannot fail the job.
    """
    validated_cols = {
        parsed_col: raise_if_malformed(col(parsed_col), column_map)
        for parsed_col in column_map
    }
    return with_parsed_objectives(df, column_map).withColumns(validated_cols)


def get_sales_targets(objectives: DataFrame) -> DataFrame:
    """Return the maximum valid, positive ``objective`` per dealer and month, for progress tracking."""
    return (
        with_parsed_objectives(with_month_start(objectives), SALES_OBJECTIVE)
        .groupBy("dealer", "month_start")
        .agg(F.max("objective").alias("objective"))
        .filter(
            col("dealer").isNotNull()
            & col("month_start").isNotNull()
            & (col("objective") > 0)
        )
    )
