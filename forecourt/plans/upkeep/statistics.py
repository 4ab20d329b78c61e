"""Table statistics for Spark's cost-based optimizer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files
from forecourt.sources.catalog import create_database, describe_table
from forecourt.sources.inputs import Inputs, read_options
from forecourt.sources.schemas import SCHEMAS

ANALYSED_TABLES = (
    "sales_ledger",
    "part_catalog",
    "dealer_objectives",
    "dealer_penetration",
)
STATISTICS_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint"


def register_table(inputs: Inputs, table: str, database: str) -> None:
    """Register an input's files as the external table ``database.table``. No data is copied."""
    spark = inputs.spark
    qualified_name = f"{database}.{table}"
    path, file_format = inputs.find(table)
    path = files.qualify_path(spark, path)
    if not spark.catalog.tableExists(qualified_name):
        schema = StructType.fromDDL(SCHEMAS[table])
        spark.catalog.createTable(
            qualified_name, path, file_format, schema, **read_options(file_format)
        )
        return
    metadata = describe_table(spark, qualified_name)
    if (metadata["Type"], metadata.get("Provider")) != ("EXTERNAL", file_format):
        raise ValueError(
            f"{qualified_name} is not an external table of {file_format} files; choose another database"
        )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {{path}}", path=path)
    spark.catalog.refreshTable(qualified_name)


def analyse_table(spark: SparkSession, database: str, table: str) -> list[tuple]:
    """Compute a table's statistics in one scan, store them in the catalog and return them per column."""
    name = f"{database}.{table}"
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    # The value has the form "8972062 bytes, 992972 rows".
    row_count = int(describe_table(spark, name)["Statistics"].split()[-2])
    column_stats = {
        column: describe_table(spark, f"{name} `{column}`")
        for column in spark.table(name).columns
    }
    return [
        (
            table,
            column,
            row_count,
            int(stats["num_nulls"]),
            int(stats["distinct_count"]),
        )
        for column, stats in column_stats.items()
    ]


def refresh_table_statistics(
    spark: SparkSession, input_dir: str, *, database: str = "forecourt"
) -> DataFrame:
    """Register the inputs as catalog tables, then refresh and return statistics for the four large ones.

    Jobs run with ``catalog:<database>`` as their input then read these tables, and with ``spark.sql.cbo.enabled``
    Spark uses the statistics to plan their joins. Distinct counts are estimates.
    """
    inputs = Inputs(spark, input_dir)
    if not inputs.database:
        create_database(spark, database)
        for table in SCHEMAS:
            if table in ANALYSED_TABLES or inputs.has(table):
                register_table(inputs, table, database)
    database = inputs.database or database
    statistics = [
        row
        for table in ANALYSED_TABLES
        for row in analyse_table(spark, database, table)
    ]
    return spark.createDataFrame(statistics, STATISTICS_SCHEMA)
