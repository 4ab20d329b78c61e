"""Helpers for databases and table metadata in the Spark catalog."""

from pyspark.sql import SparkSession

from forecourt.sources.workspace import get_shared_folder


def create_database(spark: SparkSession, database: str) -> None:
    """Create a database for external tables and views if it doesn't exist."""
    location = f"{get_shared_folder(spark)}/forecourt-catalog/{database}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{home}}", home=location
    )


def describe_table(spark: SparkSession, target: str) -> dict[str, str]:
    """Return the catalog metadata for a table, or for one of its columns or partitions."""
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    }


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the properties of a table or view, or an empty dict if it doesn't exist."""
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if spark.catalog.tableExists(table)
        else {}
    )
