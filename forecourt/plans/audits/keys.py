"""Audits for null, duplicate and orphaned keys, which silently drop or double-count amounts in joins."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    ltrim,
    struct,
    trim,
    when,
)

from forecourt.operators.joins import lookup_join, with_membership_flag
from forecourt.plans.base.dealers import get_dealer_listings
from forecourt.plans.base.sales import line_total_aggregates, prepare_sale_lines
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table

KEY_FINDINGS = Table(
    "key_findings",
    "table_name string, check_name string, dealer string, part_number string, calendardate date, "
    "month string, failed_rows bigint",
)

# Maps each foreign key check to its (column, parent table).
_FOREIGN_KEYS = {
    "unknown_dealer": ("dealer", "dealer_entity"),
    "unknown_part": ("part_number", "part_catalog"),
}


@dataclass(frozen=True)
class KeyConstraints:
    key: tuple[str, ...]
    unique: bool = True
    foreign_keys: tuple[str, ...] = ()

    @property
    def checks(self) -> list[str]:
        return [
            "null_key",
            *(["repeated_key", "conflicting_key"] if self.unique else []),
            *self.foreign_keys,
        ]


KEY_CONSTRAINTS = {
    "sales_ledger": KeyConstraints(
        ("dealer", "part_number", "calendardate"),
        unique=False,
        foreign_keys=("unknown_dealer", "unknown_part"),
    ),
    "part_catalog": KeyConstraints(("part_number",)),
    "dealer_entity": KeyConstraints(("dealer",)),
    "dealer_objectives": KeyConstraints(
        ("dealer", "month"), foreign_keys=("unknown_dealer",)
    ),
    "dealer_penetration": KeyConstraints(
        ("dealer", "month"), foreign_keys=("unknown_dealer",)
    ),
}


def normalize_dealer_keys(inputs: Inputs) -> dict[str, DataFrame]:
    """Read the five input tables, normalizing the dealer key to the ``dealer`` column that the payout joins on."""
    tables = {
        name: inputs.read(name).withColumnRenamed("dealernumber", "dealer")
        for name in KEY_CONSTRAINTS
    }
    tables["dealer_penetration"] = tables["dealer_penetration"].withColumn(
        "dealer", trim("dealer")
    )
    return tables


def find_key_violations(tables: dict[str, DataFrame], table_name: str) -> DataFrame:
    """Return the keys in one table that fail a check, with their ``failed_rows`` counts, using a single scan."""
    constraints = KEY_CONSTRAINTS[table_name]
    df = tables[table_name]
    has_null = reduce(or_, map(isnull, constraints.key))
    # Maps each check to its (failure condition, key columns to report).
    checks = {"null_key": (has_null, constraints.key)}
    if constraints.unique:
        row_counts = df.groupBy(*df.columns).count()
        df = row_counts.groupBy(*constraints.key).agg(
            F.sum("count").alias("rows"), count("*").alias("versions")
        )
        checks["repeated_key"] = (~has_null & (col("rows") > 1), constraints.key)
        checks["conflicting_key"] = (~has_null & (col("versions") > 1), constraints.key)
    else:
        df = df.withColumn("rows", lit(1))
    for check in constraints.foreign_keys:
        column, parent_table = _FOREIGN_KEYS[check]
        df = with_membership_flag(df, f"known_{column}", tables[parent_table], [column])
        checks[check] = (col(column).isNotNull() & ~col(f"known_{column}"), (column,))

    findings = []
    for check, (condition, key_columns) in checks.items():
        key_values = [
            when(lit(column in key_columns), col(column)).alias(column)
            for column in constraints.key
        ]
        findings.append(struct(when(condition, check).alias("check_name"), *key_values))
    return (
        df.filter(reduce(or_, (condition for condition, _ in checks.values())))
        .select("rows", inline(array(*findings)))
        .filter(col("check_name").isNotNull())
        .groupBy(lit(table_name).alias("table_name"), "check_name", *constraints.key)
        .agg(F.sum("rows").alias("failed_rows"))
    )


def summarise_findings(tables: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Return failed and total row counts per table and check, including checks with no failures."""
    check_dfs = [
        df.agg(count("*").alias("total_rows")).select(
            lit(name).alias("table_name"),
            explode(lit(KEY_CONSTRAINTS[name].checks)).alias("check_name"),
            "total_rows",
        )
        for name, df in tables.items()
    ]
    failure_counts = findings.groupBy("table_name", "check_name").agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    summary = reduce(DataFrame.union, check_dfs).join(
        failure_counts, ["table_name", "check_name"], "left"
    )
    return summary.fillna({"failed_rows": 0}).select(
        "table_name", "check_name", "failed_rows", "total_rows"
    )


def find_unknown_dealer_sales(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate sales by unregistered dealer, suggesting a registered dealer number that differs only in padding."""
    known_dealers = get_dealer_listings(register).select("dealer").distinct()
    unmatched_sales = (
        prepare_sale_lines(ledger)
        .filter(col("dealer").isNotNull())
        .groupBy("dealer")
        .agg(*line_total_aggregates(), F.max("calendardate").alias("last_sale"))
        .join(known_dealers, "dealer", "left_anti")
    )
    join_key = ltrim(trim("dealer"), lit("0")).alias("unpadded")
    suggestions = known_dealers.groupBy(join_key).agg(
        F.min("dealer").alias("suggested_dealer")
    )
    return lookup_join(
        unmatched_sales.select("*", join_key), suggestions, ["unpadded"], "left"
    ).drop("unpadded")


def unknown_dealer_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """List sales that earn no incentive because their dealer number is not registered, with a suggested match."""
    inputs = Inputs(spark, input_dir)
    return find_unknown_dealer_sales(inputs.ledger, inputs.register)


def input_key_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the keys of the five input tables before a payout, save the violations and count them per check."""
    tables = normalize_dealer_keys(Inputs(spark, input_dir))
    violation_dfs = [find_key_violations(tables, name) for name in tables]
    findings = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
    )
    return summarise_findings(
        tables, Store(spark, output_dir).save(KEY_FINDINGS, findings)
    )
