"""Declared schemas of the input tables. In any of them, keys may be duplicated, orphaned or null."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_REGISTER_SCHEMA = (
    "dealernumber string, dealername string, region string, terminationdate date"
)
_OBJECTIVES_SCHEMA = (
    "dealer string, month string, sales_obj string, "
    "tires_tier_1_obj string, tires_tier_2_obj string, tires_tier_3_obj string"
)

SCHEMAS = {
    "sales_ledger": (
        "dealernumber string, part_number string, calendardate date, value decimal(18,2), units int, "
        "received_at timestamp_ntz"
    ),
    "part_catalog": (
        "part_number string, part_category_2 string, part_description string, superseded_by string"
    ),
    "dealer_entity": _REGISTER_SCHEMA,
    "dealer_objectives": _OBJECTIVES_SCHEMA,
    "dealer_penetration": "dealer string, month string, penetration string",
    "sales_extract": "record_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
    "entity_changes": f"change_id bigint, effective_date date, change_type string, {_REGISTER_SCHEMA}",
    "objective_revisions": f"revision_id bigint, revised_at timestamp_ntz, change_type string, {_OBJECTIVES_SCHEMA}",
}

# The five tables that a payout is computed from.
PAYOUT_INPUTS = (
    "sales_ledger",
    "part_catalog",
    "dealer_entity",
    "dealer_objectives",
    "dealer_penetration",
)
# Payout input columns that no report uses, so a deployment may omit them.
OPTIONAL_COLUMNS = {
    "sales_ledger": ("received_at",),
    "part_catalog": ("part_description", "superseded_by"),
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema in order and cast them to their declared types."""
    fields = StructType.fromDDL(schema).fields
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )
