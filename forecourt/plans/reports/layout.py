"""Report formatting and publishing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last_day, lit

from forecourt.functions.periods import month_label
from forecourt.operators.attrition import logging_drops
from forecourt.programme import STANDARD, Programme
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import conform_to_schema
from forecourt.sources.workspace import resolve_output_folder, scratch_scope

# Metadata columns that identify a row's nation and reporting period. compute_period is the period length in months.
ENVELOPE_SCHEMA = "nation string, from_period date, to_period date, compute_period int"


@dataclass(frozen=True)
class Report:
    """Output schema and formatting of a report whose source rows have a ``month_start`` column."""

    name: str
    schema: str
    # Name of the column that holds the month label.
    label: str
    # SQL expressions that select the plain format (no envelope columns) from the full format.
    plain_columns: tuple[str, ...] = ()
    # Optional callable that returns the sort expressions.
    order: Callable[[], list[Column]] | None = None

    def format(
        self, df: DataFrame, programme: Programme = STANDARD, plain: bool = False
    ) -> DataFrame:
        """Convert ``df`` to the report's full or plain format."""
        envelope = {
            "nation": lit(programme.nation),
            "from_period": col("month_start"),
            "to_period": last_day("month_start"),
            "compute_period": lit(1),
            self.label: month_label("month_start"),
        }
        report = self._ordered(conform_to_schema(df.withColumns(envelope), self.schema))
        if plain and not self.plain_columns:
            raise ValueError(f"{self.name} has no plain form")
        return report.selectExpr(*self.plain_columns) if plain else report

    def publish(
        self,
        build_rows: Callable[[Inputs], DataFrame],
        inputs: Inputs,
        output_dir: str | None,
        programme: Programme = STANDARD,
        plain: bool = False,
    ) -> DataFrame:
        """Build the report from ``inputs``, write it as CSV, log the rows its joins drop, and read the output back.

        The output path is ``output_dir/<name>``, or ``output_dir/period=<months>/<name>`` for a period. Previously
        published output is not overwritten.
        """
        spark = inputs.spark
        folder = f"{inputs.period.folder_in(resolve_output_folder(spark, output_dir))}/{self.name}"
        with scratch_scope(), logging_drops(self.name):
            report = self.format(build_rows(inputs), programme, plain)
            write_csv(report, folder)
        published = read_csv(spark, folder, report.schema)
        return published if plain else self._ordered(published)

    def _ordered(self, report: DataFrame) -> DataFrame:
        return report.orderBy(*self.order()) if self.order else report
