"""Apply a change data capture (CDC) feed of upserts and deletes to a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n_rows


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed whose rows have all columns of the target table plus a ``change_type`` of ``upsert`` or ``delete``.

    For each key, the change with the latest ``time`` is applied, with ties broken by the highest
    ``sequence``. Out-of-order and duplicate deliveries therefore don't affect the result.
    """

    keys: tuple[str, ...]
    time: str
    sequence: str

    def is_valid(self) -> Column:
        """Return whether a change has a known type and non-null key and time columns. Never null."""
        not_null_checks = [
            col(name).isNotNull() for name in (*self.keys, self.time, "change_type")
        ]
        return reduce(and_, not_null_checks) & col("change_type").isin(
            "upsert", "delete"
        )

    def latest(self, changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the latest valid change for each key, or for each combination of key and ``per`` columns."""
        newest_first = [desc(self.time), desc(self.sequence)]
        return get_top_n_rows(
            changes.filter(self.is_valid()), [*self.keys, *per], newest_first, 1
        ).drop("place")

    def apply(self, table: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Apply one change per key to ``table`` and add the ``sequence`` column, which is null on unchanged rows.

        A change replaces or deletes all rows with its key.
        """
        unchanged = lookup_join(
            table, latest_changes.select(*self.keys), self.keys, "left_anti"
        )
        upserts = latest_changes.filter(col("change_type") == "upsert").select(
            *table.columns, self.sequence
        )
        return unchanged.unionByName(upserts, allowMissingColumns=True)

    def merge(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Deduplicate ``changes`` to the latest valid change per key and apply them to ``table``."""
        return self.apply(table, self.latest(changes))
