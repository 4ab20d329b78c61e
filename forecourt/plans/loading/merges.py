"""Merge change feeds into the dealer register and the objectives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.changes import ChangeFeed
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import Store, Table

ENTITY_CHANGES = ChangeFeed(
    keys=("dealernumber",), time="effective_date", sequence="change_id"
)
OBJECTIVE_REVISIONS = ChangeFeed(
    keys=("dealer", "month"), time="revised_at", sequence="revision_id"
)


@dataclass(frozen=True)
class MergedTable:
    """A persisted table that is updated in batches from a change feed."""

    feed: ChangeFeed
    merged: Table
    # The latest change per key. Deletes are kept as tombstones so that a late, older upsert cannot undo them.
    latest: Table
    rejected: Table

    def apply_batch(
        self,
        store: Store,
        base_df: DataFrame,
        changes: DataFrame,
        input_fingerprint: str = "",
    ) -> DataFrame:
        """Apply this batch and all earlier changes to ``base_df``, then write and return the merged table.

        ``input_fingerprint`` identifies the state of both inputs. If it is set and matches the previous
        batch's, the merge is skipped.
        """
        if (
            input_fingerprint
            and store.snapshot().notes.get(self.merged.name) == input_fingerprint
        ):
            return store.read(self.merged)
        with store.update() as update:
            update.notes[self.merged.name] = input_fingerprint
            invalid_df = changes.filter(~self.feed.is_valid())
            update.replace(
                self.rejected,
                update.read(self.rejected).unionByName(invalid_df).distinct(),
            )
            update.replace(
                self.latest,
                self.feed.latest(update.read(self.latest).unionByName(changes)),
            )
            update.replace(
                self.merged, self.feed.apply(base_df, update.read(self.latest))
            )
        return update.read(self.merged)


MERGED_REGISTER = MergedTable(
    ENTITY_CHANGES,
    merged=Table("merged_register", f"{SCHEMAS['dealer_entity']}, change_id bigint"),
    latest=Table("latest_entity_changes", SCHEMAS["entity_changes"]),
    rejected=Table("rejected_entity_changes", SCHEMAS["entity_changes"]),
)
MERGED_OBJECTIVES = MergedTable(
    OBJECTIVE_REVISIONS,
    merged=Table(
        "merged_objectives", f"{SCHEMAS['dealer_objectives']}, revision_id bigint"
    ),
    latest=Table("latest_objective_revisions", SCHEMAS["objective_revisions"]),
    rejected=Table("rejected_objective_revisions", SCHEMAS["objective_revisions"]),
)


def merge_entity_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge openings, region changes, renames, terminations and deletes into the dealer register and write it."""
    inputs = Inputs(spark, input_dir)
    return MERGED_REGISTER.apply_batch(
        Store(spark, output_dir), inputs.register, inputs.read("entity_changes")
    )


def merge_objective_revisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revised and withdrawn monthly objectives into the objectives table and write it.

    Revisions accumulate across runs that share an ``output_dir``.
    """
    inputs = Inputs(spark, input_dir)
    revisions = inputs.read("objective_revisions")
    return MERGED_OBJECTIVES.apply_batch(
        Store(spark, output_dir), inputs.objectives, revisions
    )
