WITH revised AS ${merge_objective_revisions}, old_payout AS ${itemised_payout}, new_payout AS (
    WITH dealer_objectives AS (SELECT * EXCLUDE (revision_id) FROM revised) FROM ${itemised_payout}
)
SELECT * FROM ${payout_adjustments}
