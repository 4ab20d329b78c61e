WITH merged AS ${merge_entity_changes}, old_payout AS ${itemised_payout}, new_payout AS (
    WITH dealer_entity AS (FROM merged) FROM ${itemised_payout}
)
SELECT * FROM ${payout_adjustments}
