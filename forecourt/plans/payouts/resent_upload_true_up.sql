WITH sent_once AS (
    FROM sales_ledger AS line
    ANTI JOIN ${resent_upload_audit} AS resent
           ON resent.dealer = line.dealernumber AND resent.received_at = line.received_at
), old_payout AS ${itemised_payout}, new_payout AS (
    WITH sales_ledger AS (FROM sent_once) FROM ${itemised_payout}
)
SELECT * FROM ${payout_adjustments}
