WITH on_time AS (
    FROM sales_ledger WHERE received_at < date_trunc('month', calendardate) + INTERVAL '1 month 10 days'
), old_payout AS (
    WITH sales_ledger AS (FROM on_time) FROM ${itemised_payout}
), new_payout AS ${itemised_payout}
SELECT * FROM ${payout_adjustments}
