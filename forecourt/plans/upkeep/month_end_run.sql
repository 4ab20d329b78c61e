WITH all_lines AS (
    SELECT dealernumber, part_number, calendardate, value, units, false AS is_new FROM sales_ledger
    UNION ALL
    SELECT dealernumber, part_number, calendardate, value, units, true FROM ${load_sales_extract} WHERE status = 'loaded'
), merged AS ${merge_entity_changes}, revised AS ${merge_objective_revisions}, paid AS (
    WITH sales_ledger AS (FROM all_lines), dealer_entity AS (FROM merged),
        dealer_objectives AS (SELECT * EXCLUDE (revision_id) FROM revised)
    SELECT dealer, month_start, count(*) AS payout_rows, max(dealer_region) AS dealer_region, sum(payout) AS total_incentive
    FROM ${itemised_payout}
    GROUP BY ALL
), sold AS (
    SELECT dealernumber AS dealer, CAST(date_trunc('month', calendardate) AS DATE) AS month_start, count(*) AS lines,
        count(*) FILTER (is_new) AS new_lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales
    FROM all_lines
    GROUP BY ALL
)
SELECT sold.*, coalesce(payout_rows, 0) AS payout_rows, dealer_region, total_incentive
FROM sold LEFT JOIN paid USING (dealer, month_start)
