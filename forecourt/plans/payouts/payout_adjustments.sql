-- The dealer-months whose payout differs between the itemised rows `old_payout` and `new_payout`.
SELECT dealer AS dealer_number, month_start, coalesce(sum(was), 0) AS paid, coalesce(sum(becomes), 0) AS due,
       due - paid AS adjustment
FROM (
    SELECT dealer, month_start, payout AS was FROM old_payout
    UNION ALL BY NAME
    SELECT dealer, month_start, payout AS becomes FROM new_payout
)
GROUP BY dealer, month_start
HAVING paid <> due
