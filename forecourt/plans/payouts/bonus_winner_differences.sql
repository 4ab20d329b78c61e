WITH paid AS ${itemised_payout}, in_report (bonus, dealer, month_start) AS (
    SELECT 'top_dealer', dealer_number, from_period FROM ${top_dealer_bonus_report}
    UNION SELECT 'top_tire', dealer, from_period FROM ${top_tire_bonus_report}
), in_pay (bonus, dealer, month_start) AS (
    SELECT 'top_dealer', dealer, month_start FROM paid WHERE sales_place <= 5
    UNION SELECT 'top_tire', dealer, month_start FROM paid WHERE tire_place <= 10
), one_sided AS (
    SELECT *, 'report_only' AS won_in FROM (FROM in_report EXCEPT FROM in_pay)
    UNION ALL SELECT *, 'payout_only' FROM (FROM in_pay EXCEPT FROM in_report)
)
SELECT *, EXISTS (FROM paid WHERE paid.dealer = w.dealer AND paid.month_start = w.month_start) AS in_payout
FROM one_sided AS w
WHERE dealer IS NOT NULL AND month_start IS NOT NULL
