SELECT ['region_month', 'region', 'month', 'nation'][grouping(dealer_region, month_start) + 1] AS level,
       dealer_region, month_start, count(*) AS payout_rows, count(*) - count(payout) AS null_payouts,
       count(DISTINCT dealer) AS dealers, sum(payout) AS total_incentive
FROM ${itemised_payout}
GROUP BY CUBE (dealer_region, month_start)
HAVING count(*) > 0
