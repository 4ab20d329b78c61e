SELECT dealer AS dealer_number, month_start, count(*) AS payout_rows, sum(payout) AS accrued
FROM ${itemised_payout}
GROUP BY dealer, month_start
