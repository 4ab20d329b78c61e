-- The ceiling lies just under the least earnings that would, as a ceiling, spend the whole budget.
WITH earnings AS (
    SELECT dealer AS dealer_number, month_start, sum(payout) AS earned
    FROM ${itemised_payout}
    GROUP BY dealer, month_start
    HAVING earned > 0
), levels AS (
    SELECT month_start, earned,
           count(*) OVER (PARTITION BY month_start ORDER BY earned DESC) AS at_or_above,
           CAST(sum(earned) OVER (PARTITION BY month_start ORDER BY earned DESC) AS DOUBLE)
               - 0.2 * CAST(sum(earned) OVER (PARTITION BY month_start) AS DOUBLE) AS left_for_them
    FROM earnings
), caps AS (
    SELECT month_start, arg_min(left_for_them / at_or_above, earned) AS payout_cap
    FROM levels
    WHERE CAST(earned AS DOUBLE) * at_or_above >= left_for_them
    GROUP BY month_start
)
SELECT dealer_number, month_start, earned, payout_cap, least(CAST(earned AS DOUBLE), payout_cap) AS capped
FROM earnings
JOIN caps USING (month_start)
