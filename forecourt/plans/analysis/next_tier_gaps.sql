-- Tries the cents around all three thresholds and keeps the least that gives a higher tier.
WITH today AS (
    SELECT dealer, month_start, goal, sales AS booked,
           ${tier_of_sales} AS tier_level, ${commission_on_sales} AS earned
    FROM (SELECT *, coalesce(non_tire_sales, 0) AS sales
          FROM ${sales_targets} LEFT JOIN ${dealer_month_split} USING (dealer, month_start))
), trials AS (
    SELECT *, CAST(round(threshold, 2) + unnest([0.00, 0.01]) AS DECIMAL(28, 2)) AS sales
    FROM (SELECT *, goal * unnest([0.90, 1.00, 1.25]) AS threshold FROM today)
)
SELECT DISTINCT ON (dealer, month_start)
       dealer, month_start, booked AS non_tire_sales, tier_level, ${tier_of_sales} AS next_tier,
       CAST(sales - booked AS DECIMAL(28, 2)) AS sales_gap, ${commission_on_sales} - earned AS extra_incentive
FROM trials
WHERE next_tier > tier_level
ORDER BY sales
