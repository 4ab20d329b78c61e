WITH progress AS (
    SELECT dealer, month_start, received_at, goal,
           sum(value) OVER (PARTITION BY dealer, month_start ORDER BY received_at) AS sales,
           unnest(['Tier 2', 'Tier 3', 'Tier 4']) AS tier_level
    FROM (FROM ${catalog_matches} WHERE NOT tire AND value IS NOT NULL)
    JOIN ${sales_targets} USING (dealer, month_start)
)
SELECT dealer, month_start, tier_level, min(received_at) AS reached_at,
       CAST(first(sales ORDER BY received_at) AS DECIMAL(28, 2)) AS sales_then
FROM progress
WHERE ${tier_of_sales} >= tier_level
GROUP BY dealer, month_start, tier_level
