WITH tiers AS (
    SELECT dealer, from_period, max(tier_level) AS tier FROM ${parts_tier_report} GROUP BY ALL
), moves AS (
    FROM (SELECT dealer, CAST(from_period + INTERVAL 1 MONTH AS DATE) AS month_start, tier AS was FROM tiers)
    FULL JOIN (SELECT dealer, from_period AS month_start, tier AS becomes FROM tiers) USING (dealer, month_start)
), counted AS (
    SELECT month_start, coalesce(was, 'None') AS from_tier, coalesce(becomes, 'None') AS to_tier, count(*) AS dealers
    FROM moves
    WHERE month_start > (SELECT min(from_period) FROM tiers) AND month_start <= (SELECT max(from_period) FROM tiers)
    GROUP BY ALL
)
SELECT *, dealers / sum(dealers) OVER (PARTITION BY month_start, from_tier) AS share FROM counted
