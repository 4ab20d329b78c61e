WITH in_periods AS (
    SELECT coalesce(region, 'unknown') AS region, value,
           CAST(date_trunc('week', calendardate) AS DATE) - unnest([0, 7, 14, 21]) AS from_period
    FROM ${dated_lines}
    LEFT JOIN ${home_regions} USING (dealer)
    WHERE calendardate IS NOT NULL
)
SELECT region, from_period, from_period + 27 AS to_period, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales
FROM in_periods
GROUP BY region, from_period
