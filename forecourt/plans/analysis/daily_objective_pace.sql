WITH days AS (
    SELECT *, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS calendardate
    FROM ${sales_targets}
), sold AS (
    SELECT dealer, calendardate, sum(value) AS amount FROM ${catalog_matches} WHERE NOT tire GROUP BY ALL
), progress AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY dealer, month_start ORDER BY calendardate) AS sales
    FROM days
    LEFT JOIN sold USING (dealer, calendardate)
)
SELECT dealer, calendardate, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS day_sales,
       CAST(sales AS DECIMAL(28, 2)) AS month_to_date, ${tier_of_sales} AS tier_level,
       CAST(sales AS DOUBLE) / CAST(goal AS DOUBLE) * day(last_day(calendardate)) / day(calendardate)
           AS projected_attainment
FROM progress
