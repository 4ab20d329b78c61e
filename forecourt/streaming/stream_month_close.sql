SELECT dealer, month_start,
       count(*) FILTER (NOT late) AS on_time_lines,
       CAST(coalesce(sum(value) FILTER (NOT late), 0) AS DECIMAL(28, 2)) AS on_time_sales,
       count(*) FILTER (late) AS late_lines,
       CAST(coalesce(sum(value) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_sales
FROM (SELECT *, received_at >= month_start + INTERVAL '1 month 10 days' AS late FROM ${dated_lines})
WHERE month_start IS NOT NULL
GROUP BY dealer, month_start
