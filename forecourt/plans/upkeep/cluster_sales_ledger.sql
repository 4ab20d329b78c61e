SELECT dealernumber, month_start, count(*) AS lines, min(calendardate) AS first_date, max(calendardate) AS last_date,
       CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(units) AS BIGINT) AS total_units
FROM ${dated_lines}
GROUP BY ALL
