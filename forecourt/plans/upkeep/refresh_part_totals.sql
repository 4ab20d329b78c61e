SELECT dealer, part_number, month_start, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(units) AS BIGINT) AS total_units
FROM ${dated_lines}
GROUP BY ALL
