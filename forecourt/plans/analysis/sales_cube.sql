WITH described AS (
    SELECT coalesce(region, 'unknown') AS region, coalesce(category, 'unknown') AS category,
           coalesce(strftime(calendardate, '%Y-%m'), 'unknown') AS sales_month, dealer, value, units
    FROM ${dated_lines}
    LEFT JOIN ${home_regions} USING (dealer)
    LEFT JOIN ${consolidate_catalog} USING (part_number)
)
SELECT region, category, sales_month, count(*) AS lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(units) AS BIGINT) AS total_units, count(DISTINCT dealer) AS dealers
FROM described
GROUP BY CUBE (region, category, sales_month)
HAVING lines > 0
