WITH sums AS (
    SELECT part_number, month_start, CAST(sum(value) AS DECIMAL(28, 2)) AS sales
    FROM ${dated_lines}
    WHERE value IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT part_number, later.month_start, coalesce(category, 'unknown') AS category,
           later.sales AS total_sales, earlier.sales AS prior_sales
    FROM sums AS later
    JOIN sums AS earlier USING (part_number)
    LEFT JOIN ${consolidate_catalog} USING (part_number)
    WHERE date_diff('month', earlier.month_start, later.month_start) = 12
), rates AS (
    SELECT *,
           coalesce(CAST(total_sales - prior_sales AS DOUBLE) / CAST(nullif(prior_sales, 0) AS DOUBLE) + 0, 0)
               AS part_yoy,
           coalesce(CAST(sum(total_sales - prior_sales) OVER alike AS DOUBLE)
                    / CAST(nullif(sum(prior_sales) OVER alike, 0) AS DOUBLE) + 0, 0) AS category_yoy
    FROM pairs
    WINDOW alike AS (PARTITION BY category, month_start)
)
SELECT *, coalesce(part_yoy / nullif(category_yoy, 0) + 0, 0) AS growth_index FROM rates
