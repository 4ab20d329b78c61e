WITH ranked AS (
    SELECT part_number, sum(value) AS own, row_number() OVER best_first AS sales_rank,
           sum(sum(value)) OVER best_first AS through, sum(sum(value)) OVER () AS whole
    FROM sales_ledger
    WHERE part_number IS NOT NULL
    GROUP BY part_number
    HAVING sum(value) > 0
    WINDOW best_first AS (ORDER BY sum(value) DESC, part_number)
)
SELECT part_number, CAST(own AS DECIMAL(28, 2)) AS total_sales, sales_rank,
       CAST(through AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN through - own < 0.80 * whole THEN 'A' WHEN through - own < 0.95 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
