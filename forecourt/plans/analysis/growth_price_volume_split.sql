WITH sold AS (
    SELECT dealernumber AS dealer, part_number, year(calendardate) AS y, sum(value) AS v, sum(units) AS u
    FROM sales_ledger
    WHERE COLUMNS(* EXCLUDE (received_at)) IS NOT NULL
    GROUP BY ALL
    HAVING v > 0 AND u > 0
), products AS (
    SELECT *, 0.01 * CAST(sign(u1 - u0) * ((CAST(v0 * 200 AS HUGEINT) * abs(u1 - u0) // u0 + 1) // 2)
                          AS DECIMAL(30, 0)) AS volume
    FROM (SELECT dealer, part_number, y + 1 AS y, v AS v0, u AS u0 FROM sold)
    FULL JOIN (SELECT dealer, part_number, y, v AS v1, u AS u1 FROM sold) USING (dealer, part_number, y)
)
SELECT dealer, CAST(y AS INTEGER) AS sales_year,
       CAST(sum(v0) AS DECIMAL(28, 2)) AS prior_sales, CAST(sum(v1) AS DECIMAL(28, 2)) AS total_sales,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(28, 2)) AS volume_effect,
       CAST(coalesce(sum(v1 - v0 - volume), 0) AS DECIMAL(28, 2)) AS price_effect,
       CAST(sum(if(v0 IS NULL, v1, 0)) AS DECIMAL(28, 2)) AS new_effect,
       CAST(sum(if(v1 IS NULL, -v0, 0)) AS DECIMAL(28, 2)) AS dropped_effect
FROM products
GROUP BY dealer, y
HAVING prior_sales IS NOT NULL AND total_sales IS NOT NULL
