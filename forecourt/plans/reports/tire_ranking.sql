-- Each month's ten best tire sellers.
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY sum(units) DESC NULLS FIRST, dealer NULLS LAST)
            AS INTEGER) AS tires_rank,
       dealer, CAST(sum(units) AS BIGINT) AS total_units_sold
FROM ${catalog_matches}
WHERE tire
GROUP BY month_start, dealer
QUALIFY tires_rank <= 10
