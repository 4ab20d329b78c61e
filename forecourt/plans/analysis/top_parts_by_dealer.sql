WITH products AS (
    SELECT dealernumber AS dealer, CAST(year(calendardate) AS INTEGER) AS sales_year, part_number,
           CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales
    FROM sales_ledger
    WHERE dealernumber IS NOT NULL AND part_number IS NOT NULL AND calendardate IS NOT NULL
    GROUP BY ALL
    HAVING total_sales > 0
)
SELECT dealer, sales_year,
       CAST(row_number() OVER (PARTITION BY dealer, sales_year ORDER BY total_sales DESC, part_number) AS INTEGER)
           AS sales_rank,
       part_number, total_sales,
       CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY dealer, sales_year) AS DOUBLE) AS share
FROM products
QUALIFY sales_rank <= 10
