WITH receipts AS (
    SELECT DISTINCT record_id, dense_rank() OVER (ORDER BY date_trunc('month', received_at)) AS run_number
    FROM sales_extract
), all_lines AS (
    SELECT 0 AS run_number, dealernumber, calendardate, value, units FROM sales_ledger
    UNION ALL
    SELECT run_number, dealernumber, calendardate, value, units
    FROM ${load_sales_extract} JOIN receipts USING (record_id)
    WHERE status = 'loaded'
), added AS (
    SELECT CAST(run_number AS INT) AS run_number, dealernumber AS dealer,
        CAST(date_trunc('month', calendardate) AS DATE) AS month_start, count(*) AS new_lines, sum(value) AS value,
        sum(units) AS units
    FROM all_lines
    GROUP BY ALL
)
SELECT run_number, dealer, month_start, new_lines, CAST(sum(new_lines) OVER so_far AS BIGINT) AS lines,
    CAST(sum(value) OVER so_far AS DECIMAL(28, 2)) AS total_sales, CAST(sum(units) OVER so_far AS BIGINT) AS total_units
FROM added
WINDOW so_far AS (PARTITION BY dealer, month_start ORDER BY run_number)
