-- The ledger's lines with their dealer and month.
SELECT *, dealernumber AS dealer, CAST(date_trunc('month', calendardate) AS DATE) AS month_start
FROM sales_ledger
