WITH uploads AS (
    SELECT dealernumber AS dealer, received_at, count(*) AS lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales,
           list_sort(list(struct_pack(part_number, calendardate, value, units))) AS content
    FROM sales_ledger
    WHERE dealernumber IS NOT NULL
    GROUP BY dealernumber, received_at
)
SELECT dealer, received_at, min(received_at) OVER (PARTITION BY dealer, content) AS first_received_at,
       lines, total_sales
FROM uploads
QUALIFY received_at > first_received_at
