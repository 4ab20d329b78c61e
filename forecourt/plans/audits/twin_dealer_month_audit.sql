WITH months AS (
    SELECT dealer, month_start, count(*) AS lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales,
           list_sort(list(struct_pack(part_number, calendardate, value, units))) AS content
    FROM ${dated_lines}
    WHERE dealer IS NOT NULL AND month_start IS NOT NULL
    GROUP BY dealer, month_start
)
SELECT dealer, month_start, min(dealer) OVER (PARTITION BY content) AS twin_dealer, lines, total_sales
FROM months
QUALIFY dealer > twin_dealer
