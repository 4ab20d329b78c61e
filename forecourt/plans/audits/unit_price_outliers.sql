WITH priced AS (
    SELECT dealernumber, part_number, calendardate, value, units,
           CAST(0.01 * CAST((CAST(CAST(value AS DECIMAL(28, 2)) * 200 AS HUGEINT) // units + 1) // 2 AS DECIMAL(28, 0))
                AS DECIMAL(18, 2)) AS unit_price
    FROM sales_ledger
    WHERE part_number IS NOT NULL AND calendardate IS NOT NULL AND value > 0 AND units > 0
), usual AS (
    SELECT part_number, year(calendardate) AS sales_year,
           list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price, count(*) AS group_lines
    FROM priced
    GROUP BY ALL
)
SELECT priced.*, median_price, group_lines
FROM priced
JOIN usual ON usual.part_number = priced.part_number AND sales_year = year(calendardate)
WHERE group_lines >= 5
  AND greatest(unit_price, median_price) > 5 * CAST(least(unit_price, median_price) AS DECIMAL(28, 2))
