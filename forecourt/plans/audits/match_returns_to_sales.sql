WITH sale_days AS (
    SELECT dealernumber, part_number, calendardate AS sale_date, CAST(sum(units) AS BIGINT) AS sold_units
    FROM sales_ledger
    WHERE units > 0
    GROUP BY ALL
), traced AS (
    SELECT dealernumber, part_number, calendardate, value, units,
           (SELECT max(sale_date) FROM sale_days AS sale
            WHERE sale.dealernumber = back.dealernumber AND sale.part_number = back.part_number
              AND sale.sale_date BETWEEN back.calendardate - 90 AND back.calendardate) AS sale_date
    FROM sales_ledger AS back
    WHERE units < 0
)
SELECT traced.*, sold_units, last_day(traced.sale_date) < calendardate AS crosses_month
FROM traced
LEFT JOIN sale_days USING (dealernumber, part_number, sale_date)
