WITH categorised AS (SELECT part_number FROM part_catalog WHERE part_category_2 IS NOT NULL)
SELECT part_number,
       if(part_number IN (SELECT part_number FROM part_catalog), 'null_category', 'unlisted') AS reason,
       count(*) AS lines, count(DISTINCT dealernumber) AS dealers,
       CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales, max(calendardate) AS last_sale,
       (SELECT min(known.part_number) FROM categorised AS known
        WHERE upper(trim(known.part_number, ' ')) = upper(trim(line.part_number, ' '))) AS suggested_part_number
FROM sales_ledger AS line
ANTI JOIN categorised USING (part_number)
WHERE part_number IS NOT NULL
GROUP BY part_number
