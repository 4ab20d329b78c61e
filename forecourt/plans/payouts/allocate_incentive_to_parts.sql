WITH amounts AS (
    SELECT dealer, from_period AS month_start, CAST(round(sum(parts_incentive), 2) * 100 AS HUGEINT) AS amount
    FROM ${parts_incentive_report}
    GROUP BY dealer, from_period
    HAVING amount > 0
), products AS (
    SELECT dealer, month_start, part_number, sum(value) AS net_sales, CAST(net_sales * 100 AS HUGEINT) AS cents
    FROM ${dated_lines}
    WHERE part_number IN (SELECT part_number FROM part_catalog WHERE NOT contains(lower(part_category_2), 'tires'))
    GROUP BY dealer, month_start, part_number
    HAVING net_sales > 0
), shares AS (
    SELECT *, amount * cents // sum(cents) OVER whole AS rounded_down, amount * cents % sum(cents) OVER whole AS lost
    FROM products
    JOIN amounts USING (dealer, month_start)
    WINDOW whole AS (PARTITION BY dealer, month_start)
)
SELECT dealer, month_start, part_number, CAST(net_sales AS DECIMAL(28, 2)) AS net_sales,
       CAST(0.01 * CAST(rounded_down + if(row_number() OVER queue <= amount - sum(rounded_down) OVER whole, 1, 0)
                        AS DECIMAL(28, 0)) AS DECIMAL(28, 2)) AS allocated
FROM shares
WINDOW whole AS (PARTITION BY dealer, month_start),
       queue AS (PARTITION BY dealer, month_start ORDER BY lost DESC, part_number)
