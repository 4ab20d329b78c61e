SELECT dealernumber AS dealer, count(*) AS lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales,
       CAST(sum(units) AS BIGINT) AS total_units, max(calendardate) AS last_sale,
       (SELECT min(listed.dealernumber) FROM dealer_entity AS listed
        WHERE ltrim(trim(listed.dealernumber, ' '), '0') = ltrim(trim(line.dealernumber, ' '), '0'))
           AS suggested_dealer
FROM sales_ledger AS line
ANTI JOIN dealer_entity USING (dealernumber)
WHERE dealernumber IS NOT NULL
GROUP BY dealernumber
