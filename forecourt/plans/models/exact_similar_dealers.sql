WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY dealernumber) AS products
    FROM (SELECT DISTINCT dealernumber, part_number FROM sales_ledger)
    WHERE dealernumber IS NOT NULL AND part_number IS NOT NULL
    QUALIFY products >= 20
)
SELECT own.dealernumber AS dealer, other.dealernumber AS peer,
       count(*) / (own.products + other.products - count(*)) AS similarity
FROM ranges AS own
JOIN ranges AS other ON other.part_number = own.part_number AND other.dealernumber <> own.dealernumber
GROUP BY own.dealernumber, other.dealernumber, own.products, other.products
HAVING 6 * count(*) >= own.products + other.products
QUALIFY row_number() OVER (PARTITION BY dealer ORDER BY similarity DESC, peer) <= 5
