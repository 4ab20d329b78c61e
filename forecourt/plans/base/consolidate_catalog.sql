WITH counted AS (
    SELECT part_number,
           count(*) AS catalog_rows,
           count(*) FILTER (contains(lower(part_category_2), 'tires')) AS tire_rows,
           count(*) FILTER (NOT contains(lower(part_category_2), 'tires')) AS non_tire_rows
    FROM part_catalog
    WHERE part_number IS NOT NULL
    GROUP BY ALL
), votes AS (
    SELECT part_number, lower(trim(part_category_2, ' ')) AS category, count(*) AS n
    FROM part_catalog
    WHERE trim(part_category_2, ' ') <> ''
    GROUP BY ALL
), favourite AS (
    SELECT part_number, first(category ORDER BY n DESC, category) AS category FROM votes GROUP BY part_number
)
SELECT part_number, category,
       CASE WHEN least(tire_rows, non_tire_rows) > 0 THEN 'mixed'
            WHEN tire_rows > 0 THEN 'tire'
            WHEN non_tire_rows > 0 THEN 'non_tire'
            ELSE 'uncategorized' END AS part_class,
       catalog_rows, tire_rows, non_tire_rows
FROM counted
LEFT JOIN favourite USING (part_number)
