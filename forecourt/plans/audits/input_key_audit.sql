WITH all_rows (table_name, key_parts, content, dealer, part) AS (
    SELECT 'sales_ledger', [dealernumber, part_number, CAST(calendardate AS VARCHAR)], NULL, dealernumber, part_number
    FROM sales_ledger
    UNION ALL
    SELECT 'part_catalog', [part_number], [part_category_2, part_description, superseded_by], NULL, NULL
    FROM part_catalog
    UNION ALL
    SELECT 'dealer_entity', [dealernumber], [dealername, region, CAST(terminationdate AS VARCHAR)], NULL, NULL
    FROM dealer_entity
    UNION ALL
    SELECT 'dealer_objectives', [dealer, month], [sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj],
           dealer, NULL
    FROM dealer_objectives
    UNION ALL
    SELECT 'dealer_penetration', [trim(dealer, ' '), month], [penetration], trim(dealer, ' '), NULL
    FROM dealer_penetration
), judged AS (
    SELECT table_name, list_count(key_parts) = len(key_parts) AS whole, [
        if(NOT whole, 'null_key', NULL),
        if(whole AND count(*) OVER same_key > 1, 'repeated_key', NULL),
        if(whole AND count(DISTINCT content) OVER same_key > 1, 'conflicting_key', NULL),
        if(dealer NOT IN (SELECT dealernumber FROM dealer_entity WHERE dealernumber IS NOT NULL)
           AND dealer IS NOT NULL, 'unknown_dealer', NULL),
        if(part NOT IN (SELECT part_number FROM part_catalog WHERE part_number IS NOT NULL)
           AND part IS NOT NULL, 'unknown_part', NULL)
    ] AS failed
    FROM all_rows
    WINDOW same_key AS (PARTITION BY table_name, key_parts)
), checks AS (
    SELECT table_name, unnest(names) AS check_name
    FROM (VALUES
        ('sales_ledger', ['null_key', 'unknown_dealer', 'unknown_part']),
        ('part_catalog', ['null_key', 'repeated_key', 'conflicting_key']),
        ('dealer_entity', ['null_key', 'repeated_key', 'conflicting_key']),
        ('dealer_objectives', ['null_key', 'repeated_key', 'conflicting_key', 'unknown_dealer']),
        ('dealer_penetration', ['null_key', 'repeated_key', 'conflicting_key', 'unknown_dealer'])
    ) AS listed (table_name, names)
)
SELECT table_name, check_name, count(*) FILTER (list_contains(failed, check_name)) AS failed_rows,
       count(whole) AS total_rows
FROM checks
LEFT JOIN judged USING (table_name)
GROUP BY table_name, check_name
