WITH RECURSIVE links AS (
    SELECT part_number, min(superseded_by) FILTER (superseded_by <> part_number) AS successor
    FROM part_catalog
    WHERE part_number IS NOT NULL
    GROUP BY part_number
), walks AS (
    SELECT part_number, [part_number] AS visited, successor AS ahead FROM links
    UNION ALL
    SELECT walks.part_number, list_append(visited, ahead), links.successor
    FROM walks
    LEFT JOIN links ON links.part_number = ahead
    WHERE NOT list_contains(visited, ahead)
), ends AS (
    SELECT part_number,
           if(ahead IS NULL, visited[-1], list_min(visited[list_position(visited, ahead):])) AS current_part_number,
           CAST(if(ahead IS NULL, len(visited) - 1, NULL) AS INTEGER) AS hops,
           CAST((SELECT coalesce(sum(value), 0) FROM sales_ledger AS line WHERE line.part_number = walks.part_number)
                AS DECIMAL(28, 2)) AS own_sales
    FROM walks
    WHERE ahead IS NULL OR list_contains(visited, ahead)
)
SELECT *, CAST(sum(own_sales) OVER (PARTITION BY current_part_number) AS DECIMAL(28, 2)) AS family_sales FROM ends
