WITH months AS (
    SELECT dealer, month_start, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales,
           count(*) FILTER (part_number IN (SELECT part_number FROM part_catalog)) AS catalogued
    FROM ${dated_lines}
    GROUP BY dealer, month_start
), scores AS ${judged_scores}, goals AS ${parsed_objectives}
SELECT dealer, month_start, total_sales,
       CASE WHEN dealer IS NULL OR month_start IS NULL THEN 'missing_key'
            WHEN NOT EXISTS (FROM dealer_entity WHERE dealernumber = m.dealer) THEN 'unknown_dealer'
            WHEN NOT EXISTS (FROM dealer_entity WHERE dealernumber = m.dealer AND terminationdate IS NULL)
                THEN 'terminated'
            WHEN NOT EXISTS (FROM scores x WHERE x.dealer = m.dealer AND x.month_start = m.month_start)
                THEN 'no_penetration'
            WHEN NOT EXISTS (FROM scores x WHERE x.dealer = m.dealer AND x.month_start = m.month_start AND eligible)
                THEN 'not_eligible'
            WHEN catalogued = 0 THEN 'no_catalog_match'
            WHEN NOT EXISTS (FROM goals x WHERE x.dealer = m.dealer AND x.month_start = m.month_start)
                THEN 'no_objective'
            ELSE 'in_payout' END AS outcome
FROM months AS m
