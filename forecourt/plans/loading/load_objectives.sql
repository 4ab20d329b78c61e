SELECT dealer, month, month_start,
       goal AS sales_obj, low AS tires_tier_1_obj, middle AS tires_tier_2_obj, high AS tires_tier_3_obj, copies,
       CASE WHEN NOT EXISTS (FROM dealer_entity WHERE dealernumber = dealer) THEN 'unknown_dealer'
            WHEN month_start IS NULL THEN 'bad_month'
            WHEN list_count([goal, low, middle, high])
                 < list_count([r.sales_obj, r.tires_tier_1_obj, r.tires_tier_2_obj, r.tires_tier_3_obj])
                THEN 'bad_number'
            WHEN count(*) OVER (PARTITION BY dealer, month) > 1 THEN 'conflict'
            WHEN list_count([goal, low, middle, high]) < 4 THEN 'incomplete'
            WHEN middle NOT BETWEEN low AND high THEN 'falling_tiers'
            ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS copies FROM ${parsed_objectives} GROUP BY ALL) AS r
