WITH classes AS (
    SELECT DISTINCT part_number, contains(lower(part_category_2), 'tires') AS tire FROM part_catalog
), qualified AS (
    SELECT dealer, month_start, max(region) AS dealer_region,
           coalesce(sum(if(NOT tire, value, NULL)), 0) AS sales, coalesce(sum(if(tire, units, NULL)), 0) AS tires
    FROM ${dated_lines}
    JOIN classes USING (part_number)
    JOIN (FROM ${judged_scores} WHERE eligible) USING (dealer, month_start)
    GROUP BY dealer, month_start
)
SELECT dealer AS dealer_number, dealer_region, month_start,
       CAST(sales AS DECIMAL(28, 2)) AS non_tire_sales, CAST(tires AS BIGINT) AS tire_units,
       CAST(${commission_on_sales} + CAST(
                ${step_of_tires}
                + if(dense_rank() OVER by_sales <= 5, 300, 0)
                + if(row_number() OVER by_tires <= 10, 3 * tires, 0) AS BIGINT)
            AS DECIMAL(38, 17)) AS total_incentive
FROM qualified
JOIN ${parsed_objectives} USING (dealer, month_start)
WINDOW by_sales AS (PARTITION BY month_start, dealer_region ORDER BY sales DESC),
       by_tires AS (PARTITION BY month_start
                    ORDER BY tires DESC, dealer, sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj)
