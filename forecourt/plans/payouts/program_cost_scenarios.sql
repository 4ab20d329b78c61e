WITH scores AS (
    SELECT dealer, month_start, region, CAST(score AS DECIMAL(38, 13)) * count(score) OVER peers AS own,
           sum(score) OVER peers AS peer_total, unnest([0.80, 0.90, 1.00]) AS eligibility_ratio
    FROM ${judged_scores}
    WINDOW peers AS (PARTITION BY region, raw_month)
), qualified AS (
    SELECT eligibility_ratio, dealer, month_start, max(region) AS region,
           sum(if(NOT tire, value, NULL)) AS sales, sum(if(tire, units, NULL)) AS tires
    FROM ${catalog_matches}
    JOIN (FROM scores WHERE own > eligibility_ratio * peer_total) USING (dealer, month_start)
    GROUP BY eligibility_ratio, dealer, month_start
), placed AS (
    SELECT *, unnest([0.85, 0.90, 0.95]) AS entry_threshold,
           CAST(${step_of_tires}
                + if(dense_rank() OVER by_sales <= 5, 300, 0)
                + if(row_number() OVER by_tires <= 10, 3 * tires, 0) AS BIGINT) AS other_terms
    FROM qualified
    JOIN ${parsed_objectives} USING (dealer, month_start)
    WINDOW by_sales AS (PARTITION BY eligibility_ratio, month_start, region ORDER BY sales DESC NULLS FIRST),
           by_tires AS (PARTITION BY eligibility_ratio, month_start ORDER BY tires DESC NULLS FIRST, dealer,
                        sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj)
)
SELECT eligibility_ratio, entry_threshold, base_rate, month_start, count(*) AS payout_rows,
       sum(other_terms + if(sales < entry_threshold * goal, 0,
               base_rate * sales
               + if(sales < goal, 0, 0.06 * (sales - goal)
                    + if(sales <= goal * 1.25, 0, 0.07 * (sales - goal * 1.25))))) AS total_incentive
FROM (SELECT *, unnest([0.04, 0.05, 0.06]) AS base_rate FROM placed)
GROUP BY ALL
