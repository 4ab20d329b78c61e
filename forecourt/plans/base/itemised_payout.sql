-- One row per payout, with its ranks and its four terms.
WITH qualified AS (
    SELECT dealer, month_start, max(dealername) AS dealer_name, max(region) AS dealer_region,
           sum(if(NOT tire, value, NULL)) AS sales, sum(if(tire, units, NULL)) AS tires
    FROM ${catalog_matches}
    JOIN (FROM ${judged_scores} WHERE eligible) USING (dealer, month_start)
    GROUP BY dealer, month_start
), placed AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY month_start, dealer_region ORDER BY sales DESC NULLS FIRST) AS sales_place,
           row_number() OVER (
               PARTITION BY month_start
               ORDER BY tires DESC NULLS FIRST, dealer, sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj
           ) AS tire_place
    FROM qualified
    JOIN ${parsed_objectives} USING (dealer, month_start)
)
SELECT *,
       ${commission_on_sales} AS commission,
       ${step_of_tires} AS tire_step,
       if(sales_place <= 5, 300, 0) AS flat_bonus,
       CAST(if(tire_place <= 10, 3 * tires, 0) AS BIGINT) AS tire_bonus,
       CAST(commission + (tire_step + flat_bonus + tire_bonus) AS DECIMAL(38, 17)) AS payout
FROM placed
