-- The whole payout is worked out again for every run, on the lines that the run knows.
WITH runs AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('month', min(calendardate)),
        max(greatest(calendardate, received_at)) + INTERVAL 2 MONTH,
        INTERVAL 1 MONTH)) + INTERVAL 10 DAY AS DATE) AS run_date
    FROM sales_ledger
), qualified AS (
    SELECT run_date, dealer, month_start, max(region) AS dealer_region,
           sum(if(NOT tire, value, NULL)) AS sales, sum(if(tire, units, NULL)) AS tires
    FROM ${catalog_matches}
    JOIN (FROM ${judged_scores} WHERE eligible) USING (dealer, month_start)
    JOIN runs ON received_at < run_date AND month_start < date_trunc('month', run_date)
    GROUP BY run_date, dealer, month_start
), placed AS (
    SELECT *,
           dense_rank() OVER (
               PARTITION BY run_date, month_start, dealer_region ORDER BY sales DESC NULLS FIRST
           ) AS sales_place,
           row_number() OVER (
               PARTITION BY run_date, month_start
               ORDER BY tires DESC NULLS FIRST, dealer, sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj
           ) AS tire_place
    FROM qualified
    JOIN ${parsed_objectives} USING (dealer, month_start)
), earned AS (
    SELECT dealer, run_date, CAST(round(coalesce(sum(
        ${commission_on_sales} + (${step_of_tires} + if(sales_place <= 5, 300, 0) + if(tire_place <= 10, 3 * CAST(tires AS BIGINT), 0))
    ), 0), 2) AS DECIMAL(28, 2)) AS earned_to_date
    FROM placed
    GROUP BY dealer, run_date
), balances AS (
    SELECT *, greatest(max(earned_to_date) OVER (PARTITION BY dealer ORDER BY run_date), 0) AS paid_to_date FROM earned
)
SELECT dealer AS dealer_number, run_date,
       CAST(earned_to_date - lag(earned_to_date, 1, 0) OVER in_turn AS DECIMAL(28, 2)) AS earned_change, earned_to_date,
       CAST(paid_to_date - lag(paid_to_date, 1, 0) OVER in_turn AS DECIMAL(28, 2)) AS payment, paid_to_date,
       CAST(paid_to_date - earned_to_date AS DECIMAL(28, 2)) AS owed_back
FROM balances
WINDOW in_turn AS (PARTITION BY dealer ORDER BY run_date)
QUALIFY earned_change <> 0
