WITH months AS (
    SELECT dealer, month_start, bool_or(eligible) AS eligible
    FROM ${judged_scores}
    WHERE month_start IS NOT NULL
    GROUP BY dealer, month_start
), marked AS (
    SELECT *, lag(eligible) OVER history = eligible
              AND date_diff('month', lag(month_start) OVER history, month_start) = 1 AS continues
    FROM months
    WINDOW history AS (PARTITION BY dealer ORDER BY month_start)
), runs AS (
    SELECT *, max(if(continues, NULL, month_start)) OVER (PARTITION BY dealer ORDER BY month_start) AS first_month
    FROM marked
)
SELECT dealer, first_month, max(month_start) AS last_month, if(eligible, 'ELIGIBLE', 'NOT ELIGIBLE') AS eligibility,
       CAST(count(DISTINCT month_start) AS INTEGER) AS months,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28, 2)) AS total_sales
FROM runs
LEFT JOIN ${dated_lines} USING (dealer, month_start)
GROUP BY dealer, first_month, eligible
