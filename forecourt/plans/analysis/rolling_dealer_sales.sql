WITH sums AS (
    SELECT dealer, month_start AS sold_in, coalesce(sum(value), 0) AS amount
    FROM ${dated_lines}
    WHERE dealer IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT dealer, CAST(unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM sums
    GROUP BY dealer
), history AS (
    SELECT *, date_diff('month', sold_in, month_start) AS age
    FROM months JOIN sums USING (dealer)
    WHERE sold_in <= month_start
)
SELECT dealer, month_start,
       CAST(sum(if(age = 0, amount, 0)) AS DECIMAL(28, 2)) AS month_sales,
       CAST(sum(if(age < month(month_start), amount, 0)) AS DECIMAL(28, 2)) AS year_to_date,
       CAST(sum(if(age < 3, amount, 0)) AS DECIMAL(28, 2)) AS trailing_3,
       CAST(sum(if(age < 12, amount, 0)) AS DECIMAL(28, 2)) AS trailing_12,
       CAST(sum(if(age < 12 + month(month_start), amount, 0)) FILTER (age >= 12) AS DECIMAL(28, 2))
           AS prior_year_to_date
FROM history
GROUP BY dealer, month_start
