WITH matches AS (FROM ${catalog_matches} WHERE NOT tire), loaded AS (
    SELECT dealer, month_start, part_number, sum(value) AS sold
    FROM matches
    WHERE value > 0 AND calendardate > last_day(calendardate) - 3
    GROUP BY ALL
), returned AS (
    SELECT dealer, CAST(matches.month_start - INTERVAL 1 MONTH AS DATE) AS month_start, part_number, -sum(value) AS back
    FROM matches
    WHERE value < 0 AND day(calendardate) <= 10
    GROUP BY ALL
), reversals AS (
    SELECT dealer, month_start, sum(least(sold, back)) AS reversed
    FROM loaded JOIN returned USING (dealer, month_start, part_number)
    GROUP BY ALL
), months AS (
    FROM (SELECT dealer, month_start, sum(value) AS booked FROM matches GROUP BY ALL)
    JOIN reversals USING (dealer, month_start)
    JOIN ${sales_targets} USING (dealer, month_start)
), tiers AS (
    SELECT dealer, month_start, CAST(booked AS DECIMAL(28, 2)) AS non_tire_sales,
           CAST(reversed AS DECIMAL(28, 2)) AS reversed_sales,
           (SELECT ${tier_of_sales} FROM (SELECT booked AS sales)) AS tier_level,
           (SELECT ${tier_of_sales} FROM (SELECT booked - reversed AS sales)) AS tier_without
    FROM months
)
SELECT * FROM tiers WHERE tier_level <> tier_without
