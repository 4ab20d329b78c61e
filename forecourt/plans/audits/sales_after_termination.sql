WITH ended AS (
    SELECT dealernumber, max(terminationdate) AS terminationdate
    FROM dealer_entity
    GROUP BY dealernumber
    HAVING bool_and(dealer_entity.terminationdate IS NOT NULL)
), winners AS (
    SELECT dealer_number, from_period FROM ${top_dealer_bonus_report}
    UNION SELECT dealer, from_period FROM ${top_tire_bonus_report}
)
SELECT dealer, month_start, terminationdate, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales, max(calendardate) AS last_sale,
       EXISTS (FROM winners WHERE dealer_number = dealer AND from_period = month_start) AS won_bonus
FROM ${dated_lines}
JOIN ended USING (dealernumber)
WHERE calendardate > terminationdate
GROUP BY dealer, month_start, terminationdate
