SELECT dealer, month_start, max(goal) AS goal
FROM ${parsed_objectives}
WHERE dealer IS NOT NULL AND month_start IS NOT NULL AND goal > 0
GROUP BY dealer, month_start
