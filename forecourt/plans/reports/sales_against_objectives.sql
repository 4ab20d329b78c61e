-- Non-tire sales per dealer, month and different objective text.
SELECT dealer, month_start, goal, sum(value) AS sales
FROM (FROM ${catalog_matches} WHERE NOT tire)
JOIN ${parsed_objectives} USING (dealer, month_start)
GROUP BY dealer, month_start, sales_obj, goal
