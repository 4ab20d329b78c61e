-- Each active dealer's monthly sales per region, beside each of its sums of twelve months before.
WITH sums AS (
    SELECT dealer, region, month_start, sum(value) AS sales
    FROM ${dated_lines}
    JOIN (FROM dealer_entity WHERE terminationdate IS NULL) USING (dealernumber)
    GROUP BY ALL
)
SELECT later.*, earlier.sales AS prior_sales, earlier.dealer IS NOT NULL AS paired
FROM sums AS later
LEFT JOIN sums AS earlier
       ON earlier.dealer = later.dealer AND date_diff('month', earlier.month_start, later.month_start) = 12
