SELECT month_start, coalesce(home.region, 'unknown') AS register_region,
       coalesce(held.region, 'unknown') AS region_then,
       count(*) AS lines, CAST(sum(value) AS DECIMAL(28, 2)) AS total_sales
FROM ${dated_lines} AS line
LEFT JOIN ${home_regions} AS home USING (dealer)
LEFT JOIN ${dealer_region_history} AS held
       ON held.dealernumber = line.dealer
      AND calendardate >= coalesce(valid_from, DATE '-infinity') AND calendardate < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
