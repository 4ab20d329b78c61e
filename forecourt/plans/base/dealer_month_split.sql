SELECT dealer, month_start,
       CAST(sum(if(NOT tire, value, NULL)) AS DECIMAL(28, 2)) AS non_tire_sales,
       CAST(sum(if(tire, units, NULL)) AS BIGINT) AS tire_units,
       count(if(NOT tire, 1, NULL)) AS non_tire_matches,
       count(if(tire, 1, NULL)) AS tire_matches
FROM ${catalog_matches}
GROUP BY ALL
