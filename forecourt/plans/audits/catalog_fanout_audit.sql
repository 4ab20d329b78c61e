SELECT dealer, month_start,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS ledger_sales,
       CAST(sum(if(part_class IS NULL, amount, 0)) AS DECIMAL(28, 2)) AS unlisted_sales,
       CAST(sum(if(part_class IN ('non_tire', 'mixed'), amount, 0)) AS DECIMAL(28, 2)) AS non_tire_sales,
       CAST(sum(if(part_class = 'tire', amount, 0)) AS DECIMAL(28, 2)) AS tire_only_sales,
       CAST(sum(if(part_class = 'uncategorized', amount, 0)) AS DECIMAL(28, 2)) AS uncategorized_sales,
       CAST(sum(amount * greatest(non_tire_rows - 1, 0)) AS DECIMAL(28, 2)) AS fanout_excess
FROM (SELECT *, coalesce(value, 0) AS amount FROM ${dated_lines})
LEFT JOIN ${consolidate_catalog} USING (part_number)
GROUP BY dealer, month_start
