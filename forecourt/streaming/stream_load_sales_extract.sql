SELECT file_name, count(*) AS records, count(*) FILTER (status = 'loaded') AS loaded,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status LIKE 'bad%') AS quarantined,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28, 2)) AS loaded_value
FROM ${load_sales_extract}
GROUP BY file_name
