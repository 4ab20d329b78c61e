WITH split AS (
    SELECT DISTINCT record_id, file_name, raw_line,
           list_transform(regexp_extract_all(raw_line || ',', '("[^"]*"|[^",]*),', 1),
                          lambda field: nullif(replace(field, '"', ''), '')) AS fields
    FROM sales_extract
), judged AS (
    SELECT *,
           CASE WHEN coalesce(raw_line, '') IN ('', 'dealernumber,part_number,calendardate,value,units')
                    THEN 'skipped'
                WHEN NOT regexp_full_match(raw_line || ',', '(("[^"]*"|[^",]*),){5}') THEN 'bad_shape'
                WHEN fields[3] IS NOT NULL AND (NOT regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR fields[3] LIKE '0000%' OR TRY_CAST(fields[3] AS DATE) IS NULL) THEN 'bad_date'
                WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN 'bad_value'
                WHEN fields[5] IS NOT NULL AND (NOT regexp_full_match(fields[5], '-?[0-9]+')
                     OR TRY_CAST(fields[5] AS INTEGER) IS NULL) THEN 'bad_units'
                ELSE 'loaded' END AS status,
           if(status = 'loaded', fields, NULL) AS kept
    FROM split
)
SELECT record_id, file_name, status, kept[1] AS dealernumber, kept[2] AS part_number,
       CAST(kept[3] AS DATE) AS calendardate, CAST(kept[4] AS DECIMAL(18, 2)) AS value,
       CAST(kept[5] AS INTEGER) AS units
FROM judged
