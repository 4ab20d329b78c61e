WITH sent AS (
    SELECT dealernumber AS dealer, received_at, count(*) AS n,
           received_at <= lag(received_at) OVER (PARTITION BY dealernumber ORDER BY received_at) + INTERVAL 360 HOURS
               AS continues
    FROM sales_ledger
    WHERE dealernumber IS NOT NULL
    GROUP BY dealernumber, received_at
), spells AS (
    SELECT *, max(if(continues, NULL, received_at)) OVER (PARTITION BY dealer ORDER BY received_at) AS first_upload
    FROM sent
)
SELECT dealer, first_upload, max(received_at) AS last_upload, count(*) AS uploads, CAST(sum(n) AS BIGINT) AS lines
FROM spells
GROUP BY dealer, first_upload
