WITH winners AS (
    FROM ${daily_entity_changes} QUALIFY effective_date = max(effective_date) OVER (PARTITION BY dealernumber)
)
SELECT dealernumber, dealername, region, terminationdate, change_id FROM winners WHERE change_type = 'upsert'
UNION ALL BY NAME
SELECT * FROM dealer_entity ANTI JOIN winners USING (dealernumber)
