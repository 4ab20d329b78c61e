-- The valid change that counts for each dealer and day.
SELECT DISTINCT ON (dealernumber, effective_date) *
FROM entity_changes
WHERE change_type IN ('upsert', 'delete') AND dealernumber IS NOT NULL AND effective_date IS NOT NULL
ORDER BY change_id DESC
