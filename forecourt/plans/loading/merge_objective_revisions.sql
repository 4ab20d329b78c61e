WITH winners AS (
    SELECT DISTINCT ON (dealer, month) *
    FROM objective_revisions
    WHERE change_type IN ('upsert', 'delete') AND dealer IS NOT NULL AND month IS NOT NULL
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT * FROM dealer_objectives ANTI JOIN winners USING (dealer, month)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, change_type) FROM winners WHERE change_type = 'upsert'
