-- A state lasts until the next different one; states with the same end belong to one period.
WITH states AS (
    SELECT dealer AS dealernumber, DATE '-infinity' AS since, true AS listed, region FROM ${home_regions}
    UNION ALL
    SELECT dealernumber, effective_date, change_type = 'upsert', region FROM ${daily_entity_changes}
), lasting AS (
    SELECT *, (SELECT min(later.since) FROM states AS later
               WHERE later.dealernumber = own.dealernumber AND later.since > own.since
                 AND (NOT later.listed OR later.region IS DISTINCT FROM own.region)) AS valid_to
    FROM states AS own
    WHERE listed
)
SELECT dealernumber, region, nullif(min(since), DATE '-infinity') AS valid_from, valid_to
FROM lasting
GROUP BY dealernumber, region, valid_to
