-- Every pair of a score and an active register row, and whether it is above 90% of its peers' mean.
SELECT scores.*, region, dealername,
       coalesce(10 * CAST(score AS DECIMAL(38, 13)) * count(score) OVER peers > 9 * sum(score) OVER peers,
                false) AS eligible
FROM ${parsed_scores} AS scores
JOIN (FROM dealer_entity WHERE terminationdate IS NULL) ON dealernumber = scores.dealer
WINDOW peers AS (PARTITION BY region, raw_month)
