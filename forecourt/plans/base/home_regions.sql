SELECT dealernumber AS dealer, max(region) AS region
FROM dealer_entity
WHERE dealernumber IS NOT NULL
GROUP BY dealernumber
