-- Every well-formed number text of the two monthly feeds, with its value.
SELECT DISTINCT spelling, TRY_CAST(trim(spelling, ' ') AS DECIMAL(28, 13)) AS number
FROM (
    SELECT unnest([sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj]) AS spelling
    FROM dealer_objectives
    UNION ALL
    SELECT penetration FROM dealer_penetration
)
WHERE regexp_full_match(spelling, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
