-- Every objectives row with its month and its four numbers, each null where the text is malformed.
SELECT raw.*,
       CASE WHEN regexp_full_match(raw.month, '[0-9]{6}') AND raw.month NOT LIKE '0000%'
            THEN CAST(try_strptime(raw.month, '%Y%m') AS DATE) END AS month_start,
       goal.number AS goal, low.number AS low, middle.number AS middle, high.number AS high
FROM dealer_objectives AS raw
LEFT JOIN ${well_formed_numbers} AS goal ON goal.spelling = raw.sales_obj
LEFT JOIN ${well_formed_numbers} AS low ON low.spelling = raw.tires_tier_1_obj
LEFT JOIN ${well_formed_numbers} AS middle ON middle.spelling = raw.tires_tier_2_obj
LEFT JOIN ${well_formed_numbers} AS high ON high.spelling = raw.tires_tier_3_obj
