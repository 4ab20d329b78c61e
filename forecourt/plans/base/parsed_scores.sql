-- Every penetration row with its trimmed dealer, month and score, each null where the text is malformed.
SELECT raw.dealer AS raw_dealer, trim(raw.dealer, ' ') AS dealer, raw.month AS raw_month,
       raw.penetration AS raw_score, number AS score,
       CASE WHEN regexp_full_match(raw.month, ' *[0-9]{1,2}[^0-9]+[0-9]{4} *') AND raw.month NOT LIKE '%0000%'
            THEN CAST(try_strptime(regexp_replace(trim(raw.month, ' '), '[^0-9]+', '/'), '%m/%Y') AS DATE)
       END AS month_start
FROM dealer_penetration AS raw
LEFT JOIN ${well_formed_numbers} ON spelling = raw.penetration
