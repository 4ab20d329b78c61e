WITH scores AS ${parsed_scores}
SELECT dealer, raw_month, month_start, score AS penetration,
       CASE WHEN NOT EXISTS (FROM dealer_entity WHERE dealernumber = own.dealer) THEN 'unknown_dealer'
            WHEN month_start IS NULL THEN 'bad_month'
            WHEN raw_score IS NULL THEN 'missing'
            WHEN score IS NULL THEN 'bad_number'
            WHEN EXISTS (FROM scores AS other WHERE other.dealer = own.dealer
                         AND other.month_start = own.month_start AND other.score <> own.score) THEN 'conflict'
            ELSE 'ok' END AS status
FROM scores AS own
