-- The tier of `sales` against `goal`.
'Tier ' || CASE WHEN 10 * sales < 9 * goal THEN 1 WHEN sales < goal THEN 2 WHEN 4 * sales <= 5 * goal THEN 3 ELSE 4 END
